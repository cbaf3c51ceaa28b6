"""Labelled web pages for training the main-text extractor.

All pages and their words are made up. ``data-main`` marks what is main text: "1" for an element
and all in it, "0" for parts of it that are not.
"""

from __future__ import annotations

import random

PAGES = (
    """<html><head><title>x</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
    <div class="ad">Buy the new lamp today. It shines for ten years.</div>
    <article data-main="1"><h1>River returns to its bed</h1><p>After three dry summers the river is back.<p>People came to see it, and some brought their children.</p><p>It rained.</p></article>
    <footer>&copy; The Valley Paper &middot; All rights reserved.</footer></body></html>""",
    """<body><header><a href="/">Die Warte</a><p>Nachrichten aus der Stadt</p></header><div id="cookie-notice"><p>Wir verwenden Cookies, um unsere Seiten zu verbessern.</p><button>Gut</button></div>
    <main><article data-main="1"><h1>Neue Brücke</h1><h2>Vier Jahre Bauzeit</h2><p>Die Brücke über den Kanal ist fertig. Am Montag fuhren die ersten Wagen.</p><blockquote>Wir haben lange gewartet.</blockquote>
    <ul><li>Länge: 80 Meter</li><li>Breite: 12 Meter</li></ul><p>Ende.</p></article><aside><h3>Mehr zum Thema</h3><p>Auch die alte Brücke wird nun untersucht.</p></aside></main><footer><p>Impressum</p></footer>""",
    """<body><div class="header"><a href="/">Blog</a></div><div class="menu"><a href="/a">Articles</a><a href="/b">About</a></div>
    <div class="content" data-main="1"><h1>Le pain du matin</h1><p>Il faut de la farine, de l'eau et du temps.</p><p>On attend une nuit entière avant de former la pâte.</p></div>
    <div class="comments"><h3>2 commentaires</h3><div class="comment"><p>Merci, le mien est réussi. Je le referai dimanche avec mes enfants.</p></div><div class="comment"><p>Trop long pour moi.</p></div></div>
    <form class="newsletter"><label>Votre adresse</label><button>Envoyer</button></form><div class="footer">Le four, 2021</div>""",
    """<body><nav class="breadcrumb"><a href="/">Start</a><a href="/g">Garden</a></nav><article><div data-main="1"><h1>When to cut roses</h1><p>Wait until the last frost is over.</p><p>Then cut above a bud that looks outwards, and leave the rest alone.</p></div>
    <div class="advert"><p>Garden tools at half price, this week only. Order now.</p></div><div data-main="1"><p>Old wood goes first.</p><pre>cut, wait, water</pre></div>
    <section class="comments"><p>I always cut mine in autumn and they grow very well every year.</p><p>Same here.</p></section></article><aside class="sidebar"><ul><li><a href="/1">Tulips</a></li><li><a href="/2">Lilies in a pot</a></li></ul></aside><footer>Contact</footer>""",
    """<body><div id="sidebar"><h3>Archivo</h3><p>Todas las noticias del mes pasado están aquí.</p></div><div id="main" data-main="1"><h2>La feria abre sus puertas</h2>
    <p>La feria del libro abrió ayer con doscientos puestos.</p><table><tr><td>Lunes</td><td>Poesía</td></tr><tr><td>Martes</td><td>Cuento</td></tr></table><p>La entrada es libre.</p></div>
    <div id="comments"><p>Fui ayer y me gustó mucho, había gente de todas partes.</p></div><div class="banner">Viaje al sur por poco dinero.</div><div id="footer"><p>Aviso legal</p></div>""",
    """<body><header><h1>The Daily Note</h1><nav><a href="/">Front page</a><a href="/w">Weather</a></nav></header><main data-main="1"><h1>Storm passes north</h1><p>The storm left few traces in the town.</p>
    <section><h2>Roofs</h2><p>Two roofs were damaged. Nobody was hurt, the mayor said on Friday evening.</p></section><figure><figcaption>The old mill after the storm</figcaption></figure></main>
    <div role="complementary"><p>Read the weather report every morning at seven.</p></div><footer><nav><a href="/i">Imprint</a></nav><p>Printed on paper.</p></footer>""",
    """<body><div class="notice"><p>This site will be closed for repairs on Sunday.</p></div><article data-main="1"><p>No title here, only a short text.</p><p>It has two parts</p></article><form><p>Leave a reply. Your address will not be shown.</p><input><button>Send</button></form>""",
    """<body><nav><ul><li><a href="/u">Über uns</a></li></ul></nav><div class="ads"><p>Der beste Kaffee der Stadt. Jetzt probieren.</p></div><article data-main="1"><h1>Kurz</h1><p>Ja.</p></article><footer>&copy; 2020 Das Blatt. Alle Rechte vorbehalten.</footer>""",
    """<body><div class="post" data-main="1"><h1>Notes on a small boat</h1><p>The boat is nine feet long.</p><p>We built it in a garage, from plans that a friend had drawn on the back of a calendar.</p><ol><li>Cut the ribs.</li><li>Bend the planks.</li></ol></div>
    <div class="related"><h4>Related</h4><a href="/x">Notes on a large boat</a></div><div class="share"><a href="/f">Share</a></div><div id="respond"><p>What do you think? Write to us.</p></div><div class="copyright">All rights reserved.</div>""",
    """<body><div class="topbar menu"><a href="/">Accueil</a></div><aside><p>Abonnez-vous pour lire la suite de nos articles chaque jour.</p></aside><article data-main="1"><header><h1>Le train de nuit</h1><p>Un retour attendu</p></header><p>Le train part à vingt heures et arrive au matin.</p><p>Les places sont rares.</p></article>
    <div class="sponsored promo"><p>Dormez mieux avec notre oreiller. Il est doux et léger.</p></div><footer><p>Mentions légales</p></footer>""",
    """<html><head><title>x</title></head><body><nav><a href="/">Start</a></nav><article data-main="1"><h1>Snow in May</h1><p>Nobody had expected snow so late in the year, and the buses stopped.</p></article>
    <footer><p>Copyright 2019 The Hill Letter. Nothing here may be printed without our leave.</p><p>Write to the editor at any time.</p></footer></body></html>""",
    """<html><body><article data-main="1"><p>Der Markt zieht um. Ab Juni stehen die Wagen am Hafen, wo mehr Platz ist.</p><p>Die Händler sind zufrieden.</p></article>
    <aside><p>Unsere Zeitung erscheint jeden Morgen, auch an Feiertagen und im Sommer.</p></aside><footer><p>Copyright 2022.</p><p>Alle Angaben ohne Gewähr.</p></footer></body></html>""",
)

#: Elements that hold an article, and elements that hold what readers of an article can do without.
HOLDERS = ("article", "main", 'div class="story-body"', 'div class="entry-content"', 'div class="article-text"', 'div id="content"', 'section class="post"',
           'div class="post-body"', 'div class="text"', "div", 'div class="col wide"', 'div id="main-content"', 'div class="page-body"', 'article class="news item"')
BEFORE = ("header", "nav", 'div class="site-header"', 'div class="masthead"', 'ul class="menu"', 'div class="navbar"', 'div role="navigation"', 'div class="breadcrumb"')
ANYWHERE = ("aside", "form", "nav", 'div class="sidebar"', 'div class="widget"', 'div class="related-posts"', 'div class="recommended"', 'div class="more-stories"',
            'div class="gdpr-consent"', 'div class="cookie-banner"', 'div class="notice"', 'div class="alert"', 'div class="popup modal"', 'div id="privacy-notice"',
            'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"', 'div class="promo"',
            'form class="subscribe"', 'div class="newsletter"', 'div class="share social"', 'div class="login"')
AFTER = ('section class="comments"', 'ol class="comment-list"', 'ul class="comments"', 'div id="comments"', 'div class="replies"', 'div class="responses"',
         'div class="discussion"', 'div id="respond"')
LAST = ("footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright"', 'div class="imprint legal"')
WORDS = """the river house a morning of seven people went along old roads and found bread under every bridge while der Garten liegt hinter dem Haus
le marché ouvre tôt la feria abre sus puertas mañana with little snow""".split()


def composed_pages(count: int = 240, seed: int = 11) -> tuple[str, ...]:
    """Pages put together from the elements above in many orders and depths, with the same kind of text everywhere,
    so that it is the elements nearest to a text that tell what it is."""
    made = random.Random(seed)

    def sentences() -> str:
        return " ".join(" ".join(made.choices(WORDS, k=made.randint(2, 14))).capitalize() + made.choice([".", ".", ".", "!", "?", ""]) for _ in range(made.randint(1, 4)))

    def element(opening: str, inside: str, mark: int | None = None) -> str:
        label = "" if mark is None else f' data-main="{mark}"'
        return f"<{opening}{label}>{inside}</{opening.split()[0]}>"

    def aside(opening: str) -> str:
        tag = opening.split()[0]
        if tag in ("ul", "ol"):
            name = made.choice(['li class="comment"', "li"]) if "comment" in opening else "li"
            inside = "".join(element(name, made.choice(["<p>{}</p>", "{}", "<div>{}</div>"]).format(sentences())) for _ in range(made.randint(1, 4)))
        elif tag == "form":
            inside = f"<label>{sentences()}</label><p>{sentences()}</p><button>{made.choice(WORDS)}</button>"
        else:
            parts = ("<p>{}</p>", "<h3>{}</h3>", "<ul><li><a href='/'>{}</a></li></ul>", "{}", "<div><p>{}</p></div>")
            inside = "".join(made.choice(parts).format(sentences()) for _ in range(made.randint(1, 3)))
        return element(opening, inside, 0)

    def article() -> str:
        parts = ("<p>{}</p>",) * 8 + ("<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div><p>{}</p></div>", "<section><h2>x</h2><p>{}</p></section>",
                                      "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>")
        blocks = [made.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<p>{}</p>"]).format(sentences())]
        blocks += [made.choice(parts).format(sentences()) for _ in range(made.randint(1, 7))]
        if made.random() < 0.5:
            blocks.insert(made.randint(1, len(blocks)), aside(made.choice(ANYWHERE)))
        if made.random() < 0.3:
            blocks.append(aside(made.choice(AFTER)))
        return element(made.choice(HOLDERS), "".join(blocks), 1)

    def page() -> str:
        parts = [aside(x) for x in made.sample(BEFORE, made.randint(0, 2)) + made.sample(ANYWHERE, made.randint(0, 2))]
        middle = article() + "".join(aside(x) for x in made.sample(ANYWHERE, made.randint(0, 2)) + made.sample(AFTER, made.randint(0, 1)))
        around = made.choice([None, "main", "div", 'div class="wrapper"', 'div id="page"', 'div class="container"'])
        parts.append(middle if around is None else element(around, middle))
        return f"<body>{''.join(parts)}{''.join(aside(x) for x in made.sample(LAST, made.randint(0, 2)))}</body>"

    return tuple(page() for _ in range(count))
