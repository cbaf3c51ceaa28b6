"""Labelled web pages that the main-text extractor is not trained on.

All pages and their words are made up. ``data-main`` marks what is main text, as in the training pages.
"""

TEXT = "<p>The ferry was late again on Monday, and forty people stood in the rain.</p><p>A new boat is promised for the autumn.</p>"
OTHER = "<p>We have many more things to tell you. Come back every day and see.</p>"
M, N = 'data-main="1"', 'data-main="0"'

PAGES = (
    f'<body><nav><a href="/">Home</a></nav><div class="story-body" {M}><h1>Ferry late</h1>{TEXT}</div><footer>Imprint</footer></body>',
    f'<body><article {M}><h1>Ferry late</h1>{TEXT}<ol class="comment-list" {N}><li class="comment"><p>I was there too, it was cold.</p></li><li class="comment"><p>Same here.</p></li></ol></article></body>',
    f'<body><main {M}><h1>Ferry late</h1>{TEXT}<form {N}><label>Your address</label><p>Get our letter every week.</p></form><aside {N}><h3>More</h3>{OTHER}</aside></main></body>',
    f'<body><div class="gdpr-consent"><p>We use your data to make this page better.</p><button>Fine</button></div><article {M}><h1>Ferry late</h1>{TEXT}</article></body>',
    f'<body><div class="page-wrap"><div class="site-header"><p>The Harbour Post</p></div><div class="single-post-content" {M}><h2>Ferry late</h2>{TEXT}</div><div class="site-footer">{OTHER}</div></div></body>',
    f'<body><div id="root"><div class="css-1a2b"><main><article {M}><header><h1>Ferry late</h1></header><section>{TEXT}</section><section>{TEXT}</section></article></main></div></div></body>',
    f'<body><main><div class="breadcrumb"><a href="/">Start</a><a href="/f">Ferries</a></div><div class="article-body" {M}>{TEXT}<div class="ad-slot ad" {N}>{OTHER}</div>{TEXT}</div></main></body>',
    f'<body><div id="main-content" {M}><h1>Ferry late</h1>{TEXT}</div><div id="comments"><h3>3 comments</h3><div class="comment-body"><p>They should build a bridge. It would pay for itself.</p></div></div></body>',
    f'<body><header class="masthead"><h1>Harbour Post</h1><ul class="menu"><li><a href="/a">News</a></li></ul></header><section class="post" {M}>{TEXT}<ul><li>Boat one: late</li><li>Boat two: later</li></ul></section></body>',
    f'<body><article {M}><h1>Ferry late</h1>{TEXT}<nav {N}><ul><li><a href="/2">Next page</a></li></ul></nav><footer {N}><p>Written by the harbour desk.</p></footer></article></body>',
    f'<body><div class="cookie-notice banner">{OTHER}</div><div class="container"><div class="row"><div class="text" {M}><h1>Ferry late</h1>{TEXT}</div><div class="sidebar">{OTHER}</div></div></div></body>',
    f'<body><main {M}><h1>Ferry late</h1><table><tr><th>Boat</th><td>One</td></tr><tr><th>Late</th><td>40 minutes</td></tr></table>{TEXT}</main><aside class="related">{OTHER}</aside></body>',
    f'<body><div class="content"><div class="entry-content" {M}>{TEXT}<blockquote><p>I have never seen it on time.</p></blockquote></div><div class="newsletter signup">{OTHER}</div></div></body>',
    f'<body><article class="post" {M}><h1>Ferry late</h1>{TEXT}<div class="related-posts" {N}><h4>You may like</h4>{OTHER}</div><div class="share" {N}><a href="/s">Share</a></div></article></body>',
    f'<body><div class="alert notice">{OTHER}</div><nav class="navbar"><ul><li><a href="/">Home</a></li></ul></nav><div {M}><h1>Ferry late</h1>{TEXT}{TEXT}</div><div class="footer">{OTHER}</div></body>',
    f'<body><main><article {M}><p>One line only.</p></article><section class="comments"><ul><li>{OTHER}</li><li>{OTHER}</li></ul></section></main></body>',
    f'<body><form class="search"><label>Search the paper</label></form><div class="post-body" {M}><h3>Ferry late</h3>{TEXT}<figure><figcaption>The pier at night</figcaption></figure></div><div class="replies">{OTHER}</div></body>',
    f'<body><div class="modal popup"><form>{OTHER}<button>Join</button></form></div><article {M}><div class="text"><h1>Ferry late</h1>{TEXT}</div></article><div class="sponsored">{OTHER}</div></body>',
    f'<body><div id="page"><div id="sidebar"><h3>Archive</h3>{OTHER}</div><div id="content" {M}>{TEXT}<h2>What now</h2>{TEXT}</div></div><div class="copyright">All rights reserved.</div></body>',
    f'<body><main {M}><section><h1>Ferry late</h1>{TEXT}</section><section class="advertisement" {N}>{OTHER}</section><section>{TEXT}</section></main></body>',
    f'<body><header><nav><a href="/">Home</a></nav></header><div class="layout"><article {M}><h1>Ferry late</h1>{TEXT}<pre>08:00 late</pre></article><aside><form><p>Leave your number and we call you.</p></form></aside></div></body>',
    f'<body><div class="news-item" {M}><h1>Ferry late</h1>{TEXT}</div><div class="discussion"><div class="comment">{OTHER}</div></div><footer><p>Harbour Post, Pier 4</p>{OTHER}</footer></body>',
    f'<body><article {M}>{TEXT}<details><summary>How we counted</summary><p>We stood at the pier for a week.</p></details></article><div role="complementary">{OTHER}</div></body>',
    f'<body><div class="story" {M}><p>First came the wind.</p><div class="promo" {N}>{OTHER}</div><p>Then came the rain</p></div><div id="respond"><p>What do you think?</p></div></body>',
)
