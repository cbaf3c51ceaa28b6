"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is cut into the blocks of text that its block-level elements hold. Each block has features: its own tag, the
tags and class words of the elements around it, those of the nearest ones once more, and the look of its text. The field weighs them
together with the label of the block before, and Viterbi decoding finds the best labelling of
the whole page. It is trained on the labelled pages of this package, which takes a few seconds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import text_or_empty
from brokerlens.llm.labelled_pages import PAGES, composed_pages

#: Elements whose start and end part blocks of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre search section select summary table tbody td
tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A start of the first closes an open one of the second, as browsers do.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)
|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")
#: Elements that part a page; others only shape text unless they have names.
SECTIONS = frozenset("article aside details dialog fieldset footer form header main nav section".split())
Path = tuple[tuple[str, ...], ...]


def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    words = [tag]
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values)
        words += [f"={value}"] if name.lower() == "data-main" else [f".{x}" for x in _PARTS.findall(value.lower())]
    return tuple(words)


def text_blocks(html: str) -> Iterator[tuple[Path, str, int]]:
    """(elements around it, text, characters in links) of each block in page order.

    Scripts, styles and comments are left out; unclosed elements end where browsers end them.
    """
    path: list[tuple[str, ...]] = []
    text: list[str] = []
    at = linked = links = 0

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in tags:
                del path[i:]
                return
            if path[i][0] in within:
                return

    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            text.append(html[at : mark.start()])
            linked += links and mark.start() - at
        at = mark.end()
        tag = mark[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = not mark[2]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCK_TAGS:
            if text:
                block = " ".join(unescape("".join(text)).split())
                if block:
                    yield tuple(path), block, linked
                text, linked = [], 0
            links = False
            if mark[2]:
                close((tag,))
            else:
                close(("p",), ("table", "td", "button"))
                if tag in CLOSES:
                    close(CLOSES[tag], ("ul", "ol", "dl", "table", "select"))
                if tag not in VOID_TAGS:
                    path.append(_element(tag, mark[4]))
    text.append(html[at:])
    block = " ".join(unescape("".join(text)).split())
    if block:
        yield tuple(path), block, linked


@lru_cache(maxsize=100_000)
def path_features(path: Path) -> tuple[str, ...]:
    """The own tag, tags and names of all elements around, and apart from these those of the nearest two
    that part the page or have names: a form inside an article is a form."""
    names = {word for element in path for word in element if word[0] != "="}
    telling = [words for element in reversed(path) if element[0] in SECTIONS or any(w[0] == "." for w in element)
               for words in [[w for w in element if w[0] == "." or w in SECTIONS]]][:2]
    near = {f"{place} {word}" for place, words in zip(("in", "near"), telling, strict=False) for word in words}
    return (f"own {path[-1][0] if path else ''}", *sorted(names), *sorted(near))


def text_features(text: str, linked: int) -> tuple[str, ...]:
    return (f"length {min(len(text) // 40, 4)}", f"ends {text[-1] in '.!?…'}", f"links {2 * linked > len(text)}", f"rights {'©' in text[:200]}")


class BlockField:
    """The trained field: a weight per feature for main text against the rest, and for each
    pair of neighbouring labels."""

    def __init__(self, pages: tuple[str, ...] | None = None, rounds: int = 300, rate: float = 0.3, decay: float = 0.0002):
        samples = []
        for page in PAGES + composed_pages() if pages is None else pages:
            blocks = [*text_blocks(page)]
            marks = [next((w for e in reversed(path) for w in e if w[0] == "="), "=0") for path, _, _ in blocks]
            samples.append(([(*path_features(path), *text_features(text, linked)) for path, text, linked in blocks], np.array([m == "=1" for m in marks], dtype=int)))
        numbers = {x: i for i, x in enumerate(sorted({x for features, _ in samples for block in features for x in block}))}
        # All pages side by side: row i holds the i-th block of each, empty where a page has ended.
        lengths = np.array([len(labels) for _, labels in samples])
        table, truth = np.zeros((lengths.max(), len(samples), len(numbers))), np.zeros((lengths.max(), len(samples)), dtype=int)
        for number, (features, labels) in enumerate(samples):
            truth[: len(labels), number] = labels
            for row, block in zip(table[:, number], features, strict=False):
                row[[numbers[x] for x in block]] = 1
        there = np.arange(lengths.max())[:, None] < lengths
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (truth[:-1][there[1:]], truth[1:][there[1:]]), 1)
        weights, steps = np.zeros(len(numbers)), np.zeros((2, 2))
        seen, seen_steps = np.full(len(numbers), 1e-3), np.full((2, 2), 1e-3)
        for _ in range(rounds):
            single, double = self._marginals(table @ weights, steps, there)
            slope = np.tensordot(truth - single, table, 2) - decay * len(samples) * weights
            slope_steps = pairs - double - decay * len(samples) * steps
            seen += slope**2
            seen_steps += slope_steps**2
            weights, steps = weights + rate * slope / np.sqrt(seen), steps + rate * slope_steps / np.sqrt(seen_steps)
        self.weights, self.steps = dict(zip(numbers, weights.tolist(), strict=True)), steps.tolist()
        self.paths: dict[Path, float] = {}

    @staticmethod
    def _marginals(scores: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of main text per block, and expected count of each pair of labels, over all pages."""
        own = np.stack([np.zeros_like(scores), scores], axis=-1)
        ahead, back = own.copy(), np.zeros_like(own)
        for i in range(1, len(own)):
            ahead[i] += np.logaddexp(ahead[i - 1][:, :1] + steps[0], ahead[i - 1][:, 1:] + steps[1])
        for i in range(len(own) - 2, -1, -1):
            after = own[i + 1] + back[i + 1]
            back[i] = np.where(there[i + 1][:, None], np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:]), 0)
        total = np.logaddexp(*ahead[0].T + back[0].T)
        both = ahead[:-1, :, :, None] + steps + (own + back)[1:, :, None, :] - total[:, None, None]
        return np.where(there, np.exp(np.minimum(ahead[..., 1] + back[..., 1] - total, 0)), 0), np.exp(both[there[1:]]).sum(axis=0)

    def labels(self, blocks: list[tuple[Path, str, int]]) -> list[bool]:
        """The likeliest labelling (Viterbi)."""
        (a, b), (c, d) = self.steps
        get, paths = self.weights.get, self.paths
        rest = main = 0.0
        choices = []
        for i, (path, text, linked) in enumerate(blocks):
            score = paths.get(path)
            if score is None:
                if len(paths) > 100_000:
                    paths.clear()
                score = paths[path] = sum(get(x, 0.0) for x in path_features(path))
            for x in text_features(text, linked):
                score += get(x, 0.0)
            if i:
                choices.append((main + c > rest + a, main + d > rest + b))
                rest, main = max(rest + a, main + c), max(rest + b, main + d) + score
            else:
                main = score
        label = main > rest
        out = [label] if blocks else []
        for choice in reversed(choices):
            label = choice[label]
            out.append(label)
        return out[::-1]


def main_text(html: str, field: BlockField) -> str:
    blocks = [*text_blocks(html)]
    return "\n\n".join(text for (_, text, _), main in zip(blocks, field.labels(blocks), strict=True) if main)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every row; the blocks of main text are joined by an empty line.

    A null or empty page, and one without main text, has the empty text. Ids may repeat or be null.
    """
    field = BlockField()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [main_text(html, field) for html in rows[2].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows[0], rows[1], pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), text_or_empty(html_column).alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, base_dir, "pages"))
