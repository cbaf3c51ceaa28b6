"""Language of documents from several pieces of evidence, fused by Bayes' rule.

A document's text is weighed by letter trigrams against every language; what the document declares
(the ``lang`` of its markup or its metadata), the suffix of its address and the languages
usual on its host are weighed with it. Host priors are smoothed in steps: a host leans on its site, a
site on all documents. All counts are taken over the whole table, and every language that a document
declares has a model, however rare it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, stored, text_or_empty
from brokerlens.llm.main_text import text_blocks

TRIGRAMS = 2**15
#: Languages whose counts a task holds at a time, and cells of the tables that texts are scored with.
HELD_LANGUAGES, CELLS = 200, 2**22
#: Hosts whose priors go to every task: a few hundred bytes each.
HOSTS_SENT = 20_000
#: How often a declaration is right, how many documents a smoothing prior counts for, how
#: likely text of no known language is beforehand, and how much a trigram counts (they overlap).
DECLARED_RIGHT, PRIOR_WEIGHT, OTHER_PRIOR, TRIGRAM_WEIGHT = 0.9, 20.0, 1e-3, 0.3
_LETTER = np.full(256, ord(" "), dtype=np.uint32)
_LETTER[0x80:] = np.arange(0x80, 0x100)
for _first in (ord("A"), ord("a")):
    _LETTER[_first : _first + 26] = np.arange(ord("a"), ord("z") + 1)


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all letter trigrams of the texts, and where those of each text begin.

    Bytes other than letters count as spaces. The first number of each text stands for
    nothing (0), as do three spaces.
    """
    data = _LETTER[np.frombuffer(b"".join(b"   " + t for t in texts), dtype=np.uint8)]
    joined = np.zeros(len(data), dtype=np.uint32)
    joined[2:] = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(17)
    joined[joined == 0] = 1
    blank = data == ord(" ")
    joined[2:][blank[2:] & blank[1:-1] & blank[:-2]] = 0
    starts = np.cumsum([0, *(len(t) + 3 for t in texts)])[:-1]
    joined[starts] = joined[starts + 1] = 0
    return joined, starts


def _declared(column: Column) -> Column:
    """A language code without region: ``en-US`` and ``EN`` are ``en``."""
    return F.nullif(F.lower(F.regexp_extract(column.cast("string"), r"^\s*([A-Za-z]{2,3})(?:[-_].*|\s*)$", 1)), F.lit(""))


class Model(NamedTuple):
    """What sets each language apart: the trigrams seen in it, one language after the other."""

    starts: np.ndarray  # of each language's trigrams, and their end
    trigrams: np.ndarray
    weights: np.ndarray  # how much likelier each is than one never seen in the language
    unseen: np.ndarray  # log chance of a trigram never seen, by language

    def scores(self, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log chance of each text in each language, and last in text of none of them.

        Languages are taken a few at a time, so memory doesn't grow with their number.
        """
        n, lengths = len(self.unseen), np.add.reduceat(found > 0, starts, dtype=np.int64)
        out = np.outer(lengths, np.append(self.unseen, -np.log(TRIGRAMS)))
        width = max(1, CELLS // len(found))
        for first in range(0, n, width):
            ends = self.starts[first : first + width + 1]
            part, table = slice(ends[0], ends[-1]), np.zeros((TRIGRAMS, len(ends) - 1), dtype=np.float32)
            table[self.trigrams[part], np.repeat(np.arange(len(ends) - 1), np.diff(ends))] = self.weights[part]
            out[:, first : first + len(ends) - 1] += np.add.reduceat(table[found], starts, axis=0, dtype=np.float64)
        return out


def trigram_counts(rows: DataFrame, languages: list[str]) -> DataFrame:
    """(language, trigram, n) of the texts that declare a language, which is given by its place in ``languages``."""
    numbers = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for number, total in totals.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"language": np.full(len(seen), number, dtype=np.int32), "trigram": seen.astype(np.int32), "n": total[seen]})
            totals.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, texts = batch.slice(start, 500), defaultdict(list)
                for declared, text in zip(part[0].to_pylist(), part[1].to_pylist(), strict=True):
                    texts[numbers[declared]].append(text)
                for number, own in texts.items():
                    found = np.bincount(trigrams(own)[0], minlength=TRIGRAMS)
                    found[0] = 0
                    totals[number] = totals[number] + found if number in totals else found
                if len(totals) > HELD_LANGUAGES:
                    yield from told()
        yield from told()

    return (rows.where("declared is not null").select("declared", F.col("text").cast("binary"))
            .mapInArrow(count, "language int, trigram int, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n")))


def _trained(rows: DataFrame, languages: list[str]) -> Model:
    table = trigram_counts(rows, languages).toArrow()
    language, trigram, n = (table[c].to_numpy() for c in ("language", "trigram", "n"))
    order = np.argsort(language, kind="stable")
    size = np.bincount(language, weights=n, minlength=len(languages))
    return Model(np.searchsorted(language[order], np.arange(len(languages) + 1)), trigram[order],
                 np.log1p(2.0 * n[order]).astype(np.float32), np.log(0.5) - np.log(size + 0.5 * (TRIGRAMS - 1)))


def _with_priors(table: DataFrame, priors: DataFrame, text_column: str, most_sent: int = HOSTS_SENT) -> DataFrame:
    """``table`` with the priors of each row's ``_host``, null for none.

    Up to ``most_sent`` hosts are sent to every task, so texts needn't move. Of more, only hosts with so large a share of the
    rows that there can't be more than that many are sent; the rest is joined by host, where no host is large
    and rows that are done or have no host are spread by their text.
    """
    hosts, rows = priors.agg(F.count("*"), F.sum("_rows")).first()
    large = F.col("_rows") * most_sent >= rows if hosts > most_sent else F.lit(True)
    sent = table.join(F.broadcast(priors.where(large).drop("_rows")), "_host", "left")
    if hosts <= most_sent:
        return sent
    spread = F.concat(F.lit(" "), F.xxhash64(text_or_empty(text_column)).cast("string"))  # keys of hosts begin with =
    rest = priors.where(~large).select(F.concat(F.lit("="), "_host").alias("_key"), F.col("_priors").alias("_rest"))
    return (sent.withColumn("_key", F.when(F.col("_priors").isNull() & F.col("_host").isNotNull(), F.concat(F.lit("="), "_host")).otherwise(spread))
            .join(rest, "_key", "left").withColumn("_priors", F.coalesce("_priors", "_rest")).drop("_key", "_rest"))


def with_language(table: DataFrame, text_column: str = "text", declared_column: str | None = "lang", host_column: str | None = "source") -> DataFrame:
    """``table`` with one more column, ``detected``: a struct of language, confidence and accepted.

    ``host_column`` holds host names; a name without dots has no address suffix. Evidence that is missing
    or null says nothing. A document is accepted if the likeliest answer is one of the languages
    that the table declares; text without letters, and text unlike all of them, has a null language and is not
    accepted. Every row comes back, repeated ones too; a column called ``detected`` is replaced.
    """
    lit = lambda value: F.lit(value).cast("string")
    declared = _declared(F.col(declared_column)) if declared_column else lit(None)
    host = F.lower(F.col(host_column).cast("string")) if host_column else lit(None)
    rows = table.select(declared.alias("declared"), host.alias("host"), text_or_empty(text_column).alias("text"))
    # A code has two or three letters, so there are never many.
    shares = {r["declared"]: r["count"] for r in rows.where("declared is not null").groupBy("declared").count().collect()}
    total, languages = sum(shares.values()), sorted(shares)
    answer = "struct<language:string,confidence:double,accepted:boolean>"
    if not languages:
        return table.withColumn("detected", F.struct(lit(None).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted")).cast(answer))

    # How many documents declare which language, by host, site and address suffix: [language, count, language, count, ...].
    n, numbers = len(languages), {x: i for i, x in enumerate(languages)}
    counts = (rows.where("host is not null").groupBy("host", "declared").agg(F.count("*").alias("n"))
              .withColumns({"site": F.substring_index("host", ".", -2), "suffix": F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)),
                            "number": F.array_position(F.lit(languages), F.col("declared")) - 1}))

    def usual(key: str, *more: str) -> DataFrame:
        sums = counts.groupBy(key, *more, "number").agg(F.sum("n").alias("n"))
        return sums.groupBy(key, *more).agg(F.flatten(F.collect_list(F.when(F.col("number").isNotNull(), F.array("number", "n")))).alias(f"_of_{key}"))

    priors = (usual("host", "site", "suffix").join(usual("site"), "site").join(usual("suffix").where("suffix is not null"), "suffix", "left")
              .join(counts.groupBy("host").agg(F.sum("n").alias("_rows")), "host")
              .select(F.col("host").alias("_host"), "_rows", F.struct("_of_host", "_of_site", "_of_suffix").alias("_priors")))
    priors = stored(priors, new_folder(table.sparkSession, "host-priors"))

    shared = table.sparkSession.sparkContext.broadcast(_trained(rows, languages))
    declaring = np.array([shares[x] for x in languages], dtype=float)
    overall, right, wrong = (declaring + 1) / (total + n), np.log(DECLARED_RIGHT), np.log((1 - DECLARED_RIGHT) / max(1, n - 1))

    def spread(pairs: np.ndarray) -> np.ndarray:
        out = np.zeros(n)
        out[pairs[::2]] = pairs[1::2]
        return out

    def leaning(own: np.ndarray, on: np.ndarray) -> np.ndarray:
        return (own + PRIOR_WEIGHT * on) / (own.sum() + PRIOR_WEIGHT)

    def prior(host: np.ndarray | None, site: np.ndarray | None, suffix: np.ndarray | None) -> np.ndarray:
        """Log chance of each language on a host, and of the host's address suffix in each."""
        if host is None:
            return np.log(overall)
        out = np.log(leaning(spread(host), leaning(spread(site), overall)))
        return out if suffix is None else out + np.log((spread(suffix) + 1) / (declaring + 2))

    @F.pandas_udf(answer)
    def judged(text: pd.Series, declared: pd.Series, host: pd.Series, site: pd.Series, suffix: pd.Series) -> pd.DataFrame:
        best, sure = [], []
        for first in range(0, len(text), 500):
            part = slice(first, first + 500)
            found, starts = trigrams([x.encode() for x in text.iloc[part]])
            scores = shared.value.scores(found, starts) * TRIGRAM_WEIGHT
            for row, said, *known in zip(scores, declared.iloc[part], host.iloc[part], site.iloc[part], suffix.iloc[part], strict=True):
                row[:n] += prior(*known)
                row[n] += np.log(OTHER_PRIOR)
                if said in numbers:
                    row += wrong
                    row[numbers[said]] += right - wrong
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            lettered = np.add.reduceat(found > 0, starts) > 0
            best += np.where(lettered, chances.argmax(axis=1), n).tolist()
            sure += np.where(lettered, chances.max(axis=1), 0).tolist()
        return pd.DataFrame({"language": [[*languages, None][i] for i in best], "confidence": sure, "accepted": [i < n for i in best]})

    return (_with_priors(table.withColumns({"_host": host, "_declared": declared}), priors, text_column)
            .withColumn("detected", judged(text_or_empty(text_column), "_declared", "_priors._of_host", "_priors._of_site", "_priors._of_suffix"))
            .select(*(F.col(f"`{c}`") for c in table.columns if c != "detected"), "detected"))


def visible_text(html: pd.Series) -> pd.Series:
    """The text of web pages without markup, scripts and styles."""
    return html.map(lambda page: "\n".join(text for _, text, _ in text_blocks(page)))


def web_evidence(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with what tells their language: ``text``, ``lang`` of the markup, and ``host``."""
    html = text_or_empty(html_column)
    return pages.withColumns({
        "text": F.pandas_udf(visible_text, "string")(html),
        "lang": F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", 1), F.lit("")),
        "host": F.nullif(F.regexp_extract(text_or_empty(url_column), r"^(?:[\w+.-]+://)?([^/?#:]+)", 1), F.lit(""))})


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document and every web page; ``table`` names where a row is from.

    Documents are judged by their text, declared language and source, pages by their visible text,
    markup and address. A row has the id of its own table, the other id is null.
    """
    docs = with_language(read_table(spark, base_dir, "documents"))
    evidence = web_evidence(read_table(spark, base_dir, "pages")).select("page_id", "text", "lang", "host")
    pages = with_language(stored(evidence, new_folder(spark, "page-evidence")), host_column="host")
    rows = [found.select(F.lit(name).alias("table"), *ids, F.col("lang").alias("declared"), "detected.*") for name, found, ids in (
        ("documents", docs, ("doc_id", F.lit(None).cast("long").alias("page_id"))),
        ("pages", pages, (F.lit(None).cast("long").alias("doc_id"), "page_id")))]
    return rows[0].unionByName(rows[1])
