"""Periodic runs: stretches of a text that say the same few words again and again.

A run has a period q: words q apart are identical. The search goes through the words in order and
keeps, for each lag at which the text currently repeats itself, how long it has done so. A word
that also stood ``lag`` words earlier, in the same surroundings, lengthens the match on that
diagonal; one that didn't ends it, and a match that is long enough then becomes a run.

The surroundings keep this sparse. A frequent word alone has as many earlier occurrences as the text
is long, so diagonals follow windows of words instead, which seldom return outside runs. Inside
a run of smallest period q, a window of q words or more returns after exactly q words and not
before. So only the latest occurrence counts, and each word lengthens at most one diagonal per window
size. Windows double from 5 words on; each size finds the periods up to itself that the size before
was too short for. That is exact but for clashes of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlens.llm.common import text_or_empty
from brokerlens.llm.shingles import mix

LEAST_LENGTH, LEAST_REPEATS = 6, 4
#: Texts are searched in portions of about this many words, which bounds a task's arrays.
PORTION = 2**18
LAYOUT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts that lie one after another.

    ``words`` holds a 64-bit hash per word, ``bounds`` where each text begins and where the last
    ends. A run has at least ``LEAST_LENGTH`` words and ``LEAST_REPEATS`` periods, and no word
    next to it continues its period.
    """
    size, below = LEAST_LENGTH - 1, 0
    total = len(words)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    texts = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    windows = mix(words.view(np.uint64) ^ mix(texts + np.uint64(1)))
    if total < size:
        return np.zeros((0, 3), dtype=np.int64)
    joined = windows[: total - size + 1].copy()
    for i in range(1, size):
        joined = mix(joined) + windows[i : total - size + 1 + i]
    windows[: len(joined)] = mix(joined)
    at = np.flatnonzero(np.arange(len(joined)) + size <= ends[: len(joined)])
    found = [np.zeros((0, 3), dtype=np.int64)]
    while len(at):
        values = windows[at]
        ordered = np.sort(values)  # most windows occur once; they are sifted out before the slower sort
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            break
        place = np.searchsorted(twice, values)
        at = at[twice[np.minimum(place, len(twice) - 1)] == values]
        values = windows[at]
        order = np.argsort(values, kind="stable")
        again = values[order[1:]] == values[order[:-1]]
        lags = np.zeros(len(at), dtype=np.int64)
        lags[order[1:][again]] = at[order[1:][again]] - at[order[:-1][again]]
        chosen = (lags > below) & (lags <= size)
        spots, lag = at[chosen], lags[chosen]
        if len(spots):
            first = np.flatnonzero(np.concatenate([[True], (np.diff(spots) != 1) | (np.diff(lag) != 0)]))
            last = np.append(first[1:], len(spots)) - 1
            start, period = spots[first] - lag[first], lag[first]
            length = spots[last] + size - start
            found.append(np.stack([start, length, period], axis=1)[length >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * period)])
        # A window of twice the size returns only where both of its halves do.
        returns = np.zeros(total + size, dtype=bool)
        returns[at] = True
        at = at[returns[at + size] & (at + 2 * size <= ends[at])]
        windows[at] = mix(mix(windows[at]) + windows[at + size])
        below, size = size, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[bytes]) -> Iterator[tuple[np.ndarray, str]]:
    """(runs, text without the repetitions) of each text."""
    words = [text.split() for text in texts]  # at ASCII white space, as texts are bytes
    bounds = np.concatenate([[0], np.cumsum([*map(len, words)])]).astype(np.int64)
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), dtype=np.int64, count=int(bounds[-1]))
    runs = find_runs(hashes, bounds)
    places = np.searchsorted(runs[:, 0], bounds)
    for text, start, first, last in zip(words, bounds.tolist(), places.tolist(), places[1:].tolist(), strict=False):
        own = runs[first:last] - [start, 0, 0]
        if len(own):
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield own, b" ".join(text).decode()


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, runs (start, length and period in words, by start, then period), and collapsed, the
    text without what runs repeat: of each run only its first period stays, words joined by one space.

    Words are what ASCII white space parts, upper and lower case apart. A null or blank text has no runs and
    collapses to nothing. Ids may repeat or be null; other columns play no part. A text is searched
    as a whole, so a task needs about 60 bytes per word of its longest text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size = [], 0
                while start + len(texts) < batch.num_rows and size < 6 * PORTION:
                    texts.append(batch[1][start + len(texts)].as_py())
                    size += len(texts[-1])
                found = [*_searched(texts)]
                runs = np.concatenate([x[0] for x in found])
                spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], ["start", "length", "period"])
                offsets = np.concatenate([[0], np.cumsum([len(x[0]) for x in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch[0].slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), spans),
                                                  pa.array([x[1] for x in found], pa.string())], ["doc_id", "runs", "collapsed"])
                start += len(texts)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).cast("binary")).mapInArrow(search, LAYOUT)


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_runs, the longest run (start, length, period, and a thousand times how often its
    period fits; nulls without a run) and digests of all runs and of the collapsed text."""
    longest = F.get(F.array_sort("runs", lambda x, y: F.when(x["length"] != y["length"], F.when(x["length"] > y["length"], -1).otherwise(1))
                                 .when(x["start"] != y["start"], F.when(x["start"] < y["start"], -1).otherwise(1))
                                 .otherwise(F.when(x["period"] < y["period"], -1).when(x["period"] > y["period"], 1).otherwise(0))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return periodic_runs(docs, id_column, text_column).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_longest.start", "_longest.length", "_longest.period",
        F.floor(F.expr("1000 * _longest.length div _longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
