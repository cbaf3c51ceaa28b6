"""Periodic runs against a search of all periods, word by word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from brokerlens.llm.periodic_runs import find_runs, periodic_runs, run_report
from odd_rows import odd_documents


def all_runs(words):
    """Every stretch with a period of up to a quarter of it, the smallest period first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            a, length = start - q, i - start + q
            if length >= max(6, 4 * q) and not any((a, length, p) in found for p in range(1, q)):
                found[a, length, q] = None
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repetitions(words, runs):
    dropped = {i for a, length, q in runs for i in range(a + q, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts():
    """Made up for the test: random words with cycles of all lengths put in, some inside others."""
    made = random.Random(11)
    for _ in range(300):
        words = [made.choice("abcdefgh"[: made.choice([1, 2, 3, 8])]) for _ in range(made.choice([0, 3, 5, 6, 7, 40, 200]))]
        for _ in range(made.choice([0, 1, 3])):
            cycle = [made.choice("abcdefghijkl") for _ in range(made.choice([1, 2, 3, 5, 6, 7, 10, 11, 13, 21, 43]))]
            cycle = cycle * made.choice([1, 2]) + made.choice([[], ["z"]])
            at, n = made.randint(0, len(words)), made.randint(0, 6 * len(cycle))
            words[at:at] = (cycle * 6)[:n]
        yield words


def test_runs_match_a_search_of_all_periods():
    texts = [*made_texts()]
    bounds = np.cumsum([0, *map(len, texts)])
    found = find_runs(np.array([hash(w) for text in texts for w in text], dtype=np.int64), bounds)
    wanted = [(a + start, length, q) for text, start in zip(texts, bounds.tolist(), strict=False) for a, length, q in all_runs(text)]
    assert [*map(tuple, found.tolist())] == sorted(wanted, key=lambda r: (r[0], r[2])) and len(wanted) > 200


def test_report_and_collapsed_texts(spark):
    texts = [*made_texts()]
    docs = spark.createDataFrame([(i, made + "\n".join(w) + "\t ") for i, (made, w) in enumerate(zip([" ", "", "\r\x0b"] * 100, texts, strict=True))], "doc_id long, text string")
    collapsed = {r.doc_id: r.collapsed for r in periodic_runs(docs).collect()}
    for r in run_report(docs).collect():
        runs = all_runs(texts[r.doc_id])
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2])
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        assert collapsed[r.doc_id] == without_repetitions(texts[r.doc_id], runs)
        assert r.collapsed_sha256 == hashlib.sha256(collapsed[r.doc_id].encode()).hexdigest()


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("part", "runs")
    rows = periodic_runs(docs).collect()
    assert len(rows) == 8 and all(r.runs == [] for r in rows)
    assert sorted(r.collapsed for r in rows if r.doc_id in (2, 3)) == ["", ""]
    assert run_report(docs.limit(0)).count() == 0
