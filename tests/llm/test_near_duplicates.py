"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from brokerlens.llm import ngram_join
from brokerlens.llm.components import connected_components
from brokerlens.llm.ngram_join import one_of_each, similarity_components
from odd_rows import odd_documents


@pytest.fixture(scope="module")
def odd_docs(spark):
    return odd_documents(spark)


def brute_force(rows):
    sets, least = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_components_match_all_pairs(spark):
    made = random.Random(5)
    rows = []
    for _ in range(12):  # families whose members drift apart, so that chains of links matter
        words = [f"w{made.randrange(60)}" for _ in range(made.choice([3, 5, 40, 90]))]
        for _ in range(made.choice([1, 3, 12])):
            rows.append((len(rows), made.choice([" ", "\t", "  "]).join(words)))
            words = [f"w{made.randrange(60)}" if made.random() < 0.02 else w for w in words]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "É a b c d"), (906, "é a b c d")]
    docs = spark.createDataFrame(made.sample(rows, len(rows)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_components(docs).collect()}
    assert found == brute_force(rows)
    assert similarity_components(docs.limit(0)).count() == 0


def test_few_pairs_are_compared_in_full(spark, monkeypatch):
    """Texts made up for the test: a family whose members are about as similar as a link asks for, and long texts that share one passage."""
    made, rows, compared = random.Random(11), [], []
    words = [f"w{i}" for i in range(400)]
    for _ in range(60):
        changed = set(made.sample(range(5, 395, 20), 5))
        rows.append((len(rows), " ".join(f"x{made.random()}" if i in changed else w for i, w in enumerate(words))))
    passage = " ".join(f"p{i}" for i in range(700))
    for _ in range(30):
        rows.append((len(rows), " ".join([passage, *(f"y{made.random()}" for _ in range(2800))])))
    verified = ngram_join._verified

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_verified", counting)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows)
    assert sum(compared) < 3 * len(rows), compared


def test_one_document_of_each_class_stays(odd_docs):
    kept = one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 2, 3, 4, 6]


def test_components_of_a_long_chain_and_a_star(spark, tmp_path):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7), str(tmp_path / "c"))
    roots = {r.node: r.root for r in found.collect()}
    assert all(roots.get(i, i) == 0 for i in range(301)) and all(roots.get(i, i) == 1000 for i in range(1000, 1400))
