"""Lexical packing: ids by the tokenizer, every id placed once, no padding, and related neighbours."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from brokerlens.llm.lexical_packing import B, K1, Index, TokenEncoder, lexical_sequences
from conftest import data_dir
from odd_rows import odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [[*x.ids, 1] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_those_of_the_tokenizer(spark):
    """Made-up strings of everything that splits words, and whole documents."""
    made = random.Random(3)
    parts = [" ", " ", " ", "\n", "\t", "  ", "a", "The", "don't", "x's", "'", "…", ".", ",", "!?", "42", "é", "ß", "Ünter", "中文", "\U0001f600", " ", "_", "<|endoftext|>", "\x00", "ǆ", "́", "ª", "\x1c", "\x85"]
    texts = ["".join(made.choices(parts, k=made.randint(0, 12))) for _ in range(20_000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("text").collect()]
    found = TokenEncoder(FILE.replace("json", "tiktoken")).encode(texts)
    for text, own, ids in zip(texts, found, plain_ids(texts), strict=True):
        assert own.tolist() == ids[:-1], repr(text)
    assert TokenEncoder(FILE.replace("json", "tiktoken")).encode([]) == []


def check(docs, capacity):
    rows = docs.collect()
    found = lexical_sequences(docs, capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end and length > 0
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0
    wanted = defaultdict(Counter)
    for row, ids in zip(rows, plain_ids([r.text for r in rows]), strict=True):
        wanted[row.doc_id][tuple(ids)] += 1
    for doc_id, texts in wanted.items():
        (ids, copies), *others = texts.items()
        assert not others
        covered = Counter(i for p in pieces[doc_id] for i in range(p.start, p.start + p.length))
        assert covered == Counter({i: copies for i in range(len(ids))})
        for p in pieces[doc_id]:
            assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    assert set(pieces) == set(wanted)
    return found


def test_every_id_is_placed_once(spark):
    docs = odd_documents(spark).withColumnRenamed("n", "topic").withColumnRenamed("part", "ids")
    check(docs, 64)
    check(docs, 2048)
    check(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("doc_id is not null"), 2048)
    assert lexical_sequences(docs.limit(0)).count() == 0


def test_scores_are_bm25():
    made = random.Random(4)
    texts = [[made.randrange(30) for _ in range(made.randint(1, 40))] for _ in range(50)]
    many, mean = len(texts), sum(map(len, texts)) / len(texts)
    df = Counter(t for text in texts for t in set(text))
    rarity = np.zeros(2**16)
    for t, n in df.items():
        rarity[t] = max(0, math.log((many - n + 0.5) / (n + 0.5)))
    index = Index(np.array([t for x in texts for t in x], np.uint16), np.cumsum([0, *map(len, texts)])[:-1], rarity, mean)
    plain = [sum(rarity[t] * x.count(t) * (K1 + 1) / (x.count(t) + K1 * (1 - B + B * len(x) / mean)) for t in set(texts[0])) for x in texts]
    assert np.allclose(index.scores(np.array(texts[0], np.uint16)), plain, rtol=1e-5)


def test_documents_on_one_subject_meet(spark):
    """Made-up documents on forty subjects; most neighbours in a sequence share theirs."""
    made = random.Random(5)
    subjects = [[f"{a}{b}" for b in made.sample(["ing", "er", "ist", "ed", "ly", "ment"], 4)] for a in made.sample([x + y + z for x in "bdfgklmn" for y in "aeiou" for z in "prstv"], 40)]
    docs = spark.createDataFrame([(i, " ".join(made.choices(subjects[i % 40] + ["the", "and", "of"], k=60))) for i in range(1200)], "doc_id long, text string")
    held = defaultdict(list)
    for r in sorted(lexical_sequences(docs, 1024).collect(), key=lambda r: r.offset):
        held[r.sequence_id].append(r.doc_id % 40)
    pairs = [a == b for x in held.values() for a, b in zip(x, x[1:], strict=False)]
    assert sum(pairs) > 0.8 * len(pairs)
