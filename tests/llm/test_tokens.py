"""Token outputs against the tokenizers they stand for, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from brokerlens.llm import byte_bpe, token_store
from conftest import data_dir
from odd_rows import odd_documents


@pytest.fixture(scope="module")
def odd_docs(spark):
    return odd_documents(spark)


@pytest.fixture(scope="module")
def texts(spark, odd_docs):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    return docs.selectExpr("doc_id + 10 as doc_id", "text").union(odd_docs.where("doc_id > 1").select("doc_id", "text"))


def test_token_store_holds_what_the_tokenizer_gives(spark, texts, tmp_path):
    token_store.write_token_store(texts, str(tmp_path / "store"))
    found = {r.doc_id: r for r in token_store.read_token_store(spark, str(tmp_path / "store")).collect()}
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)), 0
    rows = sorted((r.doc_id, r.text or "") for r in texts.collect())
    assert len(found) == len(rows)
    for number, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_store.END_ID]
        assert (found[number].start, found[number].n_tokens, found[number].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [7], [5] * 1000, [*range(50)] * 60, [1, 2, 1, 2, 2, 1] * 99])
def test_grammar_gives_the_ids_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    base, rules, _, symbols = token_store.compress(ids, 2)
    assert token_store.expand(base, rules, symbols).tolist() == ids.tolist()


def test_byte_bpe_encodes_like_tiktoken(texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    model = tiktoken.Encoding("same ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.encoding_digests(texts).collect()}
    for number, text in ((r.doc_id, r.text or "") for r in texts.collect()):
        ids = model.encode_ordinary(text)
        assert found[number].n_tokens == len(ids)
        assert found[number].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[number].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
