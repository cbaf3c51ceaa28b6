"""A store of token ids, compressed by a grammar, that can be decoded from any position.

Texts are encoded in ascending id order and cut into shards of whole documents. In each shard
pairs of neighbouring ids that occur often are replaced by new symbols, again and again (Re-Pair).
A shard keeps its rules, what is left of its ids, and how many ids each rule stands for; with
these lengths a reader finds any position without decoding what comes before it.

The store is a folder of Parquet files, one row per shard:

    part, shard       place in the order: by part, then by shard
    doc_ids, lengths  its documents and how many ids each has
    n_ids, base       ids in all; symbols from ``base`` on are rules, number ``base + i`` being rule i
    rules             two little-endian unsigned 32-bit symbols per rule
    rule_lengths      ids that each rule stands for, unsigned 32-bit
    symbols           the shard's ids after replacement, unsigned 32-bit
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, text_or_empty, tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_IDS = 2**20
#: A pair is replaced if it occurs this often; rounds end when one shortens a shard by less than 2 %.
LEAST_USES = 24
MOST_WORDS = 1_000_000
MARKS = string.punctuation
SCHEMA = ("part int, shard int, doc_ids array<long>, lengths array<long>, n_ids long, base long, "
          "rules binary, rule_lengths binary, symbols binary")


def _is_latin(word: str) -> bool:
    """Whether all characters lie before U+0130; those stay letters, one by one, in lower case."""
    return word.isascii() or max(word) < "\u0130"


class WordEncoder(dict):
    """The ids of words, as little-endian unsigned 32-bit integers, worked out when first looked up.

    The tokenizer drops white space and never joins what it parts, nor letters with the marks
    after them. So a text's ids are those of its words, and a word's are those of its letters and marks.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize, self.spell = self.tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if not letters.isalpha() or not _is_latin(letters):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif letters != word:
            ids = self[letters] + self[word[len(letters) :]]
        elif not word.islower():
            ids = self[word.lower()]
        else:  # one piece to the tokenizer, which its model can take directly
            ids = array("I", [token.id for token in self.tokenize(word if word.isascii() else self.spell(word)[0][0])]).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) >= MOST_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


def compress(ids: np.ndarray, least_uses: int = LEAST_USES) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(base, rules, rule_lengths, symbols) of a sequence of ids.

    Each round counts all neighbouring pairs and replaces the frequent ones at once, where two
    overlap the more frequent.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols = ids.astype(np.uint32)
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.ones(base, dtype=np.uint32)
    while len(symbols) > 1:
        half = 16 if len(lengths) <= 2**16 else 32  # small pairs sort faster
        kind = np.dtype(f"u{half // 4}").type
        pairs = symbols[:-1].astype(kind) << kind(half) | symbols[1:].astype(kind)
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(starts, len(ordered)))
        frequent = counts >= least_uses
        chosen, uses = ordered[starts[frequent]], counts[frequent]
        if not len(chosen):
            break
        # A pair's slot names it; of pairs that share one, all but one wait for the next round.
        slots = np.full(2**20, -1, dtype=np.int32)
        slot = lambda x: ((x >> kind(half)) * kind(40503) + x) & kind(2**20 - 1)
        slots[slot(chosen)] = np.arange(len(chosen))
        which = slots[slot(pairs)]
        at = np.flatnonzero(which >= 0)
        which = which[at]
        hit = chosen[which] == pairs[at]
        at, which = at[hit], which[hit]
        weight = np.zeros(len(pairs) + 2, dtype=np.int64)
        weight[at + 1] = uses[which] * 2 + (at & 1)
        here = weight[at + 1]
        keep = (here > weight[at]) & (here > weight[at + 2])
        at, which = at[keep], which[keep]
        used = np.bincount(which, minlength=len(chosen))
        kept = used >= least_uses // 2
        number = np.cumsum(kept) - 1 + len(lengths)
        at, which = at[kept[which]], which[kept[which]]
        if len(at) < 0.02 * len(symbols):
            break
        symbols[at] = number[which]
        symbols = np.delete(symbols, at + 1)
        new = np.stack([chosen[kept] >> kind(half), chosen[kept] & kind(2**half - 1)], axis=1).astype(np.uint32)
        rules.append(new)
        lengths = np.concatenate([lengths, lengths[new[:, 0]] + lengths[new[:, 1]]])
    return base, np.concatenate(rules), lengths[base:], symbols


def expand(base: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= base)):
        pairs = rules[symbols[at] - base]
        symbols = np.repeat(symbols, 1 + (symbols >= base))
        first = at + np.arange(len(at))
        symbols[first], symbols[first + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def read_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, decoding only the symbols that cover them."""
    rules, lengths, symbols = (np.frombuffer(shard[k], dtype=np.uint32) for k in ("rules", "rule_lengths", "symbols"))
    base = shard["base"]
    sizes = np.ones(len(symbols), dtype=np.int64)
    sizes[symbols >= base] = lengths[symbols[symbols >= base] - base]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    before = int(ends[first - 1]) if first else 0
    return expand(base, rules.reshape(-1, 2), symbols[first:last])[start - before : stop - before]


_ENCODERS: dict[str, WordEncoder] = {}


def write_token_store(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                      tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts in ascending id order, each followed by ``end_id``, and write the store.

    A null text is empty, so its document has ``end_id`` alone. Null ids come first; rows that
    repeat an id stand side by side, ordered by text. An empty table writes an empty store.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_path(tokenizer_file, TOKENIZER_FILE)
        encoder = _ENCODERS[file] = _ENCODERS.get(file) or WordEncoder(file)
        part, end = TaskContext.get().partitionId(), np.array([end_id], dtype=np.uint32).tobytes()
        doc_ids, texts, size, shard = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype=np.uint32)
            base, rules, lengths, symbols = compress(ids)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64())), "n_ids": pa.array([len(ids)], pa.int64()),
                "base": pa.array([base], pa.int64()), "rules": [rules.tobytes()], "rule_lengths": [lengths.tobytes()], "symbols": [symbols.tobytes()]})

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                for doc_id, ids in zip(rows[0].to_pylist(), encoder.encode(rows[1].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SHARD_IDS:
                        yield closed()
                        doc_ids, texts, size, shard = [], [], 0, shard + 1
        if doc_ids:
            yield closed()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(shards, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), all from the decoded ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.frombuffer(row["symbols"], np.uint32))
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                data = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * n, pa.int32()), "shard": pa.array([row["shard"]] * n, pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "inside": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    store = spark.read.schema(SCHEMA).parquet(path)
    documents = (store.select("part", "shard", "doc_ids", "lengths", "base", "rules", "symbols")
                 .mapInArrow(decode, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long"))
    # Ids before a shard: those of earlier parts (one row per part) and of earlier shards of its part.
    earlier = (Window.unboundedPreceding, -1)
    sizes = store.select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("parts_before"))
    places = sizes.join(parts, "part").select("part", "shard", (F.col("parts_before") + F.coalesce(
        F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard").rowsBetween(*earlier)), F.lit(0))).alias("before"))
    return (documents.join(places, ["part", "shard"])
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to a new store and read every document back."""
    path = new_folder(spark, "token-store")
    write_token_store(read_table(spark, base_dir, "documents"), path)
    return read_token_store(spark, path)
