"""Packing related documents into training sequences, found through an index of their tokens.

Documents longer than a sequence fill whole sequences by themselves; what is left of each, and every
shorter document, looks for company. These rests are dealt into shards, each with an inverted index that scores
by BM25 with counts over all documents. A shard takes its first unused rest as seed, asks the index for
the unused ones most like it, and fills the sequence with them in that order. The one that no longer fits is
cut, and its remainder seeds the next sequence. So all sequences are full but a shard's last, which
is cut into powers of two, lengths that need no padding.

Rests that share their most telling tokens get neighbouring places in the order that shards are cut from, so
related documents meet in one shard however many shards there are. A shard has about the same number of
tokens at any scale, and a token that very many documents share is split over as many shards as needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.byte_bpe import PATTERN, read_ranks
from brokerlens.llm.common import counted, new_folder, stored, text_or_empty, tokenizer_path
from brokerlens.llm.shingles import mix

RANK_FILE = "byte_bpe_50k.tiktoken"
CAPACITY, END_ID = 2048, 1
#: Token ids are kept in two bytes.
VOCABULARY = 2**16
SHARD_TOKENS = 2**21
#: Texts are encoded in portions of about this many characters.
PORTION = 2**22
#: BM25's usual constants: how soon repeats of a token stop to count, and how much a document's length does.
K1, B = 1.2, 0.75
#: White space other than the space and the line feed.
OTHER_SPACE = frozenset(c for c in map(chr, range(0x3001)) if c.isspace()) - {" ", "\n"}
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes; the stretches lie one after another."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(data), BASE, dtype=np.uint64)
    powers = np.multiply.accumulate(powers, out=powers)
    sums = np.add.reduceat(BYTE_VALUES[data] * powers, starts)
    np.multiply.accumulate(np.full(len(data), pow(BASE, -1, 2**64), dtype=np.uint64), out=powers)
    return mix(mix(sums * powers[starts]) + lengths.astype(np.uint64))


class TokenEncoder:
    """Ids of many texts at once by a byte-level BPE vocabulary, as unsigned 16-bit integers.

    The split pattern never joins what single spaces or line feeds part. So each distinct word of the
    texts is encoded once, all of them in one string, and the texts are put together from their ids. Words are
    told apart by 64-bit hashes. Texts with other white space are encoded as a whole.
    """

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(VOCABULARY, dtype=bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] in (b" ", b"\n")]] = True

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.uint16)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # A line feed before each text gives its first word the form of the others; its id is left out below.
        data = [f"\n{text}".encode() for text in texts]
        joined = np.frombuffer(b"".join(data), dtype=np.uint8)
        starts = np.flatnonzero((joined == 0x20) | (joined == 0x0A))
        sizes = np.diff(np.append(starts, len(joined)))
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, data)]))
        uneven = np.add.reduceat(sizes == 1, bounds[:-1]) > 0 if texts else []
        everything = "".join(texts)
        found = [c for c in OTHER_SPACE if c in everything]

        _, first, used = np.unique(word_hashes(joined, starts, sizes), return_index=True, return_inverse=True)
        ids = self._whole(joined[spans(starts[first], sizes[first])].tobytes().decode())
        opening = np.flatnonzero(self.opens[ids])
        lengths = np.diff(np.append(opening, len(ids)))
        ids, ends = ids[spans(opening[used], lengths[used])], np.append(0, np.cumsum(lengths[used]))[bounds].tolist()
        return [self._whole(text) if odd or any(c in text for c in found) else ids[start + 1 : end]
                for text, odd, start, end in zip(texts, uneven, ends, ends[1:], strict=False)]


_ENCODERS: dict[str, TokenEncoder] = {}


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _terms(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, token, uses) of texts that lie one after another, by document and token."""
    documents = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(np.append(starts, len(ids))))
    found = np.sort(documents << np.uint64(16) | ids)
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
    return (found[first] >> np.uint64(16)).astype(np.int64), (found[first] & np.uint64(0xFFFF)).astype(np.int64), np.diff(np.append(first, len(found)))


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids, starts) of a binary column."""
    data = [x.as_py() for x in column]
    return np.frombuffer(b"".join(data), np.uint16), np.cumsum([0, *(len(x) // 2 for x in data)])[:-1]


def _weights(uses: np.ndarray, lengths: np.ndarray, mean: float, rarity: np.ndarray) -> np.ndarray:
    return rarity * uses * (K1 + 1) / (uses + K1 * (1 - B + B * lengths / mean))


class Index:
    """An inverted index of one shard: for each token, the documents that hold it and its weight there."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, rarity: np.ndarray, mean: float):
        lengths = np.diff(np.append(starts, len(ids)))
        self.size, documents, tokens, uses = len(starts), *_terms(ids, starts)
        telling = rarity[tokens] > 0
        documents, tokens, uses = documents[telling], tokens[telling], uses[telling]
        weights = _weights(uses, lengths[documents], mean, rarity[tokens])
        order = np.argsort(tokens, kind="stable")
        self.documents, self.weights = documents[order], weights[order]
        self.places = np.searchsorted(tokens[order], np.arange(VOCABULARY + 1))

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the distinct tokens of ``ids``."""
        tokens = np.unique(ids).astype(np.int64)
        lists = [slice(a, b) for a, b in zip(self.places[tokens].tolist(), self.places[tokens + 1].tolist(), strict=True) if a < b]
        if not lists:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.documents[x] for x in lists]), np.concatenate([self.weights[x] for x in lists]), self.size)


def fill_sequences(ids: np.ndarray, starts: np.ndarray, index: Index, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(sequence, offset, document, start, length) of each piece; the last sequences have powers of two as lengths."""
    lengths = np.diff(np.append(starts, len(ids)))
    unused, left = np.ones(len(starts), dtype=bool), int(len(ids))
    sequence, seed, begun, following = 0, -1, 0, 0
    while left:
        room = capacity if left >= capacity else 1 << left.bit_length() - 1
        left -= room
        if seed < 0:
            while not unused[following]:
                following += 1
            seed, begun = following, 0
            unused[seed] = False
        offset, near, scores = 0, iter(()), None
        while True:
            length = min(room - offset, int(lengths[seed]) - begun)
            yield sequence, offset, seed, begun, length
            offset, begun = offset + length, begun + length
            if offset == room:
                break
            if scores is None:
                scores = np.where(unused, index.scores(ids[starts[seed] : starts[seed] + lengths[seed]]), -1)
            seed = next(near, -1)
            if seed < 0:  # the next best; equal scores in the shard's order
                few = min(16, len(scores))
                least = np.partition(scores, -few)[-few]
                best = np.flatnonzero(scores >= max(least, 0))
                best = best[np.argsort(-scores[best], kind="stable")][:few]
                scores[best] = -1
                near = iter(best.tolist())
                seed = next(near)
            unused[seed], begun = False, 0
        if begun == lengths[seed]:
            seed = -1
        sequence += 1


def lexical_sequences(docs: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text",
                      rank_file: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Which sequence each piece of each document goes to: doc_id, start (its document's ids before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset there.

    A document is its text's ids and ``end_id``; of a null or empty text only that is left. Each id lies in exactly one
    piece. Ids of documents may repeat or be null; other columns play no part. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "lexical-packing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole sequences of long documents, and every document's rest with its ids."""
        file = tokenizer_path(rank_file, RANK_FILE)
        encoder = _ENCODERS[file] = _ENCODERS.get(file) or TokenEncoder(file)
        sequence, end = TaskContext.get().partitionId() << 33, np.array([end_id], dtype=np.uint16)
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                rows, texts, size = [], [], 0
                while first + len(texts) < batch.num_rows and size < PORTION:
                    texts.append(batch[1][first + len(texts)].as_py())
                    size += len(texts[-1])
                doc_ids, first = batch[0][first : first + len(texts)].to_pylist(), first + len(texts)
                for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                    ids = np.append(ids, end)
                    for start in range(0, len(ids), capacity):
                        part = ids[start : start + capacity]
                        full = len(part) == capacity
                        rows.append((doc_id, start, len(part), _crc(part) if full else None, len(ids), sequence if full else None, 0, None if full else part.tobytes()))
                        sequence += 2 * full
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), [pa.int64()] * 7 + [pa.binary()], strict=True)], names)

    names = [x.split()[0] for x in PIECES.split(", ")] + ["ids"]
    text = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    pieces = stored(text.mapInArrow(encode, f"{PIECES}, ids binary"), f"{folder}/pieces")
    rests = pieces.where("ids is not null")
    many, tokens = rests.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()

    uses = counted(rests.select("ids"), lambda batch: [_terms(*_joined(batch[0]))[1]], VOCABULARY).astype(float)
    known = spark.sparkContext.broadcast((np.maximum(np.log((many - uses + 0.5) / (uses + 0.5)), 0), tokens / max(many, 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each rest with its two weightiest tokens as one number."""
        rarity, mean = known.value
        for batch in batches:
            ids, starts = _joined(batch["ids"])
            documents, tokens, uses = _terms(ids, starts)
            weights = _weights(uses, np.diff(np.append(starts, len(ids)))[documents], mean, rarity[tokens])
            order = np.lexsort((-weights, documents))
            first = np.searchsorted(documents, np.arange(len(starts)))
            second = np.minimum(first + 1, np.append(first[1:], len(documents)) - 1)
            yield batch.append_column("topic", pa.array(tokens[order[first]] << 16 | tokens[order[second]]))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        shard = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        ids, starts = _joined(shard["ids"])
        found = np.array([*fill_sequences(ids, starts, Index(ids, starts, *known.value), capacity)], dtype=np.int64)
        sequence, offset, document, start, length = found.T
        at = starts[document] + start
        rows = shard.take(pa.array(document))
        first = TaskContext.get().partitionId() << 33 | 1
        out = [rows["doc_id"], pa.array(rows["start"].to_numpy() + start), pa.array(length), pa.array([_crc(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)], pa.int64()),
               rows["doc_tokens"], pa.array(first + 2 * sequence), pa.array(offset)]
        yield pa.RecordBatch.from_arrays(out, names[:7])

    shards = max(1, -(-tokens // SHARD_TOKENS))
    related = rests.select("doc_id", "start", "doc_tokens", "ids").mapInArrow(place, "doc_id long, start long, doc_tokens long, ids binary, topic long")
    order = ["topic", "doc_id", F.xxhash64("ids")]
    packed = related.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInArrow(fill, PIECES)
    return pieces.where("ids is null").drop("ids").unionByName(packed)


def document_neighbourhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, next to those most like them."""
    return lexical_sequences(read_table(spark, base_dir, "documents"))
