"""Byte-level BPE by a rank file: a lazily built transducer encodes, a state machine decodes.

Encoding one piece of text means merging its bytes pair by pair, lowest rank first. The same
tokens come out of a single pass from left to right: a sequence of tokens is the encoding of its
bytes exactly if each neighbouring pair is the encoding of its own bytes. So after every byte
there is one token that can end there, and a transducer can follow it.

A state of the transducer holds the positions from which a longer token may still reach
further, each with the token before it and the tokens not yet certain. A token is emitted as soon
as all positions agree on it, which takes at most as many bytes as the longest token has. States
and transitions are made when text first needs them and are kept for later texts.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import text_or_empty, tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Kept transitions and kept words of one process; beyond that it starts anew.
MOST_TRANSITIONS, MOST_WORDS = 1_000_000, 1_000_000
_UNEVEN_SPACE = re.compile(r" \s|\s ")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Transducer:
    """Encodes pieces of bytes; one piece is one match of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.openings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.ends: list[tuple[int, ...]] = []
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._number(((b"", b"", ()),))

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.ends.append(state[-1][2])
        return number

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of ``data`` by the definition: join the pair of lowest rank, again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        known = self.pairs.get((before, token))
        if known is None:
            if len(self.pairs) >= MOST_TRANSITIONS:
                self.pairs.clear()
            known = self.pairs[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def _move(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that have become certain."""
        ahead, ended = [], None
        for fragment, before, tokens in self.states[number]:
            fragment += bytes((byte,))
            if fragment in self.ranks and ended is None and self._follows(before, fragment):
                ended = (b"", fragment, (*tokens, self.ranks[fragment]))
            if fragment in self.openings:
                ahead.append((fragment, before, tokens))
        state = (*ahead, ended)
        shortest = min(len(x[2]) for x in state)
        sure = next((i for i in range(shortest) if len({x[2][i] for x in state}) > 1), shortest)
        move = self._number(tuple((f, b, t[sure:]) for f, b, t in state)), state[0][2][:sure]
        self.moves[number << 8 | byte] = move
        return move

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.moves) >= MOST_TRANSITIONS:
            self._restart()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            state, sure = moves.get(state << 8 | byte) or self._move(state, byte)
            if sure:
                out += sure
        return out + [*self.ends[state]]


class Encoder:
    """Encodes texts; remembers the ids of words, that is of what stands between single spaces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.transducer = Transducer(ranks)
        self.pattern = regex.compile(pattern)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        pieces, out = self.pieces, []
        if len(pieces) >= MOST_WORDS:
            pieces.clear()
        for piece in self.pattern.findall(text):
            ids = pieces.get(piece)
            if ids is None:
                ids = pieces[piece] = array("I", self.transducer.encode(piece.encode())).tobytes()
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """A match of the pattern never reaches over a single space but starts with it, so words
        can be looked up one by one; texts with runs of white space are matched as a whole."""
        if _UNEVEN_SPACE.search(text):
            return np.frombuffer(self._ids(text), dtype=np.uint32)
        first, *rest = text.split(" ")
        words = self.words
        if len(words) >= MOST_WORDS:
            words.clear()
        for word in {*rest}.difference(words):
            words[word] = self._ids(" " + word)
        return np.frombuffer(b"".join([self._ids(first), *map(words.__getitem__, rest)]), dtype=np.uint32)


class StreamDecoder:
    """Turns ids back into text piece by piece; bytes of an unfinished character wait for the next ids."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([*map(len, tokens)], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.restart()

    def restart(self) -> None:
        self.characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.characters.decode(self.tokens[at].tobytes(), last)


_ENCODERS: dict[str, tuple[Encoder, StreamDecoder, list[str]]] = {}


def _tools(path: str) -> tuple[Encoder, StreamDecoder, list[str]]:
    if path not in _ENCODERS:
        ranks = read_ranks(path)
        decoder = StreamDecoder(ranks)
        _ENCODERS[path] = Encoder(ranks), decoder, [*map(str, range(len(decoder.lengths)))]
    return _ENCODERS[path]


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rank_file: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row; a null or empty text has no ids. Ids may repeat or be null."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tools(tokenizer_path(rank_file, RANK_FILE))[0]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part[0], pa.array([encoder.encode(x).astype(np.int32) for x in part[1].to_pylist()], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column)).mapInArrow(encode, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rank_file: str | None = None) -> DataFrame:
    """Per row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the bytes that the ids decode to).

    A null text counts as empty; ids may repeat or be null; other columns play no part.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, decimals = _tools(tokenizer_path(rank_file, RANK_FILE))
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch[1].to_pylist():
                ids = encoder.encode(text)
                written, decoded = hashlib.sha256(), hashlib.sha256()
                decoder.restart()
                for start in range(0, len(ids), 1 << 16):
                    part = ids[start : start + (1 << 16)]
                    written.update((("," if start else "") + ",".join(map(decimals.__getitem__, part.tolist()))).encode())
                    decoded.update(decoder.feed(part).encode())
                decoded.update(decoder.feed(ids[:0], last=True).encode())
                counts.append(len(ids))
                ids_sha.append(written.hexdigest())
                decoded_sha.append(decoded.hexdigest())
            yield pa.RecordBatch.from_pydict({"doc_id": batch[0], "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": ids_sha, "decoded_sha256": decoded_sha})

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column))
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and report counts and digests of both."""
    return encoding_digests(read_table(spark, base_dir, "documents"))
