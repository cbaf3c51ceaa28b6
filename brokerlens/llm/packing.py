"""Packing documents into training sequences of fixed length, best fit first, without conflicts.

A sequence (bin) never holds two documents of one source or two near copies of one text. Open bins are
ordered by the room they have left. The search for a document starts at the bin that it would fill
best and goes on to roomier ones until a bin has no conflict; bitmaps of the sources and
duplicate clusters in the bins let it pass over all bins that can't take the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, stored, text_or_empty
from brokerlens.llm.ngram_join import similarity_components

CAPACITY = 8192
#: Pieces that one task packs; what its last bins leave open is the only loss of packing in parts.
PIECES_PER_TASK = 50_000
BITS = 64
LAYOUT = "sequence long, place int, doc_id long, piece int, start long, length int"


class Bins:
    """Open bins by room left, in a tree over all possible rooms.

    Each node has the conflicts that all bins below it share. If a document's bits are among them, no
    bin there can take it.
    """

    NONE = -1  # all bits: no bin here

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.shared = [self.NONE] * (2 * self.size)
        self.bins: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        shared = self.NONE
        for bits in self.bins[room]:
            shared &= bits
        node, tree = room + self.size, self.shared
        while node and tree[node] != shared:
            tree[node] = shared
            node >>= 1
            shared = tree[2 * node] & tree[2 * node + 1]

    def add(self, number: int, room: int, bits: int) -> None:
        self.bins[room].setdefault(bits, []).append(number)
        self._update(room)

    def take(self, length: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return (number, room, bits) of the tightest bin with room and no conflict."""
        wanted = bits | 1 << 2 * BITS  # a bit that only NONE has
        node, tree, size = length + self.size, self.shared, self.size
        while True:
            if not tree[node] & wanted:
                if node < size:
                    node *= 2
                    continue
                room = node - size
                for held, numbers in self.bins[room].items():
                    if not held & bits:
                        number = numbers.pop()
                        if not numbers:
                            del self.bins[room][held]
                        self._update(room)
                        return number, room, held
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1


def pack(pieces: list[tuple[int, int | None, int | None]], capacity: int) -> list[int]:
    """The bin of each piece (length, source, cluster), numbered from 0; longest pieces go first.

    The most frequent sources and the largest clusters have a bit of their own; beyond 64 some share
    one, which can part documents without need but never joins what conflicts.
    """
    sources = {x: 1 << i % BITS for i, (x, _) in enumerate(Counter(p[1] for p in pieces if p[1] is not None).most_common())}
    copies = {x: 1 << BITS + i % BITS for i, (x, n) in enumerate(Counter(p[2] for p in pieces if p[2] is not None).most_common()) if n > 1}
    bins, opened, out = Bins(capacity), 0, [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[i]
        bits = sources.get(source, 0) | copies.get(cluster, 0)
        found = bins.take(length, bits)
        if found is None:
            found, opened = (opened, capacity, 0), opened + 1
        out[i], room, held = found
        bins.add(out[i], room - length, held | bits)
    return out


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                     cluster_column: str | None = None, size_column: str | None = None) -> DataFrame:
    """Where every document goes: sequence, place (from 0, in its sequence), doc_id, piece, start, length.

    Lengths count UTF-8 bytes, the tokens of a byte-level model, and one end mark per piece. A longer
    document is cut into pieces that fill a sequence each, but for the last; ``start`` is a piece's
    first byte. A null or empty text is a piece of its end mark alone. Documents without a source conflict with
    no other source; repeated rows are copies, so they go to different sequences. ``cluster_column`` (bigint)
    tells which documents are near copies of each other, null for none; without it only equal texts are. ``size_column``
    gives the bytes of each text where ``docs`` no longer holds the texts; it needs ``cluster_column``.
    """
    text, inside = text_or_empty(text_column) if size_column is None else None, capacity - 1
    cluster = F.col(cluster_column).cast("long") if cluster_column else F.xxhash64(text)
    size = F.octet_length(text) if size_column is None else F.col(size_column)
    pieces = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(F.col(source_column).cast("string")).alias("hash"),
                          F.col(source_column).isNotNull().alias("known"), cluster.alias("cluster"), size.cast("long").alias("size"))
              .select("doc_id", F.when(F.col("known"), F.col("hash")).alias("source"), "cluster", "size",
                      F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / inside), F.lit(1)).cast("int") - 1)).alias("piece"))
              .select("doc_id", "source", "cluster", "piece", (F.least(F.lit(inside), F.col("size") - F.col("piece").cast("long") * inside) + 1).cast("int").alias("length")))
    pieces = stored(pieces, new_folder(docs.sparkSession, "packing"))  # counted and packed without working out the clusters twice

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        numbers = pack([(length, source, cluster) for _, source, cluster, _, length in rows], capacity)
        first = TaskContext.get().partitionId() << 32
        order = sorted(range(len(rows)), key=numbers.__getitem__)
        places, before = [], None
        for i in order:
            places.append(places[-1] + 1 if numbers[i] == before else 0)
            before = numbers[i]
        for at in range(0, len(order), 10_000):
            part = order[at : at + 10_000]
            yield pa.RecordBatch.from_pydict({
                "sequence": pa.array([first + numbers[i] for i in part], pa.int64()), "place": pa.array(places[at : at + 10_000], pa.int32()),
                "doc_id": pa.array([rows[i][0] for i in part], pa.int64()), "piece": pa.array([rows[i][3] for i in part], pa.int32()),
                "start": pa.array([rows[i][3] * inside for i in part], pa.int64()), "length": pa.array([rows[i][4] for i in part], pa.int32())})

    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    return pieces.repartition(tasks).mapInArrow(fill, LAYOUT)


def text_size(column: str) -> Column:
    """Bytes of a text in UTF-8, 0 for null."""
    return F.octet_length(text_or_empty(column)).alias("text_size")


def with_class(docs: DataFrame, name: str = "class_id") -> DataFrame:
    """``docs`` with a column ``name`` that near copies share, and ``text_size`` in place of the text.

    Texts without words share a class if they are equal. Packing needs no more than sizes, so no text is moved.
    """
    found = similarity_components(docs)
    classes = found.select(F.col("text_key").alias("_key"), F.coalesce("class_id", "text_key").alias("_class")).dropDuplicates(["_key"])
    sized = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", name)), F.xxhash64(text_or_empty("text")).alias("_key"), text_size("text"))
    return sized.join(classes, "_key", "left").withColumnRenamed("_class", name).drop("_key")


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 8,192 bytes, near copies apart."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return packed_sequences(with_class(docs), cluster_column="class_id", size_column="text_size")
