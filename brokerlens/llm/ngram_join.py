"""Exact Jaccard join of documents on word shingles, as one component id per document.

The method is a grouped prefix join. All shingles follow one order, rare ones first. Two sets
that are similar enough must share a shingle in their prefixes, the first fifth or so of each
set. Documents with the same prefix and size form one group; only groups are entered in the
lists of their prefix shingles, and only lists with more than one group go on. There the groups
are expanded to their distinct sets, pairs are sifted by size and by parity bitmaps (these
filters never lose a link), and what is left is verified on the full sets.

Documents that are all similar to each other must not turn into all their pairs. So each list
first compares its members with one of them, the leader. Members that link to it are then
connected, and only pairs that lie in different components are looked at afterwards: for each
component the pair that looks most alike, then all pairs whose components are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import counted, new_folder, small_batches, stored, text_or_empty
from brokerlens.llm.components import connected_components
from brokerlens.llm.shingles import shingle_sets

#: Counters of shingle frequencies and of wanted texts; 16 and 4 MB on the driver.
FREQUENCY_BITS, TEXT_COUNTERS = 22, 2**20
BITMAP_WORDS = 16
#: So many of a prefix's smallest shingles tell whether a pair was already met in another list.
FIRST_SHINGLES = 8
#: Texts are hashed in portions of about this many bytes, which bounds a task's arrays.
PORTION = 2**19


def _chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) of portions of a batch."""
    start, size, texts = 0, 0, []
    for text in batch[column]:
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= PORTION:
            yield start, texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield start, texts


def _identity(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _parity(found: np.ndarray, width: int) -> np.ndarray:
    """``width`` bits (a power of two), each telling whether an odd number of the hashes end in its number."""
    return np.packbits((np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).astype(np.uint8))


def _least_difference(x: pa.BinaryScalar, y: pa.BinaryScalar) -> int:
    """In how many elements two sets differ at least: the wider parity bitmap is folded to the other's width."""
    x, y = (np.frombuffer(data.as_buffer(), np.uint8) for data in (x, y))
    width = min(len(x), len(y))
    return int(np.bitwise_count(np.bitwise_xor.reduce(np.concatenate([x, y]).reshape(-1, width), axis=0)).sum())


def _profiles(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, ids of its set and of its group, parity bitmap, and the prefix. Sets
    with more elements than the bitmap has bits also have a wide one, ``parity``, with a bit or more for each.

    A task gives the prefix of each group once, so that thousands of copies don't enter the
    lists thousands of times.
    """
    above, below = np.uint64(64 - FREQUENCY_BITS), np.uint64(2**40 - 1)
    frequency = counted(rows, lambda batch: ((np.concatenate([*shingle_sets(texts, width)]) >> above).astype(np.int64)
                                             for _, texts in _chunks(batch, 1)), 2**FREQUENCY_BITS)
    shared = rows.sparkSession.sparkContext.broadcast(np.minimum(frequency, 2**24 - 1))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, seen = shared.value, set()
        for batch in batches:
            for start, texts in _chunks(batch, 1):
                sizes, sets, groups, bitmaps, parities, prefixes, firsts = [], [], [], [], [], [], []
                for found in shingle_sets(texts, width):
                    n = len(found)
                    sizes.append(n)
                    sets.append(_identity(found.tobytes()) if n else None)
                    bitmaps.append(_parity(found, 64 * BITMAP_WORDS).view(np.int64))
                    parities.append(_parity(found, 1 << (n - 1).bit_length()).tobytes() if n > 64 * BITMAP_WORDS else None)
                    rank = often[(found >> above).astype(np.int64)].astype(np.uint64) << np.uint64(40) | found & below
                    prefix = found[np.argsort(rank)[: n - -(-percent * n // 100) + 1]] if n else found
                    group = _identity(prefix.tobytes() + n.to_bytes(8, "little")) if n else None
                    groups.append(group)
                    firsts.append(np.sort(prefix.view(np.int64))[:FIRST_SHINGLES])
                    prefixes.append(None if group is None or group in seen else prefix.view(np.int64))
                    seen.add(group)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch[0][start : start + len(texts)], "text_key": batch[2][start : start + len(texts)],
                    "n": pa.array(sizes, pa.int64()), "set_id": pa.array(sets, pa.int64()), "group_id": pa.array(groups, pa.int64()),
                    "bitmap": pa.array(bitmaps, pa.list_(pa.int64())), "parity": pa.array(parities, pa.binary()), "firsts": pa.array(firsts, pa.list_(pa.int64())), "prefix": pa.array(prefixes, pa.list_(pa.int64()))})

    return rows.mapInArrow(profile, "doc_id long, text_key long, n long, set_id long, group_id long, bitmap array<long>, parity binary, firsts array<long>, prefix array<long>")


def _differ(a: str, b: str) -> Column:
    """In how many bits the parity bitmaps of a pair differ; its sets differ in as many elements at least."""
    return sum((F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs that can't link, by their sizes or their parity bitmaps."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (_differ(a, b) * (100 + percent) <= (n + m) * (100 - percent))


def _sifted(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of large sets that can't link by their wide parity bitmaps."""
    names, layout = pairs.columns, pairs.schema

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [not (x.is_valid and y.is_valid) or _least_difference(x, y) * (100 + percent) <= size * (100 - percent)
                    for x, y, size in zip(batch["a_parity"], batch["b_parity"], batch["size"].to_pylist(), strict=True)]
            yield batch.select(names).filter(pa.array(keep, pa.bool_()))

    large, wide = members.where("parity is not null"), pairs
    for end in ("a", "b"):
        wide = wide.join(large.select(F.col("set_id").alias(end), F.col("n").alias(f"{end}_n"), F.col("parity").alias(f"{end}_parity")), end, "left")
    return wide.withColumn("size", F.col("a_n") + F.col("b_n")).mapInArrow(sift, layout)


def _packed(found: np.ndarray) -> bytes:
    """The upper six bytes of each hash, still in order; within a pair of texts they clash as good as never."""
    return np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    short = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 6)
    found = np.zeros((len(short), 8), dtype=np.uint8)
    found[:, 2:] = short
    return found.reshape(-1).view("<u8")


def _verified(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, a_text, b, b_text) whose full sets link.

    The sets are computed from the texts once more, only for texts that occur in a pair. A fixed
    number of counters picks them in the scan; the joins below decide. Only the set of ``b`` moves to its
    partner: those of ``a``, which often has very many partners, stay where the removal of copies has put them.
    """
    texts = pairs.select(F.explode(F.array("a_text", "b_text")))
    wanted = rows.sparkSession.sparkContext.broadcast(np.packbits(counted(
        texts, lambda batch: [batch[0].to_numpy(zero_copy_only=False) & (TEXT_COUNTERS - 1)], TEXT_COUNTERS) > 0))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, seen = np.unpackbits(wanted.value).astype(bool), set()
        for batch in batches:
            batch = batch.filter(pa.array(flags[batch[2].to_numpy(zero_copy_only=False) & (TEXT_COUNTERS - 1)]))
            for _, found in _chunks(batch, 1):
                new = {}
                for own in shingle_sets(found, width):
                    if (key := _identity(own.tobytes())) not in seen:
                        seen.add(key)
                        new[key] = _packed(own)
                yield pa.RecordBatch.from_pydict({"set_id": pa.array(new, pa.int64()), "hashes": pa.array(new.values(), pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_set"], batch["b_set"], strict=True):
                both = np.sort(np.concatenate([_unpacked(x), _unpacked(y)]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = rows.mapInArrow(sets, "set_id long, hashes binary").dropDuplicates(["set_id"])
    moved = pairs.select("a", "b").join(known.select(F.col("set_id").alias("b"), F.col("hashes").alias("b_set")), "b")
    return (moved.join(known.select(F.col("set_id").alias("a"), F.col("hashes").alias("a_set")), "a")
            .select("a", "b", "a_set", "b_set").mapInArrow(compare, "a long, b long"))


def similarity_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (size of its set of ``width``-word shingles),
    component_id, the smallest doc_id that it reaches over links, itself included, text_key
    (xxhash64 of its text), and class_id, which documents share that reach each other.

    Two documents link when 100 * intersection >= ``percent`` * union. The result is exact but for
    clashes of 64-bit hashes. A null or blank text has an empty set and links with nothing. Rows
    that repeat an id or a text each come back; a null id comes back as it is and doesn't count as
    smallest. Other columns of ``docs`` play no part. An empty table gives an empty result.
    """
    with small_batches(docs.sparkSession):  # all but the last joins runs here
        return _components(docs, id_column, text_column, width, percent)


def _components(docs: DataFrame, id_column: str, text_column: str, width: int, percent: int) -> DataFrame:
    folder = new_folder(docs.sparkSession, "ngram-join")
    text = text_or_empty(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.cast("binary").alias("text"), F.xxhash64(text).alias("text_key"))
    profiles = stored(_profiles(rows, width, percent), f"{folder}/profiles")

    members = stored(profiles.where("n > 0").groupBy("set_id", "group_id").agg(
        *(F.min(c).alias(c) for c in ("text_key", "n", "bitmap", "parity", "firsts"))), f"{folder}/members")
    shingle = Window.partitionBy("shingle")
    lists = (profiles.where("prefix is not null").select("group_id", F.explode("prefix").alias("shingle"))
             .withColumns({"low": F.min("group_id").over(shingle), "high": F.max("group_id").over(shingle)})
             .where("low < high").select("shingle", "group_id", F.lit(False).alias("crowd")).distinct())
    crowded = (members.groupBy("group_id").agg(F.count("*").alias("sets")).where("sets > 1")
               .select(F.xxhash64("group_id").alias("shingle"), "group_id", F.lit(True).alias("crowd")))
    lists = stored(lists.unionByName(crowded).join(members.select("group_id", "set_id"), "group_id").select("shingle", "crowd", "set_id"), f"{folder}/lists")

    def pairs(found: DataFrame) -> DataFrame:
        return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def member(name: str) -> DataFrame:
        return members.select(F.col("set_id").alias(name), F.struct("text_key", "n", "bitmap").alias(f"{name}_member"))

    led = pairs(lists.select(F.min("set_id").over(shingle).alias("a"), F.col("set_id").alias("b")).where("a <> b"))
    led = (led.join(member("a"), "a").join(member("b"), "b").where(_may_link("a_member", "b_member", percent))
           .select("a", F.col("a_member.text_key").alias("a_text"), "b", F.col("b_member.text_key").alias("b_text")))
    led = stored(_sifted(led, members, percent), f"{folder}/leaders")
    links = stored(_verified(led, rows, width, percent), f"{folder}/leader-links")
    joined = connected_components(links, f"{folder}/leader-components")

    # The leaders are done with, and so are lists of two. Of the others, those stay in which the rest lies in several
    # components; there, all sets outside the leader's component are compared with the rest.
    placed = (lists.withColumns({"sets": F.count("*").over(shingle), "leader": F.min("set_id").over(shingle)}).where("sets > 2")
              .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("root", "set_id"))
              .withColumn("main", F.min(F.when(F.col("set_id") == F.col("leader"), F.col("part"))).over(shingle)).where("set_id <> leader")
              .withColumns({"low": F.min("part").over(shingle), "high": F.max("part").over(shingle)}).where("low < high"))
    placed = stored(placed.join(members.drop("group_id", "parity"), "set_id").drop("root", "sets", "leader", "low", "high"), f"{folder}/open-lists")
    u, v = placed.where("part <> main").alias("u"), placed.alias("v")
    met = F.arrays_overlap(F.filter("u.firsts", lambda x: x < F.col("u.shingle")), F.col("v.firsts"))
    across = u.join(v, (F.col("u.shingle") == F.col("v.shingle")) & (F.col("u.part") != F.col("v.part"))
                    & ((F.col("v.part") == F.col("v.main")) | (F.col("u.set_id") < F.col("v.set_id")))
                    & _may_link("u", "v", percent) & (F.col("u.crowd") | ~met))
    others = across.select(F.col("u.set_id").alias("a"), F.col("u.text_key").alias("a_text"), F.col("v.set_id").alias("b"), F.col("v.text_key").alias("b_text"),
                           F.col("u.part").alias("part"), F.col("v.part").alias("other_part"),
                           (_differ("u", "v") / (F.col("u.n") + F.col("v.n"))).alias("distance")).distinct()
    others = stored(_sifted(others, members, percent), f"{folder}/others")

    # Most pairs would only say once more that their components are one.
    likely = stored(others.withColumn("end", F.explode(F.array("part", "other_part"))).groupBy("end")
                    .agg(F.min(F.struct("distance", "a", "b", "a_text", "b_text")).alias("pair")).select("pair.*").distinct(), f"{folder}/likely")
    links = stored(links.unionByName(_verified(likely, rows, width, percent)), f"{folder}/likely-links")
    joined = connected_components(links, f"{folder}/likely-components")
    apart = others.join(likely, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        apart = apart.join(joined.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    apart = stored(apart.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b", "a_text", "b_text"), f"{folder}/apart")
    more = stored(_verified(apart, rows, width, percent), f"{folder}/more-links")
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more), f"{folder}/components")

    smallest = (profiles.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    classes = smallest.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("copies").alias("rows")).where("rows > 1")
    classes = stored(smallest.join(classes, "root").select("set_id", "root", "component_id"), f"{folder}/classes")
    return (profiles.select("doc_id", "n", "set_id", "text_key").join(classes, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    "text_key", F.coalesce("root", "set_id").alias("class_id")))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates, that with the smallest id.

    A row without an id stands for its class only if all others lack one too. Documents without
    words are no duplicates of each other; of rows with the same id and text one stays.
    """
    found = similarity_components(docs, id_column, text_column)
    first = found.where("n_shingles > 0").groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("row")).select("row.doc_id", "row.text_key")
    kept = first.unionByName(found.where("n_shingles = 0").select("doc_id", "text_key").distinct()).toDF("_kept_id", "_kept_key")
    rows = docs.withColumns({"_row_id": F.col(id_column).cast("long"), "_row_key": F.xxhash64(text_or_empty(text_column))})
    match = F.col("_row_id").eqNullSafe(F.col("_kept_id")) & (F.col("_row_key") == F.col("_kept_key"))
    return rows.join(kept, match, "left_semi").dropDuplicates(["_row_id", "_row_key"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.8 or more."""
    return similarity_components(read_table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id")
