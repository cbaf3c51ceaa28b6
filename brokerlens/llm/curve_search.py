"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve orders all vectors by their place on a Hilbert curve through a random projection, shifted
against the grid. Every ordering is cut into ranges of equally many vectors. A query looks at its own
range and the two beside it on every curve; what the curves find is merged and ranked by the
true inner product of the original vectors.

The number of ranges is fixed, so a query looks at the same share of all vectors at every size of the
table. Vectors without any structure are the hardest case and set that share: see ``RANGES``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, stored
from brokerlens.llm.hilbert import hilbert_keys
from brokerlens.llm.vectors import as_matrix, usable_vectors

CURVES, AXES, BITS = 12, 6, 8
#: Ranges of each curve. Three of 40 on 12 curves hold 0.92 of the true neighbours among 50,000 random vectors
#: of 64 components, with fewer comparisons than a search of everything.
RANGES = 40
#: A range has at least so many vectors; a small table has fewer ranges instead.
LEAST_RANGE = 64
#: The most vectors and queries, about, that one group of rows holds; larger ranges are searched in parts.
GROUP = 2**17
TIE_BITS = 15


def curve_keys(matrix: np.ndarray, curve: int) -> np.ndarray:
    """Place of each vector on one curve; the length of a vector plays no part in it."""
    random = np.random.default_rng([curve, matrix.shape[1]])
    projection = random.normal(size=(matrix.shape[1], AXES))
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    spread = 1 / (1 + np.exp(-1.6 * unit @ projection))  # near to even over 0..1 in every axis
    shift = random.uniform(0, 1 / 8, size=AXES)
    return hilbert_keys(((spread * 7 / 8 + shift) * 2**BITS).astype(np.int64).clip(0, 2**BITS - 1), BITS)


def places(matrix: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
    """Places on one curve with vectors of equal keys spread out by their ids, so that any number of
    copies of one vector can be cut into ranges."""
    spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TIE_BITS)
    return curve_keys(matrix, curve) << TIE_BITS | spread.astype(np.int64)


def nearest(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, ids, scores) of the ``k`` highest inner products, ties to the smaller id."""
    for start in range(0, len(queries), 256):
        rough = queries[start : start + 256] @ matrix.T
        rough[query_ids[start : start + 256, None] == ids] = -np.inf
        for own, query, row in zip(query_ids[start:], queries[start:], rough, strict=False):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            at = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            scores = (matrix[at] * query).sum(axis=1)
            order = np.lexsort((ids[at], -scores))[:k]
            yield own, ids[at[order]], scores[order]


def near_neighbours(table: DataFrame, k: int = 20, every: int = 20, ranges: int = RANGES,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest vectors found for each vector whose id is
    divisible by ``every``, itself left out, by inner product, ties to the smaller id.

    A query looks at three of the ``ranges`` of each curve. Vectors that are null, empty,
    zero or hold null or non-finite components take no part; of rows with the same id one takes part; a shorter
    vector has 0 where it ends. An empty table gives an empty result.
    """
    spark = table.sparkSession
    number = "float" if isinstance(table.schema[vector_column].dataType.elementType, FloatType) else "double"
    vectors = (usable_vectors(table, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
               .select("vec_id", F.col("vector").cast(f"array<{number}>")))
    vectors = stored(vectors, f"{new_folder(spark, 'curve-search')}/vectors")
    asked = F.col("vec_id") % every == 0
    n, n_asked, width = vectors.agg(F.count("*"), F.count_if(asked), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    ranges = max(1, min(ranges, n // LEAST_RANGE))
    slices, portions = -(-max(n, 1) // (ranges * GROUP)), -(-max(3 * n_asked, 1) // (ranges * GROUP))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, ids = as_matrix(batch["vector"], width), batch["vec_id"].to_numpy()
            for curve in range(CURVES if len(ids) else 0):
                yield pa.RecordBatch.from_pydict({"curve": pa.array(np.full(len(ids), curve, np.int32)), "key": places(matrix, ids, curve)})

    # Where each curve is cut: CURVES times ranges numbers, whatever the table's size.
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = {row["curve"]: np.array(row["cuts"]) for row in
            vectors.mapInArrow(keys, "curve int, key long").groupBy("curve").agg(F.percentile_approx("key", shares, 10_000).alias("cuts")).collect()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, ids = as_matrix(batch["vector"], width), batch["vec_id"].to_numpy()
            for curve in range(CURVES if len(ids) else 0):
                at = np.searchsorted(cuts[curve], places(matrix, ids, curve), side="right") if ranges > 1 else np.zeros(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), curve, np.int32)), pa.array(at.astype(np.int32)), *batch.columns],
                                                 ["curve", "range", "vec_id", "vector"])

    def parts(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    layout, group = f"curve int, range int, vec_id long, vector array<{number}>", ["curve", "range", "slice", "portion"]
    part = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    placed = (vectors.mapInArrow(place, layout).withColumn("slice", part(slices)).withColumn("portion", parts(portions)))
    first = F.greatest(F.lit(0), F.least(F.col("range") - 1, F.lit(ranges - 3)))  # the curve's ends have three ranges too
    queries = (vectors.where(asked).mapInArrow(place, layout)
               .withColumn("range", F.explode(F.sequence(first, F.least(first + 2, F.lit(ranges - 1)))))
               .withColumn("portion", part(portions)).withColumn("slice", parts(slices)))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            found = [*nearest(block["vec_id"].to_numpy(), as_matrix(block["vector"], width), asked["vec_id"].to_numpy(), as_matrix(asked["vector"], width), k)]
        return pa.table({"query_id": pa.array([x[0] for x in found], pa.int64()), "vec_ids": pa.array([x[1] for x in found], pa.list_(pa.int64())),
                         "scores": pa.array([x[2] for x in found], pa.list_(pa.float64()))})

    found = (placed.groupBy(group).cogroup(queries.groupBy(group))
             .applyInArrow(search, "query_id long, vec_ids array<long>, scores array<double>"))
    hits = F.transform(F.arrays_zip("scores", "vec_ids"), lambda x: F.struct((-x["scores"]).alias("far"), x["vec_ids"].alias("vec_id")))
    # Curves find the same neighbour more than once; sorted, its entries are side by side.
    ranked = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list(hits))).alias("hits"))
    once = F.transform(F.array("hits"), lambda all_: F.filter(all_, lambda x, i: (i == 0) | (x["vec_id"] != F.get(all_, i - 1)["vec_id"])))[0]
    return (ranked.select("query_id", F.posexplode(F.slice(once, 1, k)).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest found for every twentieth embedding among all."""
    return near_neighbours(read_table(spark, base_dir, "embeddings"))
