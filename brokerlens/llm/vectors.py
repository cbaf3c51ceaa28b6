"""Clean input and merged results of the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) for each id with a vector that has components, all of them finite numbers.

    Rows that repeat an id count once, with the smallest of their vectors. Rows without an id
    take no part.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where("vec_id is not null and size(vector) > 0").where(~bad).groupBy("vec_id").agg(F.min("vector").alias("vector")))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing components at the end count as 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ranked from 1, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
