"""Exact top-k search by inner product with MaxScore, over shards of integer vectors.

A dimension is a term, a component its weight, and a column of a shard the posting list of a term.
For a query, the highest contribution that a term can make in a shard is its bound. Terms are taken by
falling bound. Once a query has k results, the terms at the end whose bounds together can't lift
a vector over the k-th score are non-essential: the lists before them are traversed, and only
vectors that can still compete are looked up in the rest, one term after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, stored
from brokerlens.llm.vectors import as_matrix, best, usable_vectors

SHARD_VECTORS, BLOCK_QUERIES, PART = 16_384, 4_096, 2_048


def search_shard(query: np.ndarray, own: int, parts: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` best vectors for one query; ``parts`` hold (ids, postings by
    term, lowest and highest weight of each term)."""
    top_ids, top = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for ids, postings, low, high in parts:
        bounds = np.maximum(query * low, query * high)
        terms = np.argsort(-bounds)
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1][1:], 0)  # what the terms after each can add
        least = top[-1] if len(top) == k else np.iinfo(np.int64).min
        essential = len(terms) if len(top) < k else int(np.argmax(rest < least)) + 1 if (rest < least).any() else len(terms)
        scores = query[terms[:essential]] @ postings[terms[:essential]]
        alive = np.flatnonzero((scores + rest[essential - 1] >= least) & (ids != own))
        scores = scores[alive]
        for i in range(essential, len(terms)):
            scores = scores + query[terms[i]] * postings[terms[i], alive]
            compete = scores + rest[i] >= least
            alive, scores = alive[compete], scores[compete]
        top_ids, top = np.append(top_ids, ids[alive]), np.append(top, scores)
        order = np.lexsort((top_ids, -top))[:k]
        top_ids, top = top_ids[order], top[order]
    return top_ids, top


def top_inner_products(table: DataFrame, k: int = 5, every: int = 50, scale: int = 256,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors with the highest integer inner product for
    each vector whose id is divisible by ``every``, itself left out, ties to the smaller id.

    A component x counts as floor(scale * x). Vectors that are null, empty or hold null or non-finite
    components take no part; of rows with the same id one takes part; a shorter vector has 0
    where it ends. An empty table gives an empty result.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    vectors = stored(vectors, new_folder(spark, "maxscore"))
    queries = vectors.where(F.col("vec_id") % every == 0)
    shards, blocks = -(-vectors.count() // SHARD_VECTORS), -(-queries.count() // BLOCK_QUERIES)

    def numbered(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows dealt evenly to the ``n`` numbers of ``own``, and each given to all ``m`` of ``other``."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(m, 1) - 1).cast("long")))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        wanted = as_matrix(block["vector"]).astype(np.int64)
        matrix = as_matrix(shard["vector"], wanted.shape[1]).astype(np.int64)
        parts = []
        for start in range(0, len(ids), PART):
            postings = np.ascontiguousarray(matrix[start : start + PART].T)
            parts.append((ids[start : start + PART], postings, postings.min(axis=1), postings.max(axis=1)))
        wanted = np.pad(wanted, ((0, 0), (0, matrix.shape[1] - wanted.shape[1])))
        found = [(q, *search_shard(v, q, parts, k)) for q, v in zip(block["vec_id"].to_pylist(), wanted, strict=True)] if parts else []
        sizes = [len(x[1]) for x in found]
        joined = lambda i: np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)])
        return pa.table({"query_id": np.repeat(np.array([x[0] for x in found], dtype=np.int64), sizes), "vec_id": joined(1), "score": joined(2)})

    found = (numbered(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(numbered(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    return best(found, k)


def embedding_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth embedding among all."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"))
