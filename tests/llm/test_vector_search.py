"""Vector searches against every inner product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from brokerlens.llm.curve_search import near_neighbours
from brokerlens.llm.maxscore import top_inner_products
from conftest import data_dir

ODD = [(900_000, None), (900_100, [None] * 64), (900_200, [float("nan")] * 64), (900_300, [float("inf")] * 64)]


@pytest.fixture(scope="module")
def table(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").selectExpr("vec_id", "embedding", "'extra' as score", "'extra' as rank")
    odd = spark.createDataFrame(ODD, "vec_id long, embedding array<float>").selectExpr("vec_id", "embedding", "'' as score", "'' as rank")
    return table.unionByName(odd)


@pytest.fixture(scope="module")
def vectors(table):
    rows = sorted((r.vec_id, r.embedding) for r in table.where("vec_id < 900000 and embedding is not null").collect())
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)


def exact(ids, matrix, every, k):
    for i in np.flatnonzero(ids % every == 0):
        scores = matrix @ matrix[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        yield from ((ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1))


def test_integer_search_is_exact(table, vectors):
    ids, matrix = vectors
    found = sorted(tuple(r)[:4] for r in top_inner_products(table).select("query_id", "rank", "vec_id", "score").collect())
    assert found == sorted(exact(ids, np.floor(256 * matrix).astype(np.int64), 50, 5))


def test_curves_find_most_neighbours(table, vectors):
    ids, matrix = vectors
    rows = near_neighbours(table).collect()
    assert max(r["rank"] for r in rows) == 20
    found = {(r.query_id, r.vec_id) for r in rows}
    wanted = {(q, v) for q, _, v, _ in exact(ids, matrix, 20, 20)}
    assert len(found) == len(rows) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_narrow_ranges_find_most_neighbours_among_many_vectors(spark):
    """Vectors without structure, one of them very often."""
    matrix = np.random.default_rng(5).normal(size=(50_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[30_000:33_000] = matrix[7]
    ids = np.arange(len(matrix))
    rows = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": pa.array([*matrix], pa.list_(pa.float64()))}))
    found = near_neighbours(rows, every=500).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 100
    least = {q: s for q, rank, _, s in exact(ids, matrix, 500, 20) if rank == 20}
    assert (found["score"] >= found["query_id"].map(least) - 1e-12).mean() >= 0.9


@pytest.mark.parametrize("search", [top_inner_products, near_neighbours])
def test_few_rows_and_ties(spark, search):
    rows = spark.createDataFrame([(i, [1.0, 0.5]) for i in (0, 1, 2)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in search(rows).orderBy("rank").collect()] == [1, 2]
    assert search(rows.limit(0)).count() == 0
