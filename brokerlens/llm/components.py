"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlens.llm.common import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one partition as (node, smallest node it is connected with here)."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "root": pa.array(map(root, nodes), pa.int64())})


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (two bigint columns) but the roots: the root is
    the smallest node that can be reached.

    Each task first reduces its edges to a forest. Then nodes are hung alternately under the
    smallest neighbour of their neighbours and of themselves until nothing changes, which takes
    a number of rounds that grows with the logarithm of the longest chain. No component is
    gathered anywhere. Edges with a null end and self-loops are left out.
    """
    layout = "node long, root long"
    first, second = edges.columns
    links = edges.select(F.col(first).alias("node"), F.col(second).alias("root")).where("node <> root")
    for size in ("parts", "whole"):  # the second time each task reads what several wrote
        links = stored(links.mapInArrow(_forest, layout), f"{folder}/forest-of-{size}")
    before, step = None, 0
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        links = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .where("node <> root").distinct())
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        hung = links.join(least, "node")
        links = (hung.select("node", F.col("least").alias("root"))
                 .unionByName(hung.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct())
        links = stored(links, f"{folder}/round={step}")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            return links
        before, step = after, step + 1
