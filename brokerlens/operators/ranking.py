"""Positions in a total order without gathering the rows into one task.

A window with no partition key sorts every row in a single task. Here the rows are
range-partitioned and sorted by the order instead, each row learns its place inside
its partition from ``monotonically_increasing_id`` (whose upper bits are the
partition index), and each partition is offset by the row counts of the partitions
before it — a table with one row per partition, which is broadcast back. The sorted rows
are checkpointed first: counted and numbered separately, they could be split differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.config import ensure_checkpoint_dir

_PART_SHIFT = 33


def ordered_position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """``df`` with ``name`` = 1, 2, … following ``order``, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    located = (sorted_rows
               .withColumn("_part", F.shiftright("_id", _PART_SHIFT))
               .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), _PART_SHIFT)))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    placed = located.join(F.broadcast(offsets), "_part")
    return (placed.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
            .drop("_id", "_part", "_local", "_offset"))


def position_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, … (bigint) within each group of ``groups``, following ``order``.

    A group may hold any share of the rows: all rows are put into one order, groups one after
    another, and each group's first place there is taken off. Null keys form a group; ``order``
    must be a total order within a group.
    """
    placed = ordered_position(df, [*(F.col(g).asc_nulls_last() for g in groups), *order], "_place", "bigint")
    first = placed.groupBy(*(F.col(g).alias(f"_{g}") for g in groups)).agg(F.min("_place").alias("_first"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    return placed.join(first, same).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first", *(f"_{g}" for g in groups))
