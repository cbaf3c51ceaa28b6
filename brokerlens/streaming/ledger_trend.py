"""Per-period commission, profit, payout and active advisors, kept current as ledger rows arrive.

The stream aggregates at (period key, advisor) grain in Spark's checkpointed state
store and emits, per micro-batch, the pairs it changed with their current totals
(update mode). Those replace their rows in a pair table; the periods touched are
then recomputed from the pair table and replaced in the result table. Distinct
advisors stay exact because a pair row exists once per advisor and period; the
state and both tables grow with periods × advisors, not with ledger rows.
Late rows for old periods simply update those periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import table_path
from brokerlens.functions.amounts import sum0
from brokerlens.functions.periods import parse_period
from brokerlens.streaming.common import (
    overwrite_partitions,
    read_if_exists,
    run_until_caught_up,
    source_stream,
    stream_root,
)

PARTS = 16
SUM_TYPE = "decimal(28,2)"
RESULT_COLUMNS = ("period_key", "period_date", "commission", "company_profit", "advisor_payout", "advisors")


def _part() -> F.Column:
    # period keys may be empty text, which a partition folder cannot hold, so the
    # tables are partitioned by a hash bucket of the key instead of the key itself
    return F.pmod(F.hash("period_key"), F.lit(PARTS)).alias("_part")


def pair_totals(rows: DataFrame) -> DataFrame:
    """Running totals per (period key, advisor); the advisor may be null."""
    return rows.where(F.col("period_key").isNotNull()).groupBy("period_key", "advisor").agg(
        F.sum("commission").alias("commission"),
        F.sum("company_profit").alias("company_profit"),
        F.sum("advisor_payout").alias("advisor_payout"),
        F.count(F.lit(1)).alias("rows"),
    )


def period_rows(pairs: DataFrame) -> DataFrame:
    """Period results from pair totals: sums (0 when none) and distinct named advisors."""
    return pairs.groupBy("_part", "period_key").agg(
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        F.count("advisor").alias("advisors"),
    ).withColumn("period_date", parse_period("period_key"))


def _merge_batch(root: str):
    pairs_path, result_path = f"{root}/pairs", f"{root}/result"

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.select(_part(), *updates.columns).persist()
        parts = updates.select("_part").distinct()
        old = read_if_exists(spark, pairs_path)
        if old is None:
            merged = updates
        else:
            old = old.join(F.broadcast(parts), "_part", "left_semi")
            same = ((old["period_key"] == updates["period_key"])
                    & old["advisor"].eqNullSafe(updates["advisor"]))
            merged = old.join(updates, same, "left_anti").unionByName(updates)
        # the merge reads partitions it is about to replace: cut the lineage first
        merged = merged.checkpoint()
        updates.unpersist()
        overwrite_partitions(merged, pairs_path, "_part")
        touched = spark.read.parquet(pairs_path).join(F.broadcast(parts), "_part", "left_semi")
        overwrite_partitions(period_rows(touched), result_path, "_part")

    return handle


def stream_ledger_trend(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the per-period trend up to date with every ledger row available, then return it."""
    source = table_path(base_dir, "commission_ledger")
    root = stream_root(spark, "stream_ledger_trend", source, output_dir)
    pairs = pair_totals(source_stream(spark, source, max_files_per_trigger))
    run_until_caught_up(pairs, _merge_batch(root), f"{root}/checkpoint", "update")
    result = read_if_exists(spark, f"{root}/result")
    if result is None:
        raise RuntimeError("stream_ledger_trend: no ledger rows have arrived yet")
    return result.select(*RESULT_COLUMNS)
