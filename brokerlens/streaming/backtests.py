"""Portfolio overview and daily summary kept current as backtest log lines arrive.

Each micro-batch of cleaned trades is landed under (portfolio, batch), sorted by
month, so a replayed batch rewrites only its own folders and Parquet statistics let
a reader skip other months. A late line with an earlier date changes its own day and
the running figures of every later day, so for each (portfolio, month) the batch
touched, the per-bucket (or per-day) summaries are recomputed from all landed trades
of that month; a touched portfolio's summary set — one row per bucket or day — is
then rewritten. The running balance, peak and drawdown are carried over those
summaries, never over trade rows. Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import ensure_checkpoint_dir, table_path
from brokerlens.operators import equity
from brokerlens.sources.backtests import filter_trades, prepare_trades
from brokerlens.streaming.common import (
    overwrite_partitions,
    read_if_exists,
    run_until_caught_up,
    source_stream,
    stream_root,
)

MONTH = ("portfolio", "month")
OVERVIEW_COLUMNS = ("portfolio", "trades", "final_balance", "total_pnl", "return_pct",
                    "max_drawdown", "max_drawdown_pct")
DAILY_COLUMNS = ("portfolio", "trade_date", "daily_pnl", "trades_executed", "assets_traded",
                 "closing_balance", "cumulative_pnl", "winning_day", "return_pct")


def _month(c: str = "trade_date") -> F.Column:
    return F.date_format(c, "yyyy-MM").alias("month")


def _handle(root: str, capital, summary: str):
    trades_path = f"{root}/trades"
    summary_path = f"{root}/{summary}"
    result_path = f"{root}/result"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select("*", _month(), F.lit(batch_id).alias("batch_id")).persist()
        try:
            if landed.isEmpty():
                return
            ordered = (landed.repartitionByRange("portfolio", "month", "trade_date", "line_no")
                       .sortWithinPartitions("portfolio", "month", "trade_date", "line_no"))
            (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("portfolio", "batch_id").parquet(trades_path))
        finally:
            landed.unpersist()
        # the (portfolio, month) pairs of this batch, a table since a first run may touch very many
        touched = spark.read.parquet(trades_path).where(F.col("batch_id") == batch_id).select(*MONTH).distinct()
        month_trades = spark.read.parquet(trades_path).join(touched, list(MONTH), "left_semi").drop("batch_id")
        sized = equity.size_trades(month_trades, capital)
        if summary == "buckets":
            fresh = equity.bucket_stats(equity.bucketed(sized)).withColumn("month", _month())
        else:
            fresh = equity.day_stats(sized).withColumn("month", _month())
        old = read_if_exists(spark, summary_path)
        if old is not None:
            kept = (old.join(touched.select("portfolio"), "portfolio", "left_semi")
                    .join(touched, list(MONTH), "left_anti"))
            fresh = kept.unionByName(fresh)
            # the new summary set replaces partitions it was partly read from
            ensure_checkpoint_dir(spark)
            fresh = fresh.checkpoint()
        overwrite_partitions(fresh, summary_path, "portfolio")
        every = spark.read.parquet(summary_path).drop("month")
        if summary == "buckets":
            result = equity.overview_from_buckets(equity.carry(every), capital)
        else:
            result = equity.daily_from_days(every, capital)
        result.write.mode("overwrite").parquet(result_path)

    return handle


def _run(spark: SparkSession, base_dir: str, job: str, summary: str, columns, output_dir,
         max_files_per_trigger, capital) -> DataFrame:
    source = table_path(base_dir, "backtest_rows")
    root = stream_root(spark, job, source, output_dir)
    lines = source_stream(spark, source, max_files_per_trigger)
    trades = filter_trades(prepare_trades(lines, drop_null_assets=True))
    run_until_caught_up(trades, _handle(root, capital, summary), f"{root}/checkpoint")
    result = read_if_exists(spark, f"{root}/result")
    if result is None:
        raise RuntimeError(f"{job}: the source has no trades yet")
    return result.select(*columns)


def stream_portfolio_overview(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              capital=equity.DEFAULT_CAPITAL) -> DataFrame:
    """Bring each portfolio's trades, balance, return and maximum drawdown up to date."""
    return _run(spark, base_dir, "stream_portfolio_overview", "buckets", OVERVIEW_COLUMNS,
                output_dir, max_files_per_trigger, capital)


def stream_daily_summary(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         capital=equity.DEFAULT_CAPITAL) -> DataFrame:
    """Bring the per-portfolio, per-day backtest summary up to date."""
    return _run(spark, base_dir, "stream_daily_summary", "days", DAILY_COLUMNS,
                output_dir, max_files_per_trigger, capital)
