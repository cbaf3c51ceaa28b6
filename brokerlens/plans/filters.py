"""The value domains offered as report filters: advisors, periods, trade assets and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.operators.periods import sorted_periods
from brokerlens.operators.ranking import ordered_position
from brokerlens.plans.backtests import cleaned_trades
from brokerlens.plans.ledger import ledger


def _by_text(values: DataFrame, domain: str) -> DataFrame:
    """Distinct non-null texts of a one-column frame, numbered in code-point order."""
    distinct = values.toDF("value").where(F.col("value").isNotNull()).distinct()
    return ordered_position(distinct, [F.col("value").asc()]).select(
        F.lit(domain).alias("domain"), "value", "position")


def filter_domains(ledger_rows: DataFrame, trade_rows: DataFrame) -> DataFrame:
    """One row per domain and value with its ``position`` in the domain.

    Advisors, assets and months are ordered as text (numbered by a distributed sort);
    periods follow calendar order.
    """
    periods = sorted_periods(ledger_rows).select(
        F.lit("period").alias("domain"), F.col("period_key").alias("value"), "position")
    parts = [
        _by_text(ledger_rows.select("advisor"), "advisor"),
        periods,
        _by_text(trade_rows.select("asset"), "asset"),  # trades without an asset still have a month
        _by_text(trade_rows.select(F.date_format("trade_date", "yyyy-MM")), "month"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_filter_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_domains(ledger(spark, base_dir), cleaned_trades(spark, base_dir))
