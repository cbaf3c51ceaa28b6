"""How alike portfolios move: a comparison of every pair over the days on which both trade.

Pairs are compared in blocks. Portfolios are dealt into blocks of about ``PER_BLOCK``; the daily rows of two blocks
meet in one task, which sets them up as two tables of days by portfolios and compares all their columns at
once. So a day on which very many portfolios trade is spread over all tasks, and what a task holds is
bounded by the number of portfolios in two blocks times the days of the calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_BLOCK = 64
LAYOUT = "portfolio_a string, portfolio_b string, common_days long, correlation double, both_losing_days long"


def compare_columns(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(common days, correlation, days on which both lose) of one series with each column of ``others``; no
    value (NaN) means no trade that day. The correlation is NaN where either series is constant or too short."""
    both = ~np.isnan(x)[:, None] & ~np.isnan(others)
    days = both.sum(axis=0)
    a, b = np.where(both, x[:, None], np.nan), np.where(both, others, np.nan)
    losing = ((a < 0) & (b < 0)).sum(axis=0)
    enough = np.flatnonzero(days > 1)
    correlation = np.full(len(days), np.nan)
    a, b = a[:, enough], b[:, enough]
    varied = (np.nanmin(a, axis=0) < np.nanmax(a, axis=0)) & (np.nanmin(b, axis=0) < np.nanmax(b, axis=0)) if len(enough) else np.zeros(0, bool)
    a, b = a[:, varied], b[:, varied]
    a, b = a - np.nanmean(a, axis=0), b - np.nanmean(b, axis=0)
    together = np.nansum(a * b, axis=0) / np.sqrt(np.nansum(a * a, axis=0)) / np.sqrt(np.nansum(b * b, axis=0))
    correlation[enough[varied]] = together.clip(-1, 1)
    return days, correlation, losing


def portfolio_correlation(daily: DataFrame, per_block: int = PER_BLOCK) -> DataFrame:
    """One row per pair of portfolios with a common day in ``daily`` (portfolio, trade_date, daily_pnl).

    ``daily`` has one row per portfolio and day. The lesser name comes first. Portfolios that share no day give no row.
    """
    blocks = max(1, -(-daily.select("portfolio").distinct().count() // per_block))
    rows = (daily.select("portfolio", F.datediff("trade_date", F.lit("1970-01-01").cast("date")).alias("day"), F.col("daily_pnl").cast("double").alias("pnl"))
            .withColumn("own", F.pmod(F.xxhash64("portfolio"), F.lit(blocks)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "portfolio", "day", "pnl"))

    def compare(block: pa.Table) -> pa.Table:
        names, column = np.unique(block["portfolio"].to_numpy().astype(str), return_inverse=True)
        days, row = np.unique(block["day"].to_numpy(), return_inverse=True)
        table = np.full((len(days), len(names)), np.nan)
        table[row, column] = block["pnl"].to_numpy()
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        home = np.zeros(len(names), dtype=np.int64)
        home[column] = block["own"].to_numpy()
        out = [[] for _ in range(5)]
        for i in range(len(names)):
            after = np.arange(i + 1, len(names))
            after = after[home[after] != home[i]] if low != high else after
            common, correlation, losing = compare_columns(table[:, i], table[:, after])
            for kept, values in zip(out, (np.full(len(after), names[i]), names[after], common, correlation, losing), strict=True):
                kept.append(values[common > 0])
        a, b, common, correlation, losing = (np.concatenate(x) for x in out)
        return pa.table({"portfolio_a": pa.array(a.tolist(), pa.string()), "portfolio_b": pa.array(b.tolist(), pa.string()), "common_days": pa.array(common, pa.int64()),
                         "correlation": pa.array(correlation, pa.float64(), from_pandas=True), "both_losing_days": pa.array(losing, pa.int64())})

    return rows.groupBy("low", "high").applyInArrow(compare, LAYOUT)
