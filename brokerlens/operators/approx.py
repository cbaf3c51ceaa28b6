"""Sketch-based statistics for inputs too large for exact distinct counts and quantiles.

``percentile_approx`` keeps a bounded quantile summary per group and returns an
actual input value whose rank is within ``1 / accuracy`` of the asked rank;
``approx_count_distinct`` is HyperLogLog++ with the given relative deviation.
Both merge map-side, so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
TAIL_QUANTILES = (0.05, 0.5, 0.95)


def _quantile_cols(col: str, prefix: str, qs, accuracy: int):
    arr = F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy)
    return [arr[i].alias(f"{prefix}_p{int(round(q * 100)):02d}") for i, q in enumerate(qs)]


def approx_scorecard_quantiles(scorecard: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of commission and of non-null margin over a scorecard; exact count."""
    return scorecard.agg(
        F.count(F.lit(1)).alias("count_advisors"),
        *_quantile_cols("commission", "commission", QUARTILES, accuracy),
        *_quantile_cols("margin_pct", "margin", QUARTILES, accuracy),
    )


def approx_period_reach(ledger: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Exact rows and approximate distinct advisors, clients and accounts per period key."""
    return (ledger.where(F.col("period_key").isNotNull()).groupBy("period_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("advisor", rsd).alias("advisors"),
        F.approx_count_distinct("client", rsd).alias("clients"),
        F.approx_count_distinct("account", rsd).alias("accounts"),
    ))


def approx_asset_pnl_quantiles(curve: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact trades and approximate 5th, 50th and 95th percentile trade P&L per asset."""
    arr = F.percentile_approx(F.col("trade_pnl").cast("double"), list(TAIL_QUANTILES), accuracy)
    return curve.groupBy("asset").agg(
        F.count(F.lit(1)).alias("trades"),
        arr[0].alias("pnl_p05"), arr[1].alias("pnl_p50"), arr[2].alias("pnl_p95"),
    )
