"""Period selection over a prepared ledger: the valid keys in order and the latest n."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.functions.periods import period_order


def sorted_periods(ledger: DataFrame) -> DataFrame:
    """Distinct valid period keys with their date and ``position`` in calendar order.

    Padded or single-digit variants of a month stay separate keys sharing a date.
    Valid keys are bounded by the calendar (a few spellings of each month), so they
    are numbered with one window over the distinct keys, never over ledger rows.
    """
    keys = (ledger.where(F.col("period_date").isNotNull())
            .groupBy("period_key").agg(F.min("period_date").alias("period_date")))
    w = Window.orderBy(*period_order())
    return keys.select("period_key", "period_date", F.row_number().over(w).alias("position"))


def latest_periods(ledger: DataFrame, n: int = 6) -> DataFrame:
    """The last ``n`` valid period keys (all when fewer) with their dates: at most ``n`` rows."""
    keys = (ledger.where(F.col("period_date").isNotNull())
            .select("period_key", "period_date").distinct())
    return (keys.orderBy(F.col("period_date").desc(), F.col("period_key").desc())
            .limit(n).select("period_key", "period_date"))


def rows_in_periods(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Ledger rows whose ``period_key`` equals one of ``keys`` exactly, repeats kept.

    ``keys`` must be small and bounded (a chosen handful of periods); it is broadcast
    into a semi join so the ledger is filtered where it is scanned, with no shuffle.
    When both sides carry ``period_date`` the join uses it too, which lets a ledger
    dataset partitioned by ``period_date`` skip every other partition (dynamic
    partition pruning); the date is a function of the key, so the rows are the same.
    """
    on = [c for c in ("period_key", "period_date") if c in keys.columns and c in ledger.columns]
    return ledger.join(F.broadcast(keys.select(*on)), on, "left_semi")


def latest_period_rows(ledger: DataFrame, n: int = 6) -> DataFrame:
    """Every ledger row of the ``n`` most recent valid period keys, all columns unchanged."""
    scoped = rows_in_periods(ledger, latest_periods(ledger, n))
    return scoped.select(*ledger.columns)


def filter_ledger(ledger: DataFrame, periods=None, advisors=None) -> DataFrame:
    """Keep rows whose period key and advisor are in the given lists; None or empty keeps all."""
    out = ledger
    if periods:
        out = out.where(F.col("period_key").isin(list(periods)))
    if advisors:
        out = out.where(F.col("advisor").isin(list(advisors)))
    return out


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a sample)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
