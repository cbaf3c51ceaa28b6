"""Period trends, seasonality and growth over a prepared commission ledger.

Each starts with one aggregation to period (or period × advisor) grain; positions
and previous-period values are then taken over those rows with a distributed sort and
an equi-join, never with a window over ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.functions.amounts import change_pct, growth_rate, margin_pct, round_half_even, sum0
from brokerlens.functions.periods import period_order
from brokerlens.operators.periods import rows_in_periods, sorted_periods
from brokerlens.operators.ranking import ordered_position

SUM_TYPE = "decimal(28,2)"


def period_totals(scope: DataFrame) -> DataFrame:
    """Commission, payout and profit per period key (null keys left out), in calendar order."""
    return (scope.where(F.col("period_key").isNotNull()).groupBy("period_key").agg(
        F.min("period_date").alias("period_date"),
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
    ).orderBy(*period_order()))


def period_margin(scope: DataFrame) -> DataFrame:
    """Commission, profit and margin per period key, in calendar order."""
    agg = scope.where(F.col("period_key").isNotNull()).groupBy("period_key").agg(
        F.min("period_date").alias("period_date"),
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
    )
    return (agg.withColumn("margin_pct", margin_pct("company_profit", "commission"))
            .orderBy(*period_order()))


def monthly_trend(ledger: DataFrame) -> DataFrame:
    """Per period key over the whole ledger: sums, active advisors and calendar ``position``.

    Invalid keys are kept (null date) and sort last, by key text.
    """
    agg = ledger.where(F.col("period_key").isNotNull()).groupBy("period_key").agg(
        F.min("period_date").alias("period_date"),
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        F.count_distinct("advisor").alias("advisors"),
    )
    return ordered_position(agg, period_order()).select(
        "period_key", "period_date", "position", "commission", "company_profit", "advisor_payout",
        "advisors")


def period_growth(trend: DataFrame) -> DataFrame:
    """Percent change of commission and profit against the previous row of the trend.

    Gaps in the calendar are not filled; the first row and a previous value of 0 give null.
    """
    previous = trend.select((F.col("position") + 1).alias("position"),
                            F.col("commission").alias("_prev_c"), F.col("company_profit").alias("_prev_p"))
    joined = trend.join(previous, "position", "left")
    return joined.select(
        "period_key", "period_date", "position", "commission", "company_profit",
        change_pct("commission", "_prev_c").alias("commission_growth"),
        change_pct("company_profit", "_prev_p").alias("profit_growth"),
    )


def growth_statistics(growth: DataFrame) -> DataFrame:
    """Mean, highest, lowest and sample deviation of the non-null commission growth values."""
    g = F.col("commission_growth")
    return growth.agg(F.avg(g).alias("mean_growth"), F.max(g).alias("max_growth"),
                      F.min(g).alias("min_growth"), F.stddev_samp(g).alias("stddev_growth"))


def seasonal_profile(ledger: DataFrame) -> DataFrame:
    """Commission, profit and active advisors per calendar month, summed across years."""
    return (ledger.where(F.col("period_date").isNotNull())
            .groupBy(F.col("period_month").alias("month")).agg(
                F.date_format(F.min("period_date"), "MMMM").alias("month_name"),
                sum0("commission", SUM_TYPE).alias("commission"),
                sum0("company_profit", SUM_TYPE).alias("company_profit"),
                F.count_distinct("advisor").alias("advisors"),
            ).orderBy("month"))


def seasonal_insights(profile: DataFrame) -> DataFrame:
    """Best and worst month by commission (earliest month wins ties) and the variation %."""
    c = F.col("commission")
    best_key = F.struct(-c, F.col("month"))
    worst_key = F.struct(c, F.col("month"))
    return profile.agg(
        F.min_by("month_name", best_key).alias("best_month"),
        F.min_by("commission", best_key).alias("best_commission"),
        F.min_by("month_name", worst_key).alias("worst_month"),
        F.min_by("commission", worst_key).alias("worst_commission"),
        (F.try_divide(F.stddev_samp(c.cast("double")), F.avg(c.cast("double"))) * 100).alias("cv_pct"),
    )


def comparison_keys(ledger: DataFrame, baseline=None, periods=None, last: int = 3) -> DataFrame:
    """(period_key, role) rows: the baseline key and the comparison keys, at most ``last`` + 1 rows.

    Defaults: the first valid key is the baseline; the comparison keys are the last
    ``last`` valid keys other than it.
    """
    keys = sorted_periods(ledger)
    if baseline is None:
        base = keys.where(F.col("position") == 1).select("period_key")
    else:
        base = keys.where(F.col("period_key") == F.lit(baseline)).select("period_key")
    others = keys.join(F.broadcast(base), "period_key", "left_anti")
    if periods:
        comp = others.where(F.col("period_key").isin(list(periods)))
    else:
        comp = others.orderBy(F.col("position").desc()).limit(last)
    return (base.select("period_key", F.lit("base").alias("role"))
            .unionByName(comp.select("period_key", F.lit("cur").alias("role"))))


def baseline_growth(ledger: DataFrame, baseline=None, periods=None, last: int = 3) -> DataFrame:
    """Each advisor's commission and profit growth in the comparison periods against the baseline.

    For each comparison key, advisors with rows in the baseline or in that key (full
    outer join); gaps are 0, so leavers score −100 and joiners 0. The key set is at
    most four rows: it is broadcast into the scan filter, and each baseline sum is
    repeated once per comparison key; the join runs on period × advisor sums.
    """
    roles = comparison_keys(ledger, baseline, periods, last)
    sums = (rows_in_periods(ledger, roles).where(F.col("advisor").isNotNull())
            .groupBy("period_key", "advisor").agg(
                sum0("commission", SUM_TYPE).alias("commission"),
                sum0("company_profit", SUM_TYPE).alias("company_profit")))
    sums = sums.join(F.broadcast(roles), "period_key")
    base = sums.where(F.col("role") == "base").select(
        "advisor", F.col("commission").alias("commission_base"),
        F.col("company_profit").alias("profit_base"))
    cur_keys = roles.where(F.col("role") == "cur").agg(F.collect_list("period_key")).scalar()
    base_per_key = base.select("*", F.explode(cur_keys).alias("period_key"))
    cur = sums.where(F.col("role") == "cur").select(
        "period_key", "advisor", F.col("commission").alias("commission_cur"),
        F.col("company_profit").alias("profit_cur"))
    zero = F.lit(0).cast(SUM_TYPE)
    joined = base_per_key.join(cur, ["period_key", "advisor"], "full_outer")
    out = joined.select(
        "period_key", "advisor",
        F.coalesce("commission_base", zero).alias("commission_base"),
        F.coalesce("commission_cur", zero).alias("commission_cur"),
        F.coalesce("profit_base", zero).alias("profit_base"),
        F.coalesce("profit_cur", zero).alias("profit_cur"),
    )
    return out.select(
        "*",
        growth_rate("commission_cur", "commission_base").alias("commission_growth"),
        growth_rate("profit_cur", "profit_base").alias("profit_growth"),
    )


def baseline_growth_summary(growth: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per comparison key: mean growths, advisors growing, advisors, success rate; in key order."""
    agg = growth.groupBy("period_key").agg(
        F.avg("commission_growth").alias("mean_commission_growth"),
        F.avg("profit_growth").alias("mean_profit_growth"),
        F.count_if(F.col("commission_growth") > 0).alias("advisors_growing"),
        F.count(F.lit(1)).alias("advisors"),
    )
    order = sorted_periods(ledger).select("period_key", "position")
    return (agg.join(order, "period_key", "left")
            .select("period_key", "mean_commission_growth", "mean_profit_growth",
                    F.col("advisors_growing").cast("bigint"), "advisors",
                    round_half_even(F.col("advisors_growing") / F.col("advisors") * 100, 1)
                    .alias("success_rate_pct"), "position")
            .orderBy("position").drop("position"))


def growth_movers(growth: DataFrame, ledger: DataFrame, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` advisors by commission growth in the last comparison key.

    Growth is rounded to one decimal after ranking; an advisor may be on both sides.
    """
    order = sorted_periods(ledger).select("period_key", "position")
    last_key = (growth.select("period_key").distinct().join(order, "period_key")
                .orderBy(F.col("position").desc()).limit(1))
    rows = growth.join(F.broadcast(last_key.select("period_key")), "period_key", "left_semi")
    sides = []
    for side, primary in (("top", F.col("commission_growth").desc()),
                          ("bottom", F.col("commission_growth").asc())):
        order_cols = [primary, F.col("advisor").asc()]
        top = rows.orderBy(*order_cols).limit(n)
        sides.append(top.select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(*order_cols)).alias("rank"),
            "period_key", "advisor",
            round_half_even("commission_growth", 1).alias("commission_growth")))
    return sides[0].unionByName(sides[1])


def advisor_period_growth(ledger: DataFrame) -> DataFrame:
    """For every advisor, growth of commission and profit against its own previous period.

    The window is partitioned by advisor over period × advisor sums, so each task holds
    at most one row per period for an advisor.
    """
    sums = (ledger.where(F.col("period_date").isNotNull() & F.col("advisor").isNotNull())
            .groupBy("advisor", "period_key").agg(
                F.min("period_date").alias("period_date"),
                sum0("commission", SUM_TYPE).alias("commission"),
                sum0("company_profit", SUM_TYPE).alias("company_profit")))
    w = Window.partitionBy("advisor").orderBy("period_date", "period_key")
    return sums.select(
        "advisor", "period_key", "period_date", "commission", "company_profit",
        change_pct("commission", F.lag("commission").over(w)).alias("commission_growth"),
        change_pct("company_profit", F.lag("company_profit").over(w)).alias("profit_growth"),
    )
