"""Distributor payout analytics over the typed payout ledger (and the profit ledger).

Cross-tabs are grouping sets in long form, one row per cell. Flags tell the margins from
keys that happen to be called "Total"; absent cells come from a grid of the keys and are 0.
Margins sum unrounded amounts; cells are rounded half-even afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.functions.amounts import margin_pct, round_half_even, round_money, sum0

MONEY = "decimal(38,6)"
CENTS = "decimal(38,2)"
TOTAL = "Total"
GRAND_TOTAL = "GRAND TOTAL"


def filter_periods(ledger: DataFrame, periods=None) -> DataFrame:
    """Rows whose period key is one of ``periods``; None or empty keeps all rows."""
    return ledger.where(F.col("period_key").isin(list(periods))) if periods else ledger


def totals_by_choice(ledger: DataFrame, choices: DataFrame | None = None, advisors=None) -> DataFrame:
    """Payout totals under many choices of periods at once: overall, per distributor and per advisor.

    ``choices`` (choice, period_date) says which accounting months each choice takes; they may overlap. Without
    it every calendar year is a choice. Months are matched by date, so every spelling of a period counts. The rows are read once, whatever the number of choices, and
    summed per month first; ``advisors`` keeps only these before that. Rows without a valid period are in no choice.
    """
    rows = ledger.where(F.col("advisor").isin(list(advisors))) if advisors else ledger
    amounts = ("commission", "tax", "advisor_payout", "company_profit")
    months = (rows.where(F.col("period_date").isNotNull()).groupBy("period_date", "distributor", "advisor")
              .agg(F.count(F.lit(1)).alias("rows"), *(F.sum(c).alias(c) for c in amounts)))
    level = F.grouping_id()
    chosen = months.join(choices, "period_date") if choices is not None else months.withColumn("choice", F.year("period_date"))
    sums = chosen.groupingSets(
        [["choice"], ["choice", "distributor"], ["choice", "advisor"]], "choice", "distributor", "advisor").agg(
        level.alias("_level"), F.sum("rows").alias("rows"), *(sum0(c, MONEY).alias(c) for c in amounts))
    grouping = F.when(F.col("_level") == 3, "all").when(F.col("_level") == 1, "distributor").otherwise("advisor")
    name = F.when(F.col("_level") == 3, "").when(F.col("_level") == 1, F.col("distributor")).otherwise(F.col("advisor"))
    return sums.select("choice", grouping.alias("grouping"), name.alias("name"), "rows", *amounts).where(F.col("name").isNotNull())


def payout_kpis(ledger: DataFrame) -> DataFrame:
    """Total commission, tax, payout and profit; rows without advisor or period count too."""
    return ledger.agg(
        sum0("commission", MONEY).alias("total_commission"),
        sum0("tax", MONEY).alias("total_tax"),
        sum0("advisor_payout", MONEY).alias("total_payout"),
        sum0("company_profit", MONEY).alias("total_profit"),
    )


def advisor_payout_kpis(ledger: DataFrame) -> DataFrame:
    """Per named advisor across distributors: commission, tax, payout and rows."""
    return ledger.where(F.col("advisor").isNotNull()).groupBy("advisor").agg(
        sum0("commission", MONEY).alias("commission"),
        sum0("tax", MONEY).alias("tax"),
        sum0("advisor_payout", MONEY).alias("advisor_payout"),
        F.count(F.lit(1)).alias("rows"),
    )


def _zero_filled(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """The sums of ``cells``, and 0 in each other place of ``grid``; rounded to cents."""
    keys = grid.columns
    filled = cells.unionByName(grid.withColumn("payout", F.lit(0).cast(MONEY)))
    return filled.groupBy(*keys).agg(F.sum("payout").cast(MONEY).alias("payout")).withColumn("payout", round_money("payout", 2))


def advisor_distributor_pivot(ledger: DataFrame) -> DataFrame:
    """Payout by advisor × distributor, zero-filled, with a Total row and column, long form.

    Rows without an advisor are left out, also from the totals.
    """
    cubed = ledger.where(F.col("advisor").isNotNull()).cube("advisor", "distributor").agg(
        sum0("advisor_payout", MONEY).alias("payout"),
        F.grouping("advisor").alias("_ga"), F.grouping("distributor").alias("_gd"))
    cells = cubed.select(
        F.when(F.col("_ga") == 1, F.lit(TOTAL)).otherwise(F.col("advisor")).alias("advisor"),
        F.when(F.col("_gd") == 1, F.lit(TOTAL)).otherwise(F.col("distributor")).alias("distributor"),
        (F.col("_ga") == 1).alias("is_total_row"), (F.col("_gd") == 1).alias("is_total_column"), "payout")
    grid = (cells.select("advisor", "is_total_row").distinct()
            .crossJoin(cells.select("distributor", "is_total_column").distinct()))
    return _zero_filled(cells, grid).select("advisor", "distributor", "is_total_row", "is_total_column", "payout")


def distributor_period_pivot(ledger: DataFrame) -> DataFrame:
    """For every advisor, payout by distributor × period with Total margins, long form.

    The grid of an advisor spans its own distributors and periods only. Rows without
    an advisor or a period are left out. A line of the grid (one distributor, or the total)
    is one row until its cells are written out, so the grid itself is never grouped or moved;
    all cells of an advisor come from one task.
    """
    rows = ledger.where(F.col("advisor").isNotNull() & F.col("period_key").isNotNull())
    sums = rows.groupingSets(
        [["advisor", "distributor", "period_key"], ["advisor", "period_key"]], "advisor", "distributor", "period_key").agg(
        sum0("advisor_payout", MONEY).alias("payout"), (F.grouping("distributor") == 1).alias("is_total_row"))

    def cell(period, is_total, payout):
        return F.struct(period.alias("period_key"), F.lit(is_total).alias("is_total_column"), payout.cast(MONEY).alias("payout"))

    lines = sums.groupBy("advisor", "distributor", "is_total_row").agg(
        F.collect_list(cell(F.col("period_key"), False, F.col("payout"))).alias("_cells"), F.sum("payout").alias("_total"))
    # the total line has every period of its advisor
    periods = F.first(F.when(F.col("is_total_row"), F.col("_cells.period_key")), ignorenulls=True)
    lines = lines.withColumn("_periods", periods.over(Window.partitionBy("advisor")))
    absent = F.transform(F.array_except("_periods", "_cells.period_key"), lambda p: cell(p, False, F.lit(0)))
    total = F.array(cell(F.lit(TOTAL), True, F.col("_total")))
    cells = lines.select("advisor", F.when(F.col("is_total_row"), TOTAL).otherwise(F.col("distributor")).alias("distributor"),
                         "is_total_row", F.inline(F.concat("_cells", absent, total)))
    return cells.select("advisor", "distributor", "period_key", "is_total_row", "is_total_column", round_money("payout", 2).alias("payout"))


def distributor_totals(ledger: DataFrame) -> DataFrame:
    """Payout, profit and rows per distributor, largest payout first."""
    return (ledger.groupBy("distributor").agg(
        sum0("advisor_payout", MONEY).alias("advisor_payout"),
        sum0("company_profit", MONEY).alias("company_profit"),
        F.count(F.lit(1)).alias("rows"),
    ).orderBy(F.col("advisor_payout").desc(), "distributor"))


def distributor_margin(ledger: DataFrame) -> DataFrame:
    """Commission and profit per distributor rounded to cents, margin from unrounded sums."""
    agg = ledger.groupBy("distributor").agg(
        sum0("commission", MONEY).alias("_c"), sum0("company_profit", MONEY).alias("_p"))
    return agg.select(
        "distributor",
        round_money("_c", 2).alias("commission"),
        round_money("_p", 2).alias("company_profit"),
        round_half_even(margin_pct("_p", "_c"), 2).alias("margin_pct"))


def distributor_grand_total(ledger: DataFrame) -> DataFrame:
    """Per advisor: payout per distributor rounded to cents, largest first, then a grand total.

    The grand total adds the rounded amounts, so it can differ by cents from the
    unrounded total. The position window runs over one advisor's distributors.
    """
    per = (ledger.where(F.col("advisor").isNotNull()).groupBy("advisor", "distributor")
           .agg(round_money(sum0("advisor_payout", MONEY), 2).alias("payout")))
    w = Window.partitionBy("advisor").orderBy(F.col("payout").desc(), F.col("distributor").asc())
    per = per.select("advisor", F.row_number().over(w).alias("position"), "distributor",
                     F.lit(False).alias("is_grand_total"), "payout")
    totals = per.groupBy("advisor").agg(
        (F.max("position") + 1).alias("position"),
        F.sum("payout").cast(CENTS).alias("payout"))
    totals = totals.select("advisor", F.col("position").cast("int").alias("position"),
                           F.lit(GRAND_TOTAL).alias("distributor"),
                           F.lit(True).alias("is_grand_total"), "payout")
    return per.unionByName(totals)


def profit_overview(profit: DataFrame) -> DataFrame:
    """Sum, mean and largest row-level company profit."""
    return profit.agg(
        sum0("company_profit", MONEY).alias("total_profit"),
        F.try_divide(F.sum("company_profit").cast("double"), F.count("company_profit")).alias("mean_profit"),
        F.max("company_profit").cast(MONEY).alias("max_profit"),
    )


def profit_by_period(profit: DataFrame) -> DataFrame:
    """Company profit per period key and per distributor, rounded to cents."""
    sets = profit.groupingSets([["period_key"], ["distributor"]], "period_key", "distributor").agg(
        sum0("company_profit", MONEY).alias("_p"), F.grouping("period_key").alias("_gp"))
    out = sets.select(
        F.when(F.col("_gp") == 0, F.lit("period")).otherwise(F.lit("distributor")).alias("grouping"),
        F.when(F.col("_gp") == 0, F.col("period_key")).otherwise(F.col("distributor")).alias("key"),
        round_money("_p", 2).alias("profit"))
    return out.where(F.col("key").isNotNull())


def payout_by_period(ledger: DataFrame) -> DataFrame:
    """Advisor payout and rows per period key of the payout ledger, in calendar order.

    Keys that are not valid months keep their text and sort last.
    """
    from brokerlens.functions.periods import parse_period, period_order

    agg = ledger.where(F.col("period_key").isNotNull()).groupBy("period_key").agg(
        sum0("advisor_payout", MONEY).alias("advisor_payout"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (agg.select("period_key", parse_period("period_key").alias("period_date"), "advisor_payout", "rows")
            .orderBy(*period_order()))


def top_payout_advisors(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named advisors with the highest payout, ties by advisor; rank 1..n."""
    from pyspark.sql import Window

    per = (ledger.where(F.col("advisor").isNotNull()).groupBy("advisor")
           .agg(sum0("advisor_payout", MONEY).alias("advisor_payout")))
    order = [F.col("advisor_payout").desc(), F.col("advisor").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "advisor", "advisor_payout")
