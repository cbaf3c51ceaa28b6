"""Advisor analytics over a prepared commission ledger.

Every per-advisor measure is one ``groupBy`` with partial aggregation, so a house
desk holding a large share of the rows is combined map-side before the shuffle.
Second-level statistics (medians, percentiles, ranks) run on the per-advisor
result, never on ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.functions.amounts import (
    guarded_margin_pct,
    margin_pct,
    pct,
    ratio,
    round_half_even,
    round_money,
    sum0,
)
from brokerlens.operators.ranking import ordered_position, position_within
from brokerlens.functions.formatting import (
    format_count,
    format_metric_amount,
    format_money,
    format_percent,
    truncate_label,
)

SUM_TYPE = "decimal(28,2)"


def _named_advisors(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("advisor").isNotNull())


def advisor_scorecard(scope: DataFrame, min_commission=0, min_transactions=0) -> DataFrame:
    """What each advisor brought in and at what margin, by commission descending.

    Sums ignore nulls and are 0 when all are null; ``transactions`` counts rows,
    repeats included; ``margin_pct`` is null at zero commission. Advisors below
    either threshold are dropped (bounds inclusive), so the default of 0 drops
    advisors with a negative total.
    """
    agg = (_named_advisors(scope).groupBy("advisor").agg(
        sum0("gross_revenue", SUM_TYPE).alias("gross_revenue"),
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("withheld_tax", SUM_TYPE).alias("withheld_tax"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        F.count(F.lit(1)).alias("transactions"),
    ))
    return (agg
            .withColumn("avg_transaction", ratio("commission", "transactions"))
            .withColumn("margin_pct", margin_pct("company_profit", "commission"))
            .where((F.col("commission") >= F.lit(min_commission))
                   & (F.col("transactions") >= F.lit(min_transactions)))
            .orderBy(F.col("commission").desc(), F.col("advisor").asc()))


def scorecard_rank(scorecard: DataFrame) -> DataFrame:
    """The scorecard with ``rank`` 1.. in its order (commission descending, then advisor).

    Ranked by a distributed sort, so the number of advisors is not bounded by one task.
    """
    return ordered_position(scorecard, [F.col("commission").desc(), F.col("advisor").asc()], "rank")


def advisor_kpis(scope: DataFrame) -> DataFrame:
    """Per advisor: gross revenue, commission, rows, payout, profit, mean and guarded margin.

    ``mean_commission`` averages rows whose commission is not null; the margin is 0
    unless commission is above 0.
    """
    agg = _named_advisors(scope).groupBy("advisor").agg(
        sum0("gross_revenue", SUM_TYPE).alias("gross_revenue"),
        sum0("commission", SUM_TYPE).alias("commission"),
        F.count(F.lit(1)).alias("transactions"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        ratio(F.sum("commission"), F.count("commission")).alias("mean_commission"),
    )
    return agg.withColumn("margin_pct", guarded_margin_pct("company_profit", "commission"))


def advisor_monthly(scope: DataFrame) -> DataFrame:
    """Commission, profit, payout and rows per advisor and period key, in date order."""
    return (_named_advisors(scope).groupBy("advisor", "period_key").agg(
        F.min("period_date").alias("period_date"),
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        F.count(F.lit(1)).alias("transactions"),
    ).orderBy("advisor", F.col("period_date").asc_nulls_last(), "period_key"))


def advisor_categories(scope: DataFrame) -> DataFrame:
    """Scorecard measures per advisor and exact category text, by commission descending."""
    agg = (_named_advisors(scope).where(F.col("category").isNotNull())
           .groupBy("advisor", "category").agg(
               sum0("commission", SUM_TYPE).alias("commission"),
               sum0("withheld_tax", SUM_TYPE).alias("withheld_tax"),
               sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
               sum0("company_profit", SUM_TYPE).alias("company_profit"),
               F.count(F.lit(1)).alias("transactions"),
           ))
    return (agg.withColumn("avg_transaction", ratio("commission", "transactions"))
            .withColumn("margin_pct", margin_pct("company_profit", "commission"))
            .orderBy("advisor", F.col("commission").desc(), "category"))


def category_share(scope: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Commission per category and its share of the total, overall or per ``by`` group.

    Rows with a null category (or null ``by`` key) count in no share.
    """
    keys = [*by, "category"]
    rows = scope
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    agg = rows.groupBy(*keys).agg(sum0("commission", SUM_TYPE).alias("commission"))
    if by:
        total = F.sum("commission").over(Window.partitionBy(*by))
    else:
        total = agg.agg(F.sum("commission")).scalar()
    return agg.withColumn("share_pct", pct(F.col("commission"), total))


def largest_transactions(scope: DataFrame, n: int = 10) -> DataFrame:
    """Each advisor's ``n`` rows with the highest commission (nulls last, then line_id).

    The rank filter is planned as a per-group limit applied before the shuffle, so
    an advisor with very many rows sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy("advisor").orderBy(F.col("commission").desc_nulls_last(),
                                              F.col("line_id").asc())
    return (_named_advisors(scope)
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("advisor", "position", "line_id", "period_key", "category",
                    "commission", "company_profit"))


def company_figures(ledger: DataFrame) -> DataFrame:
    """One row of firm-wide figures over the whole ledger: mean, guarded margin, rows per advisor."""
    agg = ledger.agg(
        ratio(F.sum("commission"), F.count("commission")).alias("company_mean_commission"),
        sum0("commission", SUM_TYPE).alias("_commission"),
        sum0("company_profit", SUM_TYPE).alias("_profit"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("advisor").alias("_advisors"),
    )
    return agg.select(
        "company_mean_commission",
        guarded_margin_pct("_profit", "_commission").alias("company_margin_pct"),
        F.when(F.col("_advisors") > 0, F.floor(F.col("_rows") / F.col("_advisors")))
        .cast("bigint").alias("company_rows_per_advisor"),
    )


def advisor_vs_company(scope: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each advisor's mean, guarded margin, total and rows beside the whole firm's figures.

    The firm's side ignores the period scope; it is one row, attached as a scalar subquery.
    """
    adv = _named_advisors(scope).groupBy("advisor").agg(
        ratio(F.sum("commission"), F.count("commission")).alias("mean_commission"),
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("_profit"),
        F.count(F.lit(1)).alias("transactions"),
    )
    adv = adv.select("advisor", "mean_commission",
                     guarded_margin_pct("_profit", "commission").alias("margin_pct"),
                     "commission", "transactions")
    company = company_figures(ledger)
    firm = company.select(F.struct(*company.columns)).scalar()
    return adv.withColumn("_firm", firm).select(
        *adv.columns, *[F.col(f"_firm.{c}").alias(c) for c in company.columns])


STATEMENT_COLUMNS = (
    "revenue_date", "account", "client", "product", "asset", "gross_revenue",
    "net_revenue", "commission", "withheld_tax", "pass_through", "advisor_payout",
)


def statement_rows(scope: DataFrame, layout=STATEMENT_COLUMNS,
                   keys=("advisor", "period_key", "line_id")) -> DataFrame:
    """Statement lines: the key columns, then whichever layout columns the ledger has."""
    present = [c for c in layout if c in scope.columns]
    if not present:
        raise ValueError("none of the statement columns is present")
    return _named_advisors(scope).select(*keys, *present)


def advisor_comparison(ledger: DataFrame, n: int = 10, scored: int = 5) -> DataFrame:
    """The ``n`` highest-commission advisors; the first ``scored`` are scored against the best.

    ``periods`` counts rows with a period key; scores are the value as a percentage
    of the maximum over the ``n`` advisors, and the margin score is the margin clamped
    to 0..100. The windows run over the ``n`` chosen rows only.
    """
    agg = _named_advisors(ledger).groupBy("advisor").agg(
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        F.count("period_key").alias("periods"),
    )
    top = agg.orderBy(F.col("commission").desc(), F.col("advisor").asc()).limit(n)
    top = (top.withColumn("average", ratio("commission", "periods"))
           .withColumn("margin_pct", margin_pct("company_profit", "commission")))
    whole = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("commission").desc(), F.col("advisor").asc()))
    top = top.withColumn("rank", rank)
    scored_row = F.col("rank") <= scored

    def score(c: str):
        return F.when(scored_row, pct(F.col(c), F.max(c).over(whole)))

    return top.select(
        "advisor", "rank", "commission", "company_profit", "advisor_payout", "periods",
        "average", "margin_pct",
        score("commission").alias("commission_score"),
        score("company_profit").alias("profit_score"),
        score("advisor_payout").alias("payout_score"),
        score("average").alias("average_score"),
        F.when(scored_row & F.col("margin_pct").isNotNull(),
               F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("margin_pct")))).alias("margin_score"),
    )


#: What the leading advisors can be compared by: the measure's name and its column.
COMPARISON_MEASURES = {"revenue": "commission", "profit": "company_profit", "margin": "margin_pct", "transactions": "transactions"}


def leaders_by_measure(ledger: DataFrame, n: int = 10, scored: int = 5, measures=COMPARISON_MEASURES) -> DataFrame:
    """The ``n`` advisors with the greatest value of each measure, compared as in :func:`advisor_comparison`.

    Amounts are ordered as decimals, margins as doubles, nulls last, ties by advisor; each task keeps
    its own ``n`` per measure before anything is shuffled.
    """
    per = _named_advisors(ledger).groupBy("advisor").agg(
        sum0("commission", SUM_TYPE).alias("commission"), sum0("company_profit", SUM_TYPE).alias("company_profit"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"), F.count("period_key").alias("periods"), F.count(F.lit(1)).alias("transactions"))
    per = per.withColumn("average", ratio("commission", "periods")).withColumn("margin_pct", margin_pct("company_profit", "commission"))
    exact = {m: F.lit(None) if c == "margin_pct" else F.col(c) for m, c in measures.items()}
    order = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), exact[m].cast(SUM_TYPE).alias("amount"),
                                         F.when(F.lit(c == "margin_pct"), F.col("margin_pct")).alias("share")) for m, c in measures.items())))
    place = Window.partitionBy("measure").orderBy(F.col("amount").desc_nulls_last(), F.col("share").desc_nulls_last(), "advisor")
    top = (per.withColumn("_by", order).select("*", "_by.measure", "_by.amount", "_by.share")
           .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= n))
    whole = Window.partitionBy("measure")

    def score(c: str):
        return F.when(F.col("rank") <= scored, pct(F.col(c), F.max(c).over(whole)))

    return top.select("measure", "rank", "advisor", "commission", "company_profit", "advisor_payout", "periods", "average", "margin_pct",
                      score("commission").alias("commission_score"), score("company_profit").alias("profit_score"),
                      score("advisor_payout").alias("payout_score"), score("average").alias("average_score"),
                      F.when((F.col("rank") <= scored) & F.col("margin_pct").isNotNull(),
                             F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("margin_pct")))).alias("margin_score"))


def yearly_ranking(ledger: DataFrame, advisors=None) -> DataFrame:
    """Per calendar year and advisor: totals, rank by commission, share of the year, and the rank the year before.

    ``advisors`` keeps only these before anything is computed; None or empty keeps all.
    """
    rows = _named_advisors(ledger).where(F.col("period_date").isNotNull())
    if advisors:
        rows = rows.where(F.col("advisor").isin(list(advisors)))
    per = rows.groupBy(F.col("period_year").alias("year"), "advisor").agg(
        *(sum0(c, SUM_TYPE).alias(c) for c in ("commission", "advisor_payout", "company_profit")), F.count(F.lit(1)).alias("transactions"))
    ranked = position_within(per, ["year"], [F.col("commission").desc(), F.col("advisor").asc()], "rank").withColumn("rank", F.col("rank").cast("int"))
    years = ranked.groupBy("year").agg(F.sum("commission").alias("_whole"))
    before = ranked.select((F.col("year") + 1).alias("year"), "advisor", F.col("rank").alias("previous_rank"))
    return ranked.join(years, "year").join(before, ["year", "advisor"], "left").select(
        "year", "advisor", "rank", "previous_rank", "commission", "advisor_payout", "company_profit", "transactions",
        margin_pct("company_profit", "commission").alias("margin_pct"), pct("commission", "_whole").alias("share_pct"))


def duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Lines that landed more than once, and what their extra copies overstate in commission and payout."""
    def excess(c: str, name: str):
        return ((F.count(F.lit(1)) - 1) * F.coalesce(F.max(c), F.lit(0))).cast(SUM_TYPE).alias(name)

    return ledger.groupBy("line_id").agg(
        F.max("advisor").alias("advisor"), F.max("period_key").alias("period_key"), F.count(F.lit(1)).alias("copies"),
        excess("commission", "excess_commission"), excess("advisor_payout", "excess_payout")).where("copies > 1")


def executive_kpis(scope: DataFrame) -> DataFrame:
    """Firm-wide headline figures over the rows in scope, null advisors included."""
    return scope.agg(
        sum0("commission", SUM_TYPE).alias("total_commission"),
        sum0("advisor_payout", SUM_TYPE).alias("total_payout"),
        sum0("company_profit", SUM_TYPE).alias("total_profit"),
        ratio(F.sum("commission"), F.count("commission")).alias("mean_commission"),
        F.count_distinct("advisor").alias("advisors"),
    )


def ledger_overview(ledger: DataFrame) -> DataFrame:
    """Rows, distinct advisors, periods and categories, totals, first and last valid period."""
    return ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("advisor").alias("advisors"),
        F.count_distinct("period_key").alias("periods"),
        sum0("commission", SUM_TYPE).alias("total_commission"),
        sum0("company_profit", SUM_TYPE).alias("total_profit"),
        F.min("period_date").alias("first_period"),
        F.max("period_date").alias("last_period"),
        F.count_distinct("category").alias("categories"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of each column that has any nulls, in one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    stacked = counts.unpivot([], list(df.columns), "column_name", "null_count")
    return stacked.where(F.col("null_count") > 0)


def summary_statistics(ledger: DataFrame) -> DataFrame:
    """Per advisor over the whole ledger: sums, mean and count, margin from the rounded sums."""
    agg = _named_advisors(ledger).groupBy("advisor").agg(
        round_money(sum0("commission"), 2, 28).alias("commission_sum"),
        round_half_even(ratio(F.sum("commission"), F.count("commission")), 2).alias("commission_mean"),
        F.count("commission").alias("commission_count"),
        round_money(sum0("company_profit"), 2, 28).alias("company_profit_sum"),
        round_money(sum0("advisor_payout"), 2, 28).alias("advisor_payout_sum"),
    )
    return agg.withColumn(
        "margin_pct",
        round_half_even(margin_pct("company_profit_sum", "commission_sum"), 2),
    )


def top_categories(ledger: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` categories with the most rows, ties by category text."""
    counts = (ledger.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("category").asc()).limit(n)
    w = Window.orderBy(F.col("rows").desc(), F.col("category").asc())
    return top.select(F.row_number().over(w).alias("rank"), "category", "rows")


TOP_MEASURES = ("commission", "company_profit", "advisor_payout", "transactions", "margin_pct")


def advisor_measures(ledger: DataFrame) -> DataFrame:
    """Whole-ledger commission, profit, payout, rows and margin per named advisor."""
    agg = _named_advisors(ledger).groupBy("advisor").agg(
        sum0("commission", SUM_TYPE).alias("commission"),
        sum0("company_profit", SUM_TYPE).alias("company_profit"),
        sum0("advisor_payout", SUM_TYPE).alias("advisor_payout"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return agg.withColumn("margin_pct", margin_pct("company_profit", "commission"))


def top_advisors(ledger: DataFrame, n: int = 10, measures=TOP_MEASURES) -> DataFrame:
    """For each measure, the ``n`` advisors with the greatest value (nulls last, ties by advisor)."""
    per = advisor_measures(ledger)
    long = per.select("advisor", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures
    ])).alias("m")).select("m.measure", "advisor", "m.value")
    w = Window.partitionBy("measure").orderBy(F.col("value").desc_nulls_last(), F.col("advisor").asc())
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("measure", "rank", "advisor", "value"))


def top_advisor_set(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named advisors with the greatest commission sum, ties by advisor: ≤ n rows."""
    agg = _named_advisors(ledger).groupBy("advisor").agg(sum0("commission", SUM_TYPE).alias("commission"))
    return agg.orderBy(F.col("commission").desc(), F.col("advisor").asc()).limit(n).select("advisor")


def top_advisor_rows(ledger: DataFrame, n: int = 10,
                     columns=("line_id", "period_key", "advisor", "category", "commission",
                              "advisor_payout", "company_profit", "withheld_tax")) -> DataFrame:
    """Every ledger row of the ``n`` top advisors, repeats kept; the set is broadcast (≤ n rows)."""
    return ledger.join(F.broadcast(top_advisor_set(ledger, n)), "advisor", "left_semi").select(*columns)


def scorecard_overview(scorecard: DataFrame) -> DataFrame:
    """Advisors, totals, means and the unweighted mean margin over a scorecard."""
    return scorecard.agg(
        F.count(F.lit(1)).alias("advisors"),
        F.sum("commission").cast(SUM_TYPE).alias("total_commission"),
        ratio(F.sum("commission"), F.count(F.lit(1))).alias("mean_commission"),
        F.sum("company_profit").cast(SUM_TYPE).alias("total_profit"),
        F.avg("margin_pct").alias("mean_margin_pct"),
        F.sum("transactions").cast("bigint").alias("total_transactions"),
        ratio(F.sum("transactions"), F.count(F.lit(1))).alias("mean_transactions"),
    )


def commission_histogram(scorecard: DataFrame, bins: int = 20) -> DataFrame:
    """Advisors per equal-width commission bin, every bin listed, empty ones with 0.

    Lower edges are inclusive; the greatest value goes to the last bin; when all
    commissions are equal every advisor is in bin 1.
    """
    spark = scorecard.sparkSession
    c = F.col("commission").cast("double")
    edges = scorecard.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).select(
        F.struct("lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w")))
    bounds = edges.scalar()
    raw_bin = F.floor((c - F.col("_b.lo")) / F.col("_b.w")) + 1
    placed = (scorecard.withColumn("_b", bounds)
              .select(F.when(F.col("_b.w") > 0, F.least(F.lit(bins).cast("bigint"), raw_bin))
                      .otherwise(F.lit(1)).cast("int").alias("bin")))
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("advisors"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .withColumn("_b", bounds).select("bin", F.col("_b.lo").alias("lo"), F.col("_b.w").alias("w")))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                    F.coalesce(F.col("advisors"), F.lit(0)).cast("bigint").alias("advisors"))
            .orderBy("bin"))


QUADRANTS = {
    (True, True): "high commission, high margin",
    (True, False): "high commission, low margin",
    (False, True): "low commission, high margin",
    (False, False): "low commission, low margin",
}


def performance_quadrants(scorecard: DataFrame) -> DataFrame:
    """Each advisor against the exact median commission and median margin (≥ median is high)."""
    medians = scorecard.agg(F.struct(
        F.median(F.col("commission").cast("double")).alias("median_commission"),
        F.median("margin_pct").alias("median_margin"),
    )).scalar()
    placed = scorecard.withColumn("_m", medians).select("*", "_m.*").select(
        "advisor", "commission", "margin_pct", "median_commission", "median_margin",
        (F.col("commission").cast("double") >= F.col("median_commission")).alias("high_commission"),
        (F.col("margin_pct") >= F.col("median_margin")).alias("high_margin"),
    )
    quadrant = None
    for (hc, hm), label in QUADRANTS.items():
        cond = (F.col("high_commission") == F.lit(hc)) & (F.col("high_margin") == F.lit(hm))
        quadrant = (F.when if quadrant is None else quadrant.when)(cond, F.lit(label))
    return placed.withColumn("quadrant", quadrant)


def scorecard_insights(scorecard: DataFrame) -> DataFrame:
    """Concentration and margin-spread insights over a scorecard, as one row.

    Percentiles interpolate linearly over non-null margins. Two passes over the
    scorecard: one for the percentiles and means (a scalar subquery), one for the
    conditional sums against them.
    """
    ranked = scorecard_rank(scorecard)
    stats = scorecard.agg(F.struct(
        F.percentile("margin_pct", 0.75).alias("p75"),
        F.percentile("margin_pct", 0.25).alias("margin_p25"),
        F.avg("margin_pct").alias("mean_margin_pct"),
        F.stddev_samp("margin_pct").alias("margin_sd"),
        F.count(F.lit(1)).alias("n"),
        F.avg("avg_transaction").alias("all_avg_tx"),
    )).scalar()
    joined = ranked.withColumn("_s", stats).select("*", "_s.*")
    top_n = F.greatest(F.lit(1), F.floor(F.col("n") / 10))
    out = joined.groupBy().agg(
        F.sum("commission").alias("total"),
        F.sum(F.when(F.col("margin_pct") > F.col("p75"), F.col("commission")).otherwise(0)).alias("hi_comm"),
        F.count_if(F.col("margin_pct") < F.col("margin_p25")).alias("low_margin_advisors"),
        F.first("margin_p25").alias("margin_p25"),
        F.first("mean_margin_pct").alias("mean_margin_pct"),
        F.max("transactions").alias("max_transactions"),
        F.sum(F.when(F.col("rank") <= top_n, F.col("commission")).otherwise(0)).alias("top_comm"),
        F.first("margin_sd").alias("margin_sd"),
        F.avg(F.when(F.col("rank") <= 10, F.col("avg_transaction"))).alias("top10_avg_tx"),
        F.first("all_avg_tx").alias("all_avg_tx"),
    )
    return out.select(
        pct("hi_comm", "total").alias("high_margin_share_pct"),
        F.col("low_margin_advisors").cast("bigint"),
        "margin_p25",
        "mean_margin_pct",
        F.col("max_transactions").cast("bigint"),
        pct("top_comm", "total").alias("top_share_pct"),
        F.coalesce(F.col("margin_sd") > 10, F.lit(False)).alias("spread_flag"),
        F.coalesce(F.col("top10_avg_tx") > F.lit(1.5) * F.col("all_avg_tx"), F.lit(False))
        .alias("concentration_flag"),
    )


def normalized_scores(scorecard: DataFrame, pool: int = 10, keep: int = 5) -> DataFrame:
    """Scores of the first ``keep`` advisors as % of the best within the first ``pool``."""
    order = [F.col("commission").desc(), F.col("advisor").asc()]
    # the windows run over the ``pool`` rows that are left
    top = scorecard.orderBy(*order).limit(pool).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    whole = Window.partitionBy()

    def score(c: str):
        mx = F.max(c).over(whole).cast("double")
        return round_half_even(F.when(mx != 0, F.col(c).cast("double") / mx * F.lit(100.0)), 1)

    return (top.select("advisor", "rank",
                       score("commission").alias("commission_score"),
                       score("margin_pct").alias("margin_score"),
                       score("transactions").alias("transaction_score"))
            .where(F.col("rank") <= keep))


# The offered scorecard orders: (column, descending); nulls always sort last.
RANKINGS = {
    "commission_desc": ("commission", True),
    "commission_asc": ("commission", False),
    "margin_desc": ("margin_pct", True),
    "margin_asc": ("margin_pct", False),
    "transactions_desc": ("transactions", True),
}


def ranked_scorecard(scorecard: DataFrame, limit: int = 50, orderings=tuple(RANKINGS)) -> DataFrame:
    """The scorecard in each offered order, first ``limit`` rows each (ties by advisor)."""
    cols = ["advisor", "commission", "transactions", "avg_transaction", "margin_pct", "company_profit"]
    parts = []
    for name in orderings:
        col, desc = RANKINGS[name]
        primary = F.col(col).desc_nulls_last() if desc else F.col(col).asc_nulls_last()
        order = [primary, F.col("advisor").asc()]
        top = scorecard.orderBy(*order).limit(limit)
        parts.append(top.select(F.lit(name).alias("ordering"),
                                F.row_number().over(Window.orderBy(*order)).alias("position"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def formatted_scorecard(scorecard: DataFrame, label_len: int = 15) -> DataFrame:
    """The scorecard as display text: currency, one-decimal margin, grouped counts, short names."""
    return scorecard.select(
        "advisor",
        truncate_label("advisor", label_len).alias("short_name"),
        format_money("commission").alias("commission_text"),
        format_money("advisor_payout").alias("payout_text"),
        format_money("company_profit").alias("profit_text"),
        format_percent("margin_pct", 1).alias("margin_text"),
        format_count("transactions").alias("transactions_text"),
    )


KPI_CARDS = (
    ("Total Revenue", "total_commission", "amount"),
    ("Total Payout", "total_payout", "amount"),
    ("Total Profit", "total_profit", "amount"),
    ("Average Transaction", "mean_commission", "amount"),
    ("Active Advisors", "advisors", "count"),
)


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """The headline KPI row as metric-card text, one row per metric."""
    cards = [
        F.struct(F.lit(label).alias("metric"),
                 (format_metric_amount(col) if kind == "amount" else format_count(col)).alias("value_text"))
        for label, col, kind in KPI_CARDS
    ]
    return kpis.select(F.explode(F.array(*cards)).alias("c")).select("c.metric", "c.value_text")
