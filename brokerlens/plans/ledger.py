"""Named jobs over the commission ledger, each a function of (spark, base_dir).

``base_dir`` is a folder holding ``commission_ledger.parquet`` (and, for the
filter-domain job, ``backtest_rows.parquet``). Every job reads the raw ledger and
derives its periods lazily, so filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import job_dir, read_table
from brokerlens.operators import advisors as adv
from brokerlens.operators import trends
from brokerlens.operators.approx import approx_period_reach as _approx_period_reach
from brokerlens.operators.approx import approx_scorecard_quantiles as _approx_scorecard_quantiles
from brokerlens.operators.periods import latest_period_rows as _latest_period_rows
from brokerlens.operators.periods import latest_periods, rows_in_periods
from brokerlens.operators.periods import sorted_periods as _sorted_periods
from brokerlens.sources.ledger import (
    LEDGER_DERIVED_COLUMNS,
    LEDGER_INPUT_COLUMNS,
    prepare_ledger,
    read_ledger_dataset,
    write_ledger_dataset,
)

LEDGER_TABLE = "commission_ledger"


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ledger rows, repeats kept, with their accounting months derived."""
    return prepare_ledger(read_table(spark, base_dir, LEDGER_TABLE))


def latest_scope(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """Ledger rows of the ``n`` most recent valid period keys."""
    led = ledger(spark, base_dir)
    return rows_in_periods(led, latest_periods(led, n))


def load_ledger_extract(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the ledger: check required columns, derive months, write partitioned by month.

    A rerun over the same extract replaces the dataset. Returns the landed rows.
    """
    target = f"{job_dir(spark, 'ledger', output_dir)}/ledger"
    write_ledger_dataset(ledger(spark, base_dir), target)
    landed = read_ledger_dataset(spark, target)
    return landed.select(*LEDGER_INPUT_COLUMNS, *LEDGER_DERIVED_COLUMNS)


def sorted_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sorted_periods(ledger(spark, base_dir)).orderBy("position")


def latest_period_rows(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    return _latest_period_rows(ledger(spark, base_dir), n)


def advisor_scorecard(spark: SparkSession, base_dir: str, min_commission=0, min_transactions=0) -> DataFrame:
    """Over the latest six periods, each advisor's revenue and margin, by commission descending."""
    return adv.advisor_scorecard(latest_scope(spark, base_dir), min_commission, min_transactions)


def advisor_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.advisor_kpis(latest_scope(spark, base_dir))


def advisor_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.advisor_monthly(latest_scope(spark, base_dir))


def advisor_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.advisor_categories(latest_scope(spark, base_dir))


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.category_share(latest_scope(spark, base_dir)).orderBy(F.col("commission").desc(), "category")


def advisor_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return (adv.category_share(latest_scope(spark, base_dir), by=("advisor",))
            .orderBy("advisor", F.col("commission").desc(), "category"))


def largest_transactions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return adv.largest_transactions(latest_scope(spark, base_dir), n)


def advisor_vs_company(spark: SparkSession, base_dir: str) -> DataFrame:
    led = ledger(spark, base_dir)
    return adv.advisor_vs_company(rows_in_periods(led, latest_periods(led)), led)


def advisor_statement_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.statement_rows(latest_scope(spark, base_dir))


def advisor_comparison(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return adv.advisor_comparison(ledger(spark, base_dir), n)


def comparison_by_measure(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ten leading advisors by revenue, profit, margin and transactions; writes their ledger rows by measure."""
    led = ledger(spark, base_dir)
    root = job_dir(spark, "comparison_by_measure", output_dir)
    adv.leaders_by_measure(led).write.mode("overwrite").parquet(f"{root}/leaders")
    leaders = spark.read.parquet(f"{root}/leaders")
    # ten advisors per measure, so the leaders are always a small table
    led.join(F.broadcast(leaders.select("measure", "advisor")), "advisor").write.mode("overwrite").partitionBy("measure").parquet(f"{root}/rows")
    return leaders


def yearly_advisor_ranking(spark: SparkSession, base_dir: str, advisors=None) -> DataFrame:
    """The advisors of every calendar year by commission, with their rank the year before."""
    return adv.yearly_ranking(ledger(spark, base_dir), advisors)


def duplicate_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines that landed more than once, and what each overstates."""
    return adv.duplicate_lines(read_table(spark, base_dir, LEDGER_TABLE))


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.executive_kpis(latest_scope(spark, base_dir))


def formatted_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.formatted_kpis(adv.executive_kpis(latest_scope(spark, base_dir)))


def ledger_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.ledger_overview(ledger(spark, base_dir))


def ledger_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.null_profile(ledger(spark, base_dir))


def summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.summary_statistics(ledger(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    return adv.top_categories(ledger(spark, base_dir), n)


def top_advisors(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return adv.top_advisors(ledger(spark, base_dir), n)


def top_advisor_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return adv.top_advisor_rows(ledger(spark, base_dir), n)


def scorecard_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.scorecard_overview(advisor_scorecard(spark, base_dir))


def commission_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    return adv.commission_histogram(advisor_scorecard(spark, base_dir), bins)


def performance_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.performance_quadrants(advisor_scorecard(spark, base_dir))


def scorecard_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.scorecard_insights(advisor_scorecard(spark, base_dir))


def normalized_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.normalized_scores(advisor_scorecard(spark, base_dir))


def ranked_scorecard(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    return adv.ranked_scorecard(advisor_scorecard(spark, base_dir), limit)


def formatted_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return adv.formatted_scorecard(advisor_scorecard(spark, base_dir))


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_totals(latest_scope(spark, base_dir))


def period_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_margin(latest_scope(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.monthly_trend(ledger(spark, base_dir)).orderBy("position")


def period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_growth(trends.monthly_trend(ledger(spark, base_dir))).orderBy("position")


def growth_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.growth_statistics(trends.period_growth(trends.monthly_trend(ledger(spark, base_dir))))


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.seasonal_profile(ledger(spark, base_dir))


def seasonal_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.seasonal_insights(trends.seasonal_profile(ledger(spark, base_dir)))


def baseline_growth(spark: SparkSession, base_dir: str, baseline=None, periods=None) -> DataFrame:
    return trends.baseline_growth(ledger(spark, base_dir), baseline, periods)


def baseline_growth_summary(spark: SparkSession, base_dir: str, baseline=None, periods=None) -> DataFrame:
    led = ledger(spark, base_dir)
    return trends.baseline_growth_summary(trends.baseline_growth(led, baseline, periods), led)


def growth_movers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    led = ledger(spark, base_dir)
    return trends.growth_movers(trends.baseline_growth(led), led, n)


def advisor_period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.advisor_period_growth(ledger(spark, base_dir))


def approx_scorecard_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _approx_scorecard_quantiles(advisor_scorecard(spark, base_dir))


def approx_period_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return _approx_period_reach(ledger(spark, base_dir))
