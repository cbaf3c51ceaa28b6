"""Report bundles: named tables written together, per advisor or per portfolio in one run.

Each job lands the rows it reports on once (Parquet under its output folder), builds
every table of the bundle from that copy, writes them, and returns its headline
table read back from disk, so returning the result does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import job_dir
from brokerlens.functions.formatting import format_money, period_label
from brokerlens.operators import advisors as adv
from brokerlens.operators import equity, trends
from brokerlens.operators import trades as tr
from brokerlens.operators.periods import latest_periods, rows_in_periods, sorted_periods
from brokerlens.functions.trading import strategy_family, trade_direction
from brokerlens.plans.backtests import CAPITAL
from brokerlens.plans.backtests import trades as backtest_trades
from brokerlens.plans.ledger import ledger
from brokerlens.sources.backtests import line_outcome, log_files, prepare_trades, read_backtest_csv
from brokerlens.sources.sinks import run_concurrently, write_bundle, write_csv

ANALYSIS_TYPES = ("trend", "seasonal", "growth")


def metric_rows(row: DataFrame, labels: dict[str, str], key: str = "Metric",
                value: str = "Value", ids: tuple[str, ...] = ()) -> DataFrame:
    """Turn a KPI row (or one row per ``ids``) into label/value text rows."""
    cols = [F.col(c).cast("string").alias(label) for c, label in labels.items()]
    text = row.select(*ids, *cols)
    return text.unpivot(list(ids), list(labels.values()), key, value)


def _period_list(keys: DataFrame) -> DataFrame:
    """One row: the texts of ``keys`` (rows of sorted_periods) in calendar order, as ``periods``."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "period_key")))
    return keys.agg(F.transform(ordered, lambda s: s["period_key"]).alias("periods"))


def _latest_with_positions(led: DataFrame, n: int = 6) -> DataFrame:
    keys = latest_periods(led, n)
    return sorted_periods(led).join(F.broadcast(keys.select("period_key")), "period_key", "left_semi")


def advisor_scorecard_report(spark: SparkSession, base_dir: str, min_commission=0, min_transactions=0,
                             output_dir: str | None = None) -> DataFrame:
    """Write the scorecard bundle for the latest six periods and return the ranked scorecard.

    Tables: Assessor_Summary (ranked scorecard), Top_Performers (first 15),
    Analysis_Metadata (Metric/Value text: run time, periods used, thresholds and the
    scorecard overview); CSVs of the summary, the top 20 and the overview.
    """
    root = job_dir(spark, "scorecard_report", output_dir)
    led = ledger(spark, base_dir)
    latest = _latest_with_positions(led)
    scope = rows_in_periods(led, latest)
    summary = adv.scorecard_rank(adv.advisor_scorecard(scope, min_commission, min_transactions))
    summary.write.mode("overwrite").parquet(f"{root}/Assessor_Summary")
    ranked = spark.read.parquet(f"{root}/Assessor_Summary")
    overview = adv.scorecard_overview(ranked)
    periods = _period_list(latest)
    meta = overview.select(
        F.current_timestamp().alias("generated_at"),
        period_label(periods.select("periods").scalar(), 5).alias("periods_used"),
        F.lit(str(min_commission)).alias("min_commission"),
        F.lit(str(min_transactions)).alias("min_transactions"),
        *overview.columns)
    labels = {"generated_at": "Generated At", "periods_used": "Periods", "min_commission":
              "Minimum Commission", "min_transactions": "Minimum Transactions",
              "advisors": "Advisors", "total_commission": "Total Commission",
              "mean_commission": "Mean Commission", "total_profit": "Total Profit",
              "mean_margin_pct": "Mean Margin %", "total_transactions": "Total Transactions",
              "mean_transactions": "Mean Transactions"}
    run_concurrently(
        lambda: write_bundle({
            "Top_Performers": ranked.where(F.col("rank") <= 15),
            "Analysis_Metadata": metric_rows(meta, labels),
        }, root),
        lambda: write_csv(ranked, f"{root}/csv/summary"),
        lambda: write_csv(ranked.where(F.col("rank") <= 20), f"{root}/csv/top_20"),
        lambda: write_csv(overview, f"{root}/csv/overview"),
    )
    return ranked.select("advisor", "gross_revenue", "commission", "withheld_tax", "advisor_payout",
                         "company_profit", "transactions", "avg_transaction", "margin_pct", "rank")


def advisor_statement_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every advisor's report bundle in one run, partitioned by advisor.

    Tables: Transactions (statement lines), Category_Summary, Monthly_Performance and
    Executive_Summary (Metric/Value text from the KPIs and the periods used); CSVs of
    categories and KPIs. Advisors without rows in scope get no bundle. Returns the KPIs.
    """
    root = job_dir(spark, "advisor_statements", output_dir)
    led = ledger(spark, base_dir)
    latest = _latest_with_positions(led)
    rows_in_periods(led, latest).where(F.col("advisor").isNotNull()) \
        .write.mode("overwrite").parquet(f"{root}/_scope")
    scope = spark.read.parquet(f"{root}/_scope")
    kpis = adv.advisor_kpis(scope)
    kpis.write.mode("overwrite").parquet(f"{root}/_kpis")
    kpis = spark.read.parquet(f"{root}/_kpis")
    periods = _period_list(latest)
    exec_row = kpis.select("advisor", *[c for c in kpis.columns if c != "advisor"],
                           period_label(periods.select("periods").scalar(), 6).alias("periods_used"))
    labels = {"gross_revenue": "Gross Revenue", "commission": "Total Revenue",
              "transactions": "Transactions", "advisor_payout": "Advisor Payout",
              "company_profit": "Company Profit", "mean_commission": "Average Transaction",
              "margin_pct": "Margin %", "periods_used": "Periods"}
    categories = adv.advisor_categories(scope)
    run_concurrently(
        lambda: write_bundle({
            "Transactions": adv.statement_rows(scope),
            "Category_Summary": categories,
            "Monthly_Performance": adv.advisor_monthly(scope),
            "Executive_Summary": metric_rows(exec_row, labels, ids=("advisor",)),
        }, root, partition_by=("advisor",)),
        # the CSV exports hold every advisor in one dataset, keyed by the advisor column
        lambda: write_csv(categories, f"{root}/csv/categories"),
        lambda: write_csv(kpis, f"{root}/csv/kpis"),
    )
    return kpis.select("advisor", "gross_revenue", "commission", "transactions", "advisor_payout",
                       "company_profit", "mean_commission", "margin_pct")


def analytics_report(spark: SparkSession, base_dir: str, analysis_type: str = "trend",
                     output_dir: str | None = None) -> DataFrame:
    """Write the analytics bundle and return the per-advisor summary statistics.

    Tables: Overall_Summary, Report_Metadata (Parameter/Value text) and, by
    ``analysis_type``, Monthly_Trends (trend with growth), Seasonal_Analysis or
    Growth_Analysis.
    """
    if analysis_type not in ANALYSIS_TYPES:
        raise ValueError(f"analysis_type must be one of {ANALYSIS_TYPES}")
    root = job_dir(spark, "analytics_report", output_dir)
    led = ledger(spark, base_dir)
    adv.summary_statistics(led).write.mode("overwrite").parquet(f"{root}/Overall_Summary")
    summary = spark.read.parquet(f"{root}/Overall_Summary")
    overview = led.agg(
        F.count_distinct("advisor").alias("advisors"),
        F.count_distinct("period_key").alias("periods"),
        format_money(F.coalesce(F.sum("commission"), F.lit(0))).alias("total_commission"),
        format_money(F.coalesce(F.sum("company_profit"), F.lit(0))).alias("total_profit"),
    ).select(F.current_timestamp().alias("generated_at"), F.lit(analysis_type).alias("analysis_type"), "*")
    labels = {"generated_at": "Generated At", "analysis_type": "Analysis Type",
              "advisors": "Advisors", "periods": "Periods",
              "total_commission": "Total Commission", "total_profit": "Total Profit"}
    if analysis_type == "trend":
        trend = trends.monthly_trend(led)
        growth = trends.period_growth(trend).select("period_key", "commission_growth", "profit_growth")
        table_name, table = "Monthly_Trends", trend.join(growth, "period_key")
    elif analysis_type == "seasonal":
        table_name, table = "Seasonal_Analysis", trends.seasonal_profile(led)
    else:
        table_name, table = "Growth_Analysis", trends.baseline_growth_summary(trends.baseline_growth(led), led)
    write_bundle({"Report_Metadata": metric_rows(overview, labels, "Parameter", "Value"),
                  table_name: table}, root)
    return summary.select("advisor", "commission_sum", "commission_mean", "commission_count",
                          "company_profit_sum", "advisor_payout_sum", "margin_pct")


def _backtest_bundle(trades: DataFrame, root: str) -> DataFrame:
    """Land ``trades`` by portfolio, write each portfolio's tables from that copy, and return the overview."""
    spark = trades.sparkSession
    trades.repartitionByRange("portfolio", "trade_date", "line_no").write.mode("overwrite").partitionBy("portfolio").parquet(f"{root}/_trades")
    trades = spark.read.schema(trades.schema).parquet(f"{root}/_trades")
    sized = equity.size_trades(trades, CAPITAL)
    run = equity.curve_with_drawdown(trades, CAPITAL)
    write_bundle({
        "Daily": equity.daily_summary(trades, CAPITAL),
        "Strategy": tr.strategy_performance(sized),
        "Asset": tr.asset_performance(sized),
        "Trade_Log": run.withColumns({"direction": trade_direction("signal"),
                                      "strategy": strategy_family("signal")}),
    }, root, partition_by=("portfolio",))
    overview = equity.portfolio_overview(trades, CAPITAL)
    overview.write.mode("overwrite").parquet(f"{root}/Overview")
    return spark.read.parquet(f"{root}/Overview")


def backtest_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each portfolio's backtest bundle, partitioned by portfolio; return the overview.

    Tables: Daily, Strategy, Asset and Trade_Log (the equity curve with direction and
    strategy family).
    """
    return _backtest_bundle(backtest_trades(spark, base_dir), job_dir(spark, "backtest_report", output_dir))


def backtest_folder_report(spark: SparkSession, logs: str, output_dir: str | None = None) -> DataFrame:
    """Evaluate every backtest log in the folder ``logs``, and say what became of each file and line.

    A log without the column that tells traded days is rejected. Every other line has one outcome, and the
    counts of a log add up to its lines. Besides the bundle of :func:`backtest_report` this writes ``lines`` (all
    lines by outcome, so traded lines with bad dates lie in ``lines/outcome=bad_date``) and ``rejected_logs``.
    """
    root = job_dir(spark, "backtest_folder", output_dir)
    files = log_files(spark, logs, ["Operou_Dia"])
    rejected = files.where(F.size("missing") > 0).withColumn("reason", F.concat(F.lit("no column "), F.array_join("missing", ", ")))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_logs")
    staged = read_backtest_csv(spark, logs, ["Operou_Dia"])
    staged.withColumn("outcome", line_outcome()).write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/lines")
    lines = spark.read.schema(f"{', '.join(f'{c} {t}' for c, t in staged.dtypes)}, outcome string").parquet(f"{root}/lines")
    overview = _backtest_bundle(prepare_trades(lines.where("outcome = 'trade'").drop("outcome")), root).drop("trades", "max_drawdown_pct")
    counts = lines.groupBy(F.col("file_name").alias("portfolio")).agg(F.count(F.lit(1)).alias("lines"), *(
        F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in (
            ("not_traded", "not_traded"), ("bad_dates", "bad_date"), ("no_asset", "no_asset"), ("trades", "trade"))))
    found = files.select(F.col("file_name").alias("portfolio"), (F.size("missing") > 0).alias("_rejected")).join(counts, "portfolio", "left").fillna(0)
    status = F.when(F.col("_rejected"), "rejected").when(F.col("trades") == 0, "no trades").otherwise("evaluated")
    return found.join(overview, "portfolio", "left").select(
        "portfolio", status.alias("status"), "lines", "not_traded", "bad_dates", "no_asset", "trades", "final_balance", "total_pnl", "return_pct", "max_drawdown")
