"""Named jobs over backtest logs, each a function of (spark, base_dir).

``base_dir`` holds ``backtest_rows.parquet``: one row per log line with the file
name (the portfolio), the line number and the log's columns as text. Trade jobs use
the cleaned trades minus those without an asset unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import job_dir, read_table
from brokerlens.functions.formatting import format_count, format_money
from brokerlens.functions.trading import strategy_family, trade_direction
from brokerlens.operators import equity, trades as tr
from brokerlens.operators.approx import approx_asset_pnl_quantiles as _approx_asset_pnl_quantiles
from brokerlens.operators.correlation import portfolio_correlation as _portfolio_correlation
from brokerlens.sources.backtests import (
    filter_trades,
    kept_lines,
    prepare_trades,
)
from brokerlens.sources.datasets import current_rows, loaded_rows, replace_by_key

BACKTEST_TABLE = "backtest_rows"
CAPITAL = equity.DEFAULT_CAPITAL


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BACKTEST_TABLE)


def cleaned_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept trade, null assets included."""
    return prepare_trades(raw_lines(spark, base_dir))


def trades(spark: SparkSession, base_dir: str, months=None, assets=None,
           keep_null_assets: bool = False) -> DataFrame:
    """Kept trades after the month, asset and null-asset filters."""
    cleaned = prepare_trades(raw_lines(spark, base_dir), drop_null_assets=not keep_null_assets)
    return filter_trades(cleaned, months, assets, keep_null_assets)


def curve(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Sized trades with trade P&L (no running balance); enough for per-group statistics."""
    return equity.size_trades(trades(spark, base_dir, **filters), CAPITAL)


def load_backtest_logs(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the log lines and write the trades dataset, kept by portfolio.

    Rewriting replaces only the portfolios present in the input. Returns the rows written.
    """
    target = f"{job_dir(spark, 'backtests', output_dir)}/trades"
    raw = raw_lines(spark, base_dir)
    trades = prepare_trades(raw)
    load_id = replace_by_key(trades, raw.select(F.col("file_name").alias("portfolio")), target, "portfolio")
    landed = loaded_rows(spark, target, load_id)
    return landed.select("portfolio", "line_no", "trade_date", "asset", "trigger_price",
                         "unit_pnl", "signal", "Alvo")


def trades_dataset(spark: SparkSession, target: str) -> DataFrame:
    """The current trades kept by :func:`load_backtest_logs` at ``target``."""
    return current_rows(spark, target, "portfolio")


def backtest_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.load_report(raw_lines(spark, base_dir))


def trade_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.trade_quality(kept_lines(raw_lines(spark, base_dir)))


def trades_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.trades_per_year(cleaned_trades(spark, base_dir))


def equity_curve(spark: SparkSession, base_dir: str, months=None, assets=None,
                 keep_null_assets: bool = False, output_dir: str | None = None) -> DataFrame:
    """Size and value each trade and run each portfolio's balance; write it by portfolio."""
    target = f"{job_dir(spark, 'backtests', output_dir)}/equity_curve"
    run = equity.equity_curve(trades(spark, base_dir, months, assets, keep_null_assets), CAPITAL)
    run.repartitionByRange("portfolio", "trade_date", "line_no").write.mode("overwrite") \
        .partitionBy("portfolio").parquet(target)
    return spark.read.parquet(target).select(
        "portfolio", "line_no", "trade_date", "asset", "trigger_price", "unit_pnl", "lot",
        "trade_pnl", "cumulative_pnl", "balance")


def drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return equity.drawdown(trades(spark, base_dir), CAPITAL)


def portfolio_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return equity.portfolio_overview(trades(spark, base_dir), CAPITAL)


def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every losing stretch of each portfolio: its peak, how deep it fell, and when it recovered."""
    return equity.drawdown_episodes(trades(spark, base_dir), CAPITAL)


def trade_selection_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each portfolio would have earned and risked trading only one asset, or only in one month."""
    return equity.trade_selections(trades(spark, base_dir), CAPITAL)


def portfolio_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike each pair of portfolios moves from day to day."""
    return _portfolio_correlation(equity.daily_summary(trades(spark, base_dir), CAPITAL))


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return equity.monthly_returns(trades(spark, base_dir), CAPITAL).orderBy("portfolio", "month")


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return equity.daily_summary(trades(spark, base_dir), CAPITAL).orderBy("portfolio", "trade_date")


def daily_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return equity.daily_statistics(equity.daily_summary(trades(spark, base_dir), CAPITAL))


def trade_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.trade_statistics(curve(spark, base_dir))


def risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.risk_metrics(curve(spark, base_dir), CAPITAL)


def direction_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.direction_performance(curve(spark, base_dir))


def strategy_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.strategy_performance(curve(spark, base_dir))


def strategy_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.strategy_leaders(tr.strategy_performance(curve(spark, base_dir)))


def asset_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.asset_performance(curve(spark, base_dir))


def asset_month_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.asset_month_performance(curve(spark, base_dir)).orderBy("asset", "month")


def approx_asset_pnl_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _approx_asset_pnl_quantiles(curve(spark, base_dir))


def trade_log_text(run: DataFrame) -> DataFrame:
    """Per-trade listing as display text, from equity-curve rows that carry the signal."""
    def dollars(c: str):
        return format_money(c, symbol="$", null_text="")

    return run.select(
        "portfolio", "line_no",
        F.date_format("trade_date", "yyyy-MM-dd").alias("date_text"),
        "asset",
        dollars("trigger_price").alias("trigger_text"),
        format_count("lot").alias("lot_text"),
        dollars("unit_pnl").alias("unit_pnl_text"),
        dollars("trade_pnl").alias("trade_pnl_text"),
        dollars("balance").alias("balance_text"),
        trade_direction("signal").alias("direction"),
        strategy_family("signal").alias("strategy"),
    )


def trade_log(spark: SparkSession, base_dir: str) -> DataFrame:
    run = equity.curve_with_drawdown(trades(spark, base_dir), CAPITAL)
    return trade_log_text(run)
