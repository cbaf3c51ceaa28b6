"""Trade statistics per portfolio: wins and losses, profit factors, risk, directions,
strategy families and assets.

A win has ``unit_pnl > 0`` and a loss ``unit_pnl < 0``; flat and null trades are
neither but stay in the trade count. All are single ``groupBy`` aggregations with
conditional aggregates, so each needs one shuffle of partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlens.functions.amounts import round_half_even
from brokerlens.functions.trading import UNKNOWN, strategy_family, trade_direction
from brokerlens.operators.equity import DEFAULT_CAPITAL, MONEY

INF = float("inf")



def _win() -> Column:
    return F.col("unit_pnl") > 0


def _loss() -> Column:
    return F.col("unit_pnl") < 0


def _gross_win() -> Column:
    return F.sum(F.when(_win(), F.col("trade_pnl")))


def _gross_loss() -> Column:
    return F.sum(F.when(_loss(), F.col("trade_pnl")))


def _profit_factor(no_loss_value) -> Column:
    """Winning P&L over absolute losing P&L; ``no_loss_value`` when there is no loss."""
    win = F.coalesce(F.col("_gw").cast("double"), F.lit(0.0))
    loss = F.abs(F.col("_gl").cast("double"))
    return F.when(F.col("losses") > 0, F.try_divide(win, loss)).otherwise(F.lit(no_loss_value).cast("double"))


def _win_loss_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trades"),
        F.count_if(_win()).alias("wins"),
        F.count_if(_loss()).alias("losses"),
        _gross_win().alias("_gw"),
        _gross_loss().alias("_gl"),
        F.avg(F.when(_win(), F.col("trade_pnl").cast("double"))).alias("_mw"),
        F.avg(F.when(_loss(), F.col("trade_pnl").cast("double"))).alias("_ml"),
    ]


def _win_rate() -> Column:
    return (F.col("wins") / F.col("trades") * 100).alias("win_rate_pct")


def trade_statistics(curve: DataFrame) -> DataFrame:
    """Per portfolio: trades, wins, losses, win rate, mean win and loss (0 if none), profit factor.

    The profit factor is null when there are no losses.
    """
    agg = curve.groupBy("portfolio").agg(*_win_loss_aggs())
    return agg.select(
        "portfolio", "trades", F.col("wins").cast("bigint"), F.col("losses").cast("bigint"),
        _win_rate(),
        F.coalesce("_mw", F.lit(0.0)).alias("mean_win"),
        F.coalesce("_ml", F.lit(0.0)).alias("mean_loss"),
        _profit_factor(None).alias("profit_factor"),
    )


def risk_metrics(curve: DataFrame, capital=DEFAULT_CAPITAL, periods: int = 252) -> DataFrame:
    """Per portfolio: Sharpe ratio of per-trade returns, best and worst trade.

    Returns are ``trade_pnl / capital`` per trade; the ratio is their mean over their
    sample standard deviation times √``periods``. It annualises per-trade returns as
    if they were daily and uses no risk-free rate. Null when the deviation is 0 or
    there are fewer than two trades.
    """
    r = F.col("trade_pnl").cast("double") / F.lit(float(capital))
    agg = curve.groupBy("portfolio").agg(
        F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_sd"),
        F.max("trade_pnl").alias("best_trade"), F.min("trade_pnl").alias("worst_trade"))
    sharpe = F.when(F.col("_sd") > 0, F.col("_mean") / F.col("_sd") * F.sqrt(F.lit(float(periods))))
    return agg.select("portfolio", sharpe.alias("sharpe"),
                      F.col("best_trade").cast(MONEY), F.col("worst_trade").cast(MONEY))


def direction_performance(curve: DataFrame) -> DataFrame:
    """Per portfolio and direction (Buy, Sell): trades, win rate, profit factor (+∞ with no losses)."""
    agg = (curve.withColumn("direction", trade_direction("signal"))
           .where(F.col("direction") != F.lit(UNKNOWN))
           .groupBy("portfolio", "direction").agg(*_win_loss_aggs()))
    return agg.select("portfolio", "direction", "trades", _win_rate(),
                      _profit_factor(INF).alias("profit_factor"))


def strategy_performance(curve: DataFrame) -> DataFrame:
    """Per portfolio and known strategy family: trades, win rate, total P&L, profit factor,
    mean win and mean loss; by total P&L descending, then strategy."""
    agg = (curve.withColumn("strategy", strategy_family("signal"))
           .where(F.col("strategy") != F.lit(UNKNOWN))
           .groupBy("portfolio", "strategy").agg(
               *_win_loss_aggs(), F.sum("trade_pnl").cast(MONEY).alias("total_pnl")))
    return (agg.select("portfolio", "strategy", "trades", _win_rate(), "total_pnl",
                       _profit_factor(INF).alias("profit_factor"),
                       F.coalesce("_mw", F.lit(0.0)).alias("mean_win"),
                       F.coalesce("_ml", F.lit(0.0)).alias("mean_loss"))
            .orderBy("portfolio", F.col("total_pnl").desc(), "strategy"))


def strategy_leaders(performance: DataFrame) -> DataFrame:
    """Per portfolio, the strategy leading on total P&L, on win rate and on profit factor.

    Ties go to the higher total P&L, then the strategy name; +∞ beats every factor.
    """
    total = F.col("total_pnl")

    def leader(metric: Column) -> Column:
        return F.min_by("strategy", F.struct(-metric, -total, F.col("strategy")))

    return performance.groupBy("portfolio").agg(
        leader(total).alias("best_total_strategy"),
        leader(F.col("win_rate_pct")).alias("best_win_rate_strategy"),
        leader(F.col("profit_factor")).alias("best_factor_strategy"),
    )


def asset_performance(curve: DataFrame) -> DataFrame:
    """Per portfolio and asset: P&L total, mean and spread, wins and losses, unit extremes,
    and two ratios, by total P&L descending.

    ``signed_win_loss_ratio`` is the sign of the rounded mean P&L times wins over
    losses (+∞ without losses, null when the rounded mean is 0); ``profit_factor``
    is winning over absolute losing P&L (+∞ without losses).
    """
    pnl = F.col("trade_pnl").cast("double")
    agg = curve.groupBy("portfolio", "asset").agg(
        *_win_loss_aggs(),
        F.sum("trade_pnl").alias("_total"),
        F.stddev_samp(pnl).alias("_sd"),
        F.max("unit_pnl").alias("_best"),
        F.min("unit_pnl").alias("_worst"),
    )
    mean = round_half_even(F.col("_total").cast("double") / F.col("trades"), 2)
    ratio = (F.when(F.col("losses") == 0, F.lit(INF))
             .when(F.signum(mean) != 0, F.signum(mean) * F.col("wins") / F.col("losses")))
    return (agg.select(
        "portfolio", "asset",
        round_half_even("_total", 2).alias("total_pnl"),
        "trades",
        mean.alias("mean_pnl"),
        round_half_even("_sd", 2).alias("stddev_pnl"),
        F.col("wins").cast("bigint"), F.col("losses").cast("bigint"),
        round_half_even(F.col("wins") / F.col("trades") * 100, 2).alias("win_rate_pct"),
        round_half_even("_best", 2).alias("best_unit_pnl"),
        round_half_even("_worst", 2).alias("worst_unit_pnl"),
        ratio.alias("signed_win_loss_ratio"),
        _profit_factor(INF).alias("profit_factor"),
    ).orderBy("portfolio", F.col("total_pnl").desc(), "asset"))


def asset_month_performance(curve: DataFrame) -> DataFrame:
    """Per asset and calendar month across portfolios: trades, wins, losses, P&L, portfolios."""
    return (curve.withColumn("month", F.date_format("trade_date", "yyyy-MM"))
            .groupBy("asset", "month").agg(
                F.count(F.lit(1)).alias("trades"),
                F.count_if(_win()).cast("bigint").alias("wins"),
                F.count_if(_loss()).cast("bigint").alias("losses"),
                F.sum("trade_pnl").cast(MONEY).alias("total_pnl"),
                F.count_distinct("portfolio").alias("portfolios"),
            ))


def trade_quality(kept: DataFrame) -> DataFrame:
    """Per portfolio, over kept lines before asset filtering and number parsing:
    trades, span in days, distinct assets and missing P&L, trigger and asset counts."""
    return kept.groupBy("portfolio").agg(
        F.count(F.lit(1)).alias("trades"),
        F.datediff(F.max("trade_date"), F.min("trade_date")).alias("span_days"),
        F.count_distinct("Ativo").alias("assets"),
        F.count_if(F.col("PNL").isNull()).cast("bigint").alias("missing_pnl"),
        F.count_if(F.col("Gatilho_Dia").isNull()).cast("bigint").alias("missing_trigger"),
        F.count_if(F.col("Ativo").isNull()).cast("bigint").alias("missing_asset"),
    )


def trades_per_year(trades: DataFrame) -> DataFrame:
    """Kept trades per portfolio and calendar year."""
    return (trades.groupBy("portfolio", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("trades")).orderBy("portfolio", "year"))


def load_report(raw: DataFrame) -> DataFrame:
    """Per log file: lines read, years covered, traded lines kept or lost to bad dates."""
    from brokerlens.functions.trading import is_traded, null_if_missing, parse_trade_date

    d = parse_trade_date(null_if_missing("Loop_Date"))
    t = is_traded(null_if_missing("Operou_Dia"))
    staged = raw.select(F.col("file_name").alias("portfolio"), d.alias("_d"), t.alias("_t"))
    kept_d = F.when(F.col("_t") & F.col("_d").isNotNull(), F.col("_d"))
    return staged.groupBy("portfolio").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.year("_d")).alias("raw_years"),
        F.min(F.year("_d")).alias("first_year"),
        F.max(F.year("_d")).alias("last_year"),
        F.count_if(F.col("_t") & F.col("_d").isNull()).cast("bigint").alias("bad_date_rows"),
        F.count_if(F.col("_t") & F.col("_d").isNotNull()).cast("bigint").alias("kept_rows"),
        F.min(kept_d).alias("first_date"),
        F.max(kept_d).alias("last_date"),
    )
