"""Position sizing, the running balance and drawdown of every portfolio.

The balance is an ordered prefix sum over a portfolio's trades in (trade_date,
line_no) order. A window partitioned only by portfolio would put a whole history
into one task, so the scan has two levels:

1. Trades are cut into buckets of one day and one block of ``block`` consecutive
   line numbers — contiguous ranges of the trade order holding at most ``block``
   trades each. Within a bucket a window gives the running sum ``c`` and its
   running maximum ``m``.
2. Each bucket is reduced to its sum ``S``, highest and lowest running sums ``M``
   and ``L``, and deepest in-bucket drawdown ``D = min(c − m)``.
3. Over the bucket summaries of a portfolio (one row per bucket, so a few thousand
   rows) the ``offset`` of a bucket is the sum of the earlier ``S`` and ``prior``
   is the highest balance reached before it, ``max(offset + M)`` over earlier
   buckets.
4. Each trade then has ``cumulative = offset + c`` and
   ``peak = greatest(prior, offset + m)``; no trade row ever leaves its bucket's task.

The peak starts from the first trade's balance, not from the capital, so an
opening loss is not a drawdown; drawdown percentages are of the capital.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.functions.trading import lot_size

MONEY = "decimal(38,6)"
DEFAULT_CAPITAL = 50000
DEFAULT_LOT = 100
DEFAULT_BLOCK = 1 << 16

BUCKET = ("portfolio", "trade_date", "_blk")


def size_trades(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT) -> DataFrame:
    """Add ``lot`` and ``trade_pnl = lot × unit_pnl`` (a null unit P&L counts as 0)."""
    lots = lot_size("trigger_price", float(capital), lot)
    return (trades
            .withColumn("trigger_price", F.col("trigger_price").cast(MONEY))
            .withColumn("unit_pnl", F.col("unit_pnl").cast(MONEY))
            .withColumn("lot", lots)
            .withColumn("trade_pnl",
                        (F.col("lot").cast("decimal(20,0)") * F.coalesce(F.col("unit_pnl"), F.lit(0)))
                        .cast(MONEY)))


def bucketed(sized: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Level 1: running sum and running peak within each (portfolio, day, line block)."""
    w = (Window.partitionBy(*BUCKET).orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    withc = (sized.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)))
             .withColumn("_c", F.sum("trade_pnl").over(w)))
    return withc.withColumn("_m", F.max("_c").over(w))


def bucket_stats(bucketed: DataFrame, *more: Column) -> DataFrame:
    """Level 2: each bucket's sum ``_S``, running-sum range ``_M``/``_L``, deepest ``_D``, trades ``_n``,
    and ``more`` aggregates if given.

    Grouped on the keys the level-1 window already partitioned by, so no shuffle.
    """
    return bucketed.groupBy(*BUCKET).agg(
        F.sum("trade_pnl").cast(MONEY).alias("_S"),
        F.max("_c").cast(MONEY).alias("_M"),
        F.min("_c").cast(MONEY).alias("_L"),
        F.min(F.col("_c") - F.col("_m")).cast(MONEY).alias("_D"),
        F.count(F.lit(1)).alias("_n"),
        *more,
    )


def carry(stats: DataFrame) -> DataFrame:
    """Level 3: each bucket's ``_offset``, carried-in peak ``_prior`` and deepest drawdown ``_dd``.

    The window runs over bucket rows of one portfolio, never over trade rows.
    """
    earlier = (Window.partitionBy("portfolio").orderBy("trade_date", "_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    s = stats.withColumn("_offset", F.coalesce(F.sum("_S").over(earlier), F.lit(0)).cast(MONEY))
    s = s.withColumn("_prior", F.max(F.col("_offset") + F.col("_M")).over(earlier).cast(MONEY))
    # deepest drawdown inside the bucket, against both the in-bucket and the carried peak
    return s.withColumn(
        "_dd", F.least(F.col("_D"), (F.col("_offset") + F.col("_L") - F.col("_prior"))).cast(MONEY))


def _bucket_summaries(bucketed: DataFrame) -> DataFrame:
    return carry(bucket_stats(bucketed))


def curve_with_drawdown(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every trade with lot, trade P&L, cumulative P&L, balance, peak and drawdown.

    The join back to the bucket summaries is on the keys the trades are already
    partitioned by, so only the small summary side moves (or is broadcast, when the
    adaptive planner measures it small enough).
    """
    sized = size_trades(trades, capital, lot)
    rows = bucketed(sized, block)
    summaries = _bucket_summaries(rows).select(*BUCKET, "_offset", "_prior")
    cap = F.lit(capital).cast(MONEY)
    joined = rows.join(summaries, list(BUCKET))
    cum = (F.col("_offset") + F.col("_c")).cast(MONEY)
    peak_cum = F.greatest(F.col("_prior"), F.col("_offset") + F.col("_m")).cast(MONEY)
    out = joined.select(
        *[c for c in sized.columns],
        cum.alias("cumulative_pnl"),
        (cap + cum).cast(MONEY).alias("balance"),
        (cap + peak_cum).cast(MONEY).alias("peak"),
    )
    out = out.withColumn("drawdown", (F.col("balance") - F.col("peak")).cast(MONEY))
    return out.withColumn("drawdown_pct", F.col("drawdown").cast("double") / F.lit(float(capital)) * 100)


def equity_curve(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per trade: sizing, trade P&L, running P&L and balance from ``capital``."""
    return curve_with_drawdown(trades, capital, lot, block).select(
        "portfolio", "line_no", "trade_date", "asset", "trigger_price", "unit_pnl", "lot",
        "trade_pnl", "cumulative_pnl", "balance")


def drawdown(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
             block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per trade: balance, running peak balance, drawdown (≤ 0) and its % of capital."""
    return curve_with_drawdown(trades, capital, lot, block).select(
        "portfolio", "line_no", "trade_date", "balance", "peak", "drawdown", "drawdown_pct")


def bucket_summaries(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per (portfolio, day, line block): P&L, trades, offset and deepest drawdown."""
    return _bucket_summaries(bucketed(size_trades(trades, capital, lot), block))


def portfolio_overview(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per portfolio: trades, final balance, total P&L, return and maximum drawdown.

    Computed from the bucket summaries alone; trade rows are not joined back.
    """
    return overview_from_buckets(bucket_summaries(trades, capital, lot, block), capital)


def overview_from_buckets(s: DataFrame, capital=DEFAULT_CAPITAL) -> DataFrame:
    """Portfolio overview from carried bucket summaries (see :func:`carry`)."""
    agg = s.groupBy("portfolio").agg(
        F.sum("_n").cast("bigint").alias("trades"),
        F.sum("_S").cast(MONEY).alias("total_pnl"),
        F.min("_dd").cast(MONEY).alias("max_drawdown"),
    )
    cap = float(capital)
    return agg.select(
        "portfolio", "trades",
        (F.lit(capital).cast(MONEY) + F.col("total_pnl")).cast(MONEY).alias("final_balance"),
        "total_pnl",
        (F.col("total_pnl").cast("double") / F.lit(cap) * 100).alias("return_pct"),
        "max_drawdown",
        (F.col("max_drawdown").cast("double") / F.lit(cap) * 100).alias("max_drawdown_pct"),
    )


def monthly_returns(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                    block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per portfolio and calendar month: P&L, trades, month-end balance, return, worst drawdown.

    The drawdown peak is carried in from earlier months.
    """
    s = bucket_summaries(trades, capital, lot, block).withColumn(
        "month", F.date_format("trade_date", "yyyy-MM"))
    agg = s.groupBy("portfolio", "month").agg(
        F.sum("_S").cast(MONEY).alias("month_pnl"),
        F.sum("_n").cast("bigint").alias("trades"),
        F.max_by(F.col("_offset") + F.col("_S"), F.struct("trade_date", "_blk")).alias("_end"),
        F.min("_dd").cast(MONEY).alias("worst_drawdown"),
    )
    return agg.select(
        "portfolio", "month", "month_pnl", "trades",
        (F.lit(capital).cast(MONEY) + F.col("_end")).cast(MONEY).alias("closing_balance"),
        (F.col("month_pnl").cast("double") / F.lit(float(capital)) * 100).alias("return_pct"),
        "worst_drawdown",
    )


def daily_summary(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT) -> DataFrame:
    """Per portfolio and day: P&L, trades with a unit P&L, assets, closing balance, return.

    The running sum is over day rows of a portfolio (one row per trading day).
    """
    return daily_from_days(day_stats(size_trades(trades, capital, lot)), capital)


def day_stats(sized: DataFrame) -> DataFrame:
    """Per portfolio and day of sized trades: P&L, trades with a unit P&L, distinct assets."""
    return sized.groupBy("portfolio", "trade_date").agg(
        F.sum("trade_pnl").cast(MONEY).alias("daily_pnl"),
        F.count("unit_pnl").alias("trades_executed"),
        F.count_distinct("asset").alias("assets_traded"),
    )


def daily_from_days(days: DataFrame, capital=DEFAULT_CAPITAL) -> DataFrame:
    """Closing balance and running P&L over the day rows of each portfolio."""
    w = (Window.partitionBy("portfolio").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.withColumn("cumulative_pnl", F.sum("daily_pnl").over(w).cast(MONEY))
    return days.select(
        "portfolio", "trade_date", "daily_pnl", "trades_executed", "assets_traded",
        (F.lit(capital).cast(MONEY) + F.col("cumulative_pnl")).cast(MONEY).alias("closing_balance"),
        "cumulative_pnl",
        F.when(F.col("daily_pnl") > 0, 1).otherwise(0).cast("int").alias("winning_day"),
        (F.col("daily_pnl").cast("double") / F.lit(float(capital)) * 100).alias("return_pct"),
    )


def daily_statistics(daily: DataFrame) -> DataFrame:
    """Per portfolio: days, winning and losing days (flat days lose), rate, mean trades, best day."""
    agg = daily.groupBy("portfolio").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("winning_day").cast("bigint").alias("winning_days"),
        F.avg("trades_executed").alias("mean_trades_per_day"),
        F.max("daily_pnl").alias("best_day_pnl"),
    )
    return agg.select(
        "portfolio", "days", "winning_days",
        (F.col("days") - F.col("winning_days")).alias("losing_days"),
        (F.col("winning_days") / F.col("days") * 100).alias("day_win_rate_pct"),
        "mean_trades_per_day", "best_day_pnl",
    )


def drawdown_episodes(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                      block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every unbroken run of trades below the peak, numbered from 1 within its portfolio.

    A run may cross any number of buckets. Each bucket cuts out its own pieces of runs; the last
    drawdown of the bucket before tells whether its first piece goes on with a run or begins one. The
    runs begun in earlier buckets, summed over one row per bucket, then number the pieces, and
    the pieces of a run are merged. ``recovery_date`` is the day of the trade after the run, null if there is none.
    """
    rows = bucketed(size_trades(trades, capital, lot), block)
    in_order = Window.partitionBy("portfolio").orderBy("trade_date", "_blk")
    carried = carry(bucket_stats(rows))
    last = F.col("_offset") + F.col("_S") - F.greatest("_prior", F.col("_offset") + F.col("_M"))
    buckets = carried.select(*BUCKET, "_offset", "_prior", F.lag(last, 1, 0).over(in_order).alias("_before"),
                             F.lead("trade_date").over(in_order).alias("_next"))
    inside = Window.partitionBy(*BUCKET).orderBy("line_no")
    peak = F.greatest("_prior", F.col("_offset") + F.col("_m")).cast(MONEY)
    run = (rows.join(buckets, list(BUCKET)).select(*BUCKET, "line_no", "_before", "_next", peak.alias("_peak"),
                                                   (F.col("_offset") + F.col("_c") - peak).cast(MONEY).alias("_down"))
           .withColumn("_starts", (F.col("_down") < 0) & (F.coalesce(F.lag("_down").over(inside), "_before") >= 0))
           .withColumn("_after", F.coalesce(F.lead("trade_date").over(inside), "_next"))
           .withColumn("_run", F.count_if("_starts").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # At most one piece per run and bucket; all trades of a bucket are of one day.
    pieces = run.where(F.col("_down") < 0).groupBy(*BUCKET, "_run").agg(
        F.max("_peak").alias("peak"), F.min("_down").alias("depth"), F.count(F.lit(1)).alias("trades"), F.max_by("_after", "line_no").alias("_after"))
    begun = (pieces.groupBy(*BUCKET).agg(F.max("_run").alias("_runs"))
             .select(*BUCKET, F.coalesce(F.sum("_runs").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier")))
    merged = (pieces.join(begun, list(BUCKET)).groupBy("portfolio", (F.col("_earlier") + F.col("_run")).alias("episode")).agg(
        F.max("peak").alias("peak"), F.min("trade_date").alias("start_date"), F.min(F.struct("depth", "trade_date")).alias("_trough"),
        F.max_by("_after", F.struct("trade_date", "_blk")).alias("recovery_date"), F.sum("trades").alias("trades")))
    return merged.select("portfolio", "episode", (F.lit(capital).cast(MONEY) + F.col("peak")).cast(MONEY).alias("peak"), "start_date", F.col("_trough.trade_date").alias("trough_date"), "recovery_date",
                         F.col("_trough.depth").alias("depth"), "trades", F.datediff("recovery_date", "start_date").alias("days"))


def trade_selections(trades: DataFrame, capital=DEFAULT_CAPITAL, lot=DEFAULT_LOT,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """What each portfolio would have earned trading one asset only, or in one month only.

    Each trade belongs to two selections, its asset's and its month's. A selection is valued like
    a portfolio of its own, with its own balance and peak, so one pass values all of them.
    """
    chosen = F.explode(F.array(
        F.struct(F.lit("asset").alias("selection"), F.col("asset").alias("value")),
        F.struct(F.lit("month").alias("selection"), F.date_format("trade_date", "yyyy-MM").alias("value"))))
    sized = size_trades(trades, capital, lot).select("portfolio", "trade_date", "line_no", "unit_pnl", "trade_pnl", chosen.alias("_chosen"))
    own = sized.withColumn("portfolio", F.struct("portfolio", "_chosen.selection", "_chosen.value"))
    buckets = carry(bucket_stats(bucketed(own, block), F.count_if(F.col("unit_pnl") > 0).alias("_wins")))
    wins = buckets.groupBy("portfolio").agg(F.sum("_wins").alias("_wins"))
    return overview_from_buckets(buckets, capital).join(wins, "portfolio").select(
        "portfolio.portfolio", "portfolio.selection", "portfolio.value", "trades", "total_pnl", "final_balance", "return_pct",
        "max_drawdown", (F.col("_wins") / F.col("trades") * 100).alias("win_rate_pct"))
