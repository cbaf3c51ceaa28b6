"""Reference SQL (DuckDB dialect) for the backtest jobs, over a view ``backtest_rows``.

The running balance is stated here as a single global window per portfolio, which
is what the two-level scan of :mod:`brokerlens.operators.equity` must reproduce.
"""

MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', '#N/A')"
ISO_DATE = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$'"
PLAIN = r"'^-?[0-9]+(\.[0-9]+)?$'"


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IN {MISSING} THEN NULL ELSE {c} END AS {c}"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {PLAIN}) THEN TRY_CAST({c} AS DECIMAL(24,6)) END"


LINES = f"""
clean AS (
  SELECT file_name, line_no, {_clean('Loop_Date')}, {_clean('Operou_Dia')}, {_clean('Ativo')},
         {_clean('Gatilho_Dia')}, {_clean('PNL')}, {_clean('Rastreador')}, {_clean('Alvo')}
  FROM backtest_rows
),
lines AS (
  SELECT *,
    CASE WHEN regexp_matches(Loop_Date, {ISO_DATE}) THEN TRY_CAST(substr(Loop_Date, 1, 10) AS DATE) END AS d,
    COALESCE(upper(Operou_Dia) = 'TRUE' OR TRY_CAST(Operou_Dia AS DOUBLE) = 1, FALSE) AS traded
  FROM clean
),
kept AS (
  SELECT file_name AS portfolio, line_no, d AS trade_date, Ativo, Gatilho_Dia, PNL, Rastreador, Alvo
  FROM lines WHERE traded AND d IS NOT NULL
),
cleaned AS (
  SELECT portfolio, line_no, trade_date, Ativo AS asset, {_number('Gatilho_Dia')} AS trigger_price,
         {_number('PNL')} AS unit_pnl, Rastreador AS signal, Alvo
  FROM kept
)"""

SIZED = """
sized AS (
  SELECT portfolio, line_no, trade_date, asset,
         CAST(trigger_price AS DECIMAL(38,6)) AS trigger_price,
         CAST(unit_pnl AS DECIMAL(38,6)) AS unit_pnl, signal,
         CAST(CASE WHEN trigger_price > 0
                   THEN GREATEST(100, CAST(FLOOR(50000.0 / CAST(trigger_price AS DOUBLE) / 100) AS BIGINT) * 100)
                   ELSE 100 END AS BIGINT) AS lot
  FROM cleaned WHERE asset IS NOT NULL
),
trades AS (
  SELECT *, CAST(CAST(lot AS DECIMAL(20,0)) * COALESCE(unit_pnl, 0) AS DECIMAL(38,6)) AS trade_pnl
  FROM sized
)"""

CURVE = """
curve AS (
  SELECT *,
    CAST(SUM(trade_pnl) OVER w AS DECIMAL(38,6)) AS cumulative_pnl,
    CAST(50000 + SUM(trade_pnl) OVER w AS DECIMAL(38,6)) AS balance
  FROM trades
  WINDOW w AS (PARTITION BY portfolio ORDER BY trade_date, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dd AS (
  SELECT *, CAST(MAX(balance) OVER w AS DECIMAL(38,6)) AS peak
  FROM curve
  WINDOW w AS (PARTITION BY portfolio ORDER BY trade_date, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

WITH_CLEANED = "WITH " + LINES
WITH_TRADES = WITH_CLEANED + "," + SIZED
WITH_CURVE = WITH_TRADES + "," + CURVE

WIN = "unit_pnl > 0"
LOSS = "unit_pnl < 0"

LOAD_BACKTEST_LOGS_SQL = WITH_CLEANED + """
SELECT portfolio, line_no, trade_date, asset, trigger_price, unit_pnl, signal, Alvo FROM cleaned
"""

BACKTEST_LOAD_REPORT_SQL = WITH_CLEANED + """
SELECT file_name AS portfolio, COUNT(*) AS raw_rows, COUNT(DISTINCT year(d)) AS raw_years,
       CAST(MIN(year(d)) AS INTEGER) AS first_year, CAST(MAX(year(d)) AS INTEGER) AS last_year,
       CAST(COUNT(CASE WHEN traded AND d IS NULL THEN 1 END) AS BIGINT) AS bad_date_rows,
       CAST(COUNT(CASE WHEN traded AND d IS NOT NULL THEN 1 END) AS BIGINT) AS kept_rows,
       MIN(CASE WHEN traded THEN d END) AS first_date, MAX(CASE WHEN traded THEN d END) AS last_date
FROM lines GROUP BY file_name
"""

TRADE_QUALITY_SQL = WITH_CLEANED + """
SELECT portfolio, COUNT(*) AS trades, CAST(MAX(trade_date) - MIN(trade_date) AS INTEGER) AS span_days,
       COUNT(DISTINCT Ativo) AS assets,
       CAST(COUNT(*) - COUNT(PNL) AS BIGINT) AS missing_pnl,
       CAST(COUNT(*) - COUNT(Gatilho_Dia) AS BIGINT) AS missing_trigger,
       CAST(COUNT(*) - COUNT(Ativo) AS BIGINT) AS missing_asset
FROM kept GROUP BY portfolio
"""

TRADES_PER_YEAR_SQL = WITH_CLEANED + """
SELECT portfolio, CAST(year(trade_date) AS INTEGER) AS year, COUNT(*) AS trades
FROM cleaned GROUP BY portfolio, year(trade_date) ORDER BY portfolio, year
"""

EQUITY_CURVE_SQL = WITH_CURVE + """
SELECT portfolio, line_no, trade_date, asset, trigger_price, unit_pnl, lot, trade_pnl, cumulative_pnl, balance
FROM curve
"""

DRAWDOWN_SQL = WITH_CURVE + """
SELECT portfolio, line_no, trade_date, balance, peak, CAST(balance - peak AS DECIMAL(38,6)) AS drawdown,
       CAST(balance - peak AS DOUBLE) / 50000 * 100 AS drawdown_pct
FROM dd
"""

PORTFOLIO_OVERVIEW_SQL = WITH_CURVE + """
SELECT portfolio, COUNT(*) AS trades, CAST(50000 + SUM(trade_pnl) AS DECIMAL(38,6)) AS final_balance,
       CAST(SUM(trade_pnl) AS DECIMAL(38,6)) AS total_pnl,
       CAST(SUM(trade_pnl) AS DOUBLE) / 50000 * 100 AS return_pct,
       CAST(MIN(balance - peak) AS DECIMAL(38,6)) AS max_drawdown,
       CAST(MIN(balance - peak) AS DOUBLE) / 50000 * 100 AS max_drawdown_pct
FROM dd GROUP BY portfolio
"""

DRAWDOWN_EPISODES_SQL = WITH_CURVE + """,
marked AS (
  SELECT *, balance - peak AS down, LEAD(trade_date) OVER w AS after,
         COUNT(*) FILTER (WHERE balance = peak) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS highs
  FROM dd WINDOW w AS (PARTITION BY portfolio ORDER BY trade_date, line_no)
)
SELECT portfolio, row_number() OVER (PARTITION BY portfolio ORDER BY highs) AS episode, MAX(peak) AS peak, MIN(trade_date) AS start_date,
       arg_min(trade_date, (down, trade_date, line_no)) AS trough_date, arg_max_null(after, (trade_date, line_no)) AS recovery_date,
       CAST(MIN(down) AS DECIMAL(38,6)) AS depth, COUNT(*) AS trades,
       CAST(arg_max_null(after, (trade_date, line_no)) - MIN(trade_date) AS INTEGER) AS days
FROM marked WHERE down < 0 GROUP BY portfolio, highs
"""

TRADE_SELECTION_OVERVIEW_SQL = WITH_TRADES + """,
chosen AS (
  SELECT *, 'asset' AS selection, asset AS value FROM trades
  UNION ALL SELECT *, 'month', strftime(trade_date, '%Y-%m') FROM trades
),
sums AS (SELECT *, SUM(trade_pnl) OVER w AS total FROM chosen
         WINDOW w AS (PARTITION BY portfolio, selection, value ORDER BY trade_date, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
peaks AS (SELECT *, MAX(total) OVER w AS highest FROM sums
          WINDOW w AS (PARTITION BY portfolio, selection, value ORDER BY trade_date, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT portfolio, selection, value, COUNT(*) AS trades, CAST(SUM(trade_pnl) AS DECIMAL(38,6)) AS total_pnl,
       CAST(50000 + SUM(trade_pnl) AS DECIMAL(38,6)) AS final_balance, CAST(SUM(trade_pnl) AS DOUBLE) / 50000 * 100 AS return_pct,
       CAST(MIN(total - highest) AS DECIMAL(38,6)) AS max_drawdown, COUNT(*) FILTER (WHERE unit_pnl > 0) / COUNT(*) * 100 AS win_rate_pct
FROM peaks GROUP BY portfolio, selection, value
"""

MONTHLY_RETURNS_SQL = WITH_CURVE + """
SELECT portfolio, strftime(trade_date, '%Y-%m') AS month, CAST(SUM(trade_pnl) AS DECIMAL(38,6)) AS month_pnl,
       COUNT(*) AS trades, arg_max(balance, (trade_date, line_no)) AS closing_balance,
       CAST(SUM(trade_pnl) AS DOUBLE) / 50000 * 100 AS return_pct,
       CAST(MIN(balance - peak) AS DECIMAL(38,6)) AS worst_drawdown
FROM dd GROUP BY portfolio, strftime(trade_date, '%Y-%m') ORDER BY portfolio, month
"""

DAILY = """
days AS (
  SELECT portfolio, trade_date, CAST(SUM(trade_pnl) AS DECIMAL(38,6)) AS daily_pnl,
         COUNT(unit_pnl) AS trades_executed, COUNT(DISTINCT asset) AS assets_traded
  FROM trades GROUP BY portfolio, trade_date
),
daily AS (
  SELECT portfolio, trade_date, daily_pnl, trades_executed, assets_traded,
    CAST(50000 + SUM(daily_pnl) OVER w AS DECIMAL(38,6)) AS closing_balance,
    CAST(SUM(daily_pnl) OVER w AS DECIMAL(38,6)) AS cumulative_pnl,
    CAST(CASE WHEN daily_pnl > 0 THEN 1 ELSE 0 END AS INTEGER) AS winning_day,
    CAST(daily_pnl AS DOUBLE) / 50000 * 100 AS return_pct
  FROM days
  WINDOW w AS (PARTITION BY portfolio ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

PORTFOLIO_CORRELATION_SQL = WITH_TRADES + """,
days AS (SELECT portfolio, trade_date, SUM(trade_pnl) AS pnl FROM trades GROUP BY portfolio, trade_date)
SELECT a.portfolio AS portfolio_a, b.portfolio AS portfolio_b, COUNT(*) AS common_days,
       CASE WHEN COUNT(*) > 1 AND MIN(a.pnl) < MAX(a.pnl) AND MIN(b.pnl) < MAX(b.pnl) THEN corr(CAST(a.pnl AS DOUBLE), CAST(b.pnl AS DOUBLE)) END AS correlation,
       COUNT(*) FILTER (WHERE a.pnl < 0 AND b.pnl < 0) AS both_losing_days
FROM days a JOIN days b ON a.trade_date = b.trade_date AND a.portfolio < b.portfolio GROUP BY 1, 2
"""

DAILY_SUMMARY_SQL = WITH_TRADES + "," + DAILY + """
SELECT * FROM daily ORDER BY portfolio, trade_date
"""

DAILY_STATISTICS_SQL = WITH_TRADES + "," + DAILY + """
SELECT portfolio, COUNT(*) AS days, CAST(SUM(winning_day) AS BIGINT) AS winning_days,
       COUNT(*) - CAST(SUM(winning_day) AS BIGINT) AS losing_days,
       CAST(SUM(winning_day) AS DOUBLE) / COUNT(*) * 100 AS day_win_rate_pct,
       AVG(trades_executed) AS mean_trades_per_day, MAX(daily_pnl) AS best_day_pnl
FROM daily GROUP BY portfolio
"""


def _dollars(x: str) -> str:
    return f"COALESCE('$' || format('{{:,.2f}}', CAST({x} AS DOUBLE)), '')"


DIRECTION = ("CASE WHEN contains(signal, 'Buy') THEN 'Buy' WHEN contains(signal, 'Sell') THEN 'Sell' "
             "ELSE 'Unknown' END")
STRATEGY = ("CASE WHEN contains(signal, 'Corpo') THEN 'Corpo' WHEN contains(signal, 'Pavio') THEN 'Pavio' "
            "WHEN contains(signal, 'GAP') THEN 'GAP' WHEN contains(signal, 'Movimento') THEN 'Movimento' "
            "ELSE 'Unknown' END")

TRADE_LOG_SQL = WITH_CURVE + f"""
SELECT portfolio, line_no, strftime(trade_date, '%Y-%m-%d') AS date_text, asset,
       {_dollars('trigger_price')} AS trigger_text, format('{{:,}}', lot) AS lot_text,
       {_dollars('unit_pnl')} AS unit_pnl_text, {_dollars('trade_pnl')} AS trade_pnl_text,
       {_dollars('balance')} AS balance_text,
       {DIRECTION} AS direction, {STRATEGY} AS strategy
FROM curve
"""


def _stats(group: str) -> str:
    return f"""
stats AS (
  SELECT {group}, COUNT(*) AS trades,
         CAST(COUNT(CASE WHEN {WIN} THEN 1 END) AS BIGINT) AS wins,
         CAST(COUNT(CASE WHEN {LOSS} THEN 1 END) AS BIGINT) AS losses,
         SUM(CASE WHEN {WIN} THEN trade_pnl END) AS gw, SUM(CASE WHEN {LOSS} THEN trade_pnl END) AS gl,
         AVG(CASE WHEN {WIN} THEN CAST(trade_pnl AS DOUBLE) END) AS mw,
         AVG(CASE WHEN {LOSS} THEN CAST(trade_pnl AS DOUBLE) END) AS ml,
         CAST(SUM(trade_pnl) AS DECIMAL(38,6)) AS total_pnl
  FROM labelled GROUP BY {group}
)"""


def _factor(no_loss: str) -> str:
    return (f"CASE WHEN losses > 0 THEN CAST(COALESCE(gw, 0) AS DOUBLE) / abs(CAST(gl AS DOUBLE)) "
            f"ELSE {no_loss} END")


TRADE_STATISTICS_SQL = WITH_TRADES + ", labelled AS (SELECT * FROM trades)," + _stats("portfolio") + f"""
SELECT portfolio, trades, wins, losses, CAST(wins AS DOUBLE) / trades * 100 AS win_rate_pct,
       COALESCE(mw, 0.0) AS mean_win, COALESCE(ml, 0.0) AS mean_loss,
       {_factor('NULL')} AS profit_factor
FROM stats
"""

RISK_METRICS_SQL = WITH_TRADES + """
SELECT portfolio,
       CASE WHEN stddev_samp(CAST(trade_pnl AS DOUBLE) / 50000) > 0
            THEN AVG(CAST(trade_pnl AS DOUBLE) / 50000) / stddev_samp(CAST(trade_pnl AS DOUBLE) / 50000) * sqrt(252)
       END AS sharpe,
       CAST(MAX(trade_pnl) AS DECIMAL(38,6)) AS best_trade, CAST(MIN(trade_pnl) AS DECIMAL(38,6)) AS worst_trade
FROM trades GROUP BY portfolio
"""

DIRECTION_PERFORMANCE_SQL = WITH_TRADES + f""",
labelled AS (SELECT *, {DIRECTION} AS direction FROM trades WHERE {DIRECTION} <> 'Unknown'),""" + \
    _stats("portfolio, direction") + f"""
SELECT portfolio, direction, trades, CAST(wins AS DOUBLE) / trades * 100 AS win_rate_pct,
       {_factor("'Infinity'::DOUBLE")} AS profit_factor
FROM stats
"""

STRATEGY = STRATEGY
PERFORMANCE = WITH_TRADES + f""",
labelled AS (SELECT *, {STRATEGY} AS strategy FROM trades WHERE {STRATEGY} <> 'Unknown'),""" + \
    _stats("portfolio, strategy") + f""",
performance AS (
  SELECT portfolio, strategy, trades, CAST(wins AS DOUBLE) / trades * 100 AS win_rate_pct, total_pnl,
         {_factor("'Infinity'::DOUBLE")} AS profit_factor,
         COALESCE(mw, 0.0) AS mean_win, COALESCE(ml, 0.0) AS mean_loss
  FROM stats
)"""

STRATEGY_PERFORMANCE_SQL = PERFORMANCE + """
SELECT * FROM performance ORDER BY portfolio, total_pnl DESC, strategy
"""

STRATEGY_LEADERS_SQL = PERFORMANCE + """
SELECT portfolio,
       arg_min(strategy, (-total_pnl, -total_pnl, strategy)) AS best_total_strategy,
       arg_min(strategy, (-win_rate_pct, -total_pnl, strategy)) AS best_win_rate_strategy,
       arg_min(strategy, (-profit_factor, -total_pnl, strategy)) AS best_factor_strategy
FROM performance GROUP BY portfolio
"""

ASSET_PERFORMANCE_SQL = WITH_TRADES + ", labelled AS (SELECT * FROM trades)," + f"""
per AS (
  SELECT portfolio, asset, COUNT(*) AS trades,
         CAST(COUNT(CASE WHEN {WIN} THEN 1 END) AS BIGINT) AS wins,
         CAST(COUNT(CASE WHEN {LOSS} THEN 1 END) AS BIGINT) AS losses,
         SUM(CASE WHEN {WIN} THEN trade_pnl END) AS gw, SUM(CASE WHEN {LOSS} THEN trade_pnl END) AS gl,
         SUM(trade_pnl) AS total, stddev_samp(CAST(trade_pnl AS DOUBLE)) AS sd,
         MAX(unit_pnl) AS best, MIN(unit_pnl) AS worst
  FROM labelled GROUP BY portfolio, asset
),
r AS (
  SELECT *, round_even(CAST(total AS DOUBLE) / trades * 100, 0) / 100 AS mean_pnl FROM per
)
SELECT portfolio, asset, round_even(CAST(total AS DOUBLE) * 100, 0) / 100 AS total_pnl, trades, mean_pnl,
       round_even(sd * 100, 0) / 100 AS stddev_pnl, wins, losses,
       round_even(CAST(wins AS DOUBLE) / trades * 100 * 100, 0) / 100 AS win_rate_pct,
       round_even(CAST(best AS DOUBLE) * 100, 0) / 100 AS best_unit_pnl,
       round_even(CAST(worst AS DOUBLE) * 100, 0) / 100 AS worst_unit_pnl,
       CASE WHEN losses = 0 THEN 'Infinity'::DOUBLE
            WHEN sign(mean_pnl) <> 0 THEN sign(mean_pnl) * wins / losses END AS signed_win_loss_ratio,
       {_factor("'Infinity'::DOUBLE")} AS profit_factor
FROM r ORDER BY portfolio, total_pnl DESC, asset
"""

ASSET_MONTH_PERFORMANCE_SQL = WITH_TRADES + f"""
SELECT asset, strftime(trade_date, '%Y-%m') AS month, COUNT(*) AS trades,
       CAST(COUNT(CASE WHEN {WIN} THEN 1 END) AS BIGINT) AS wins,
       CAST(COUNT(CASE WHEN {LOSS} THEN 1 END) AS BIGINT) AS losses,
       CAST(SUM(trade_pnl) AS DECIMAL(38,6)) AS total_pnl, COUNT(DISTINCT portfolio) AS portfolios
FROM trades GROUP BY asset, strftime(trade_date, '%Y-%m') ORDER BY asset, month
"""

BACKTEST_REPORT_SQL = PORTFOLIO_OVERVIEW_SQL
STREAM_PORTFOLIO_OVERVIEW_SQL = PORTFOLIO_OVERVIEW_SQL
STREAM_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL
