"""Reference SQL (DuckDB dialect) for the filter domains, over ``commission_ledger`` and ``backtest_rows``."""

from brokerlens.plans.backtests_sql import LINES, SIZED
from brokerlens.plans.ledger_sql import LEDGER, PERIODS

DISTINCT_FILTER_VALUES_SQL = "WITH " + LEDGER + "," + PERIODS + "," + LINES + "," + SIZED + """
SELECT 'advisor' AS domain, advisor AS value,
       CAST(row_number() OVER (ORDER BY advisor) AS INTEGER) AS position
FROM (SELECT DISTINCT advisor FROM ledger WHERE advisor IS NOT NULL)
UNION ALL
SELECT 'period', period_key, position FROM periods
UNION ALL
SELECT 'asset', asset, CAST(row_number() OVER (ORDER BY asset) AS INTEGER)
FROM (SELECT DISTINCT asset FROM trades)
UNION ALL
SELECT 'month', month, CAST(row_number() OVER (ORDER BY month) AS INTEGER)
FROM (SELECT DISTINCT strftime(trade_date, '%Y-%m') AS month FROM cleaned)
"""
