"""Reference SQL (DuckDB dialect) for the ledger jobs, over a view ``commission_ledger``.

Each constant states in plain SQL what the matching job in :mod:`brokerlens.plans.ledger`
returns; the tests run both and compare. Shared fragments define the derived
accounting month and the latest-six-periods scope once.
"""

LEDGER = """
ledger AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(period_key), '^(0?[1-9]|1[0-2])_[0-9]{4}$')
         THEN make_date(CAST(split_part(trim(period_key), '_', 2) AS INTEGER),
                        CAST(split_part(trim(period_key), '_', 1) AS INTEGER), 1)
    END AS period_date
  FROM commission_ledger
)"""

PERIODS = """
periods AS (
  SELECT period_key, period_date,
         CAST(row_number() OVER (ORDER BY period_date, period_key) AS INTEGER) AS position
  FROM (SELECT DISTINCT period_key, period_date FROM ledger WHERE period_date IS NOT NULL)
)"""

SCOPE = """
latest AS (
  SELECT period_key FROM periods ORDER BY position DESC LIMIT 6
),
scope AS (
  SELECT * FROM ledger WHERE period_key IN (SELECT period_key FROM latest)
)"""

WITH_LEDGER = "WITH " + LEDGER
WITH_SCOPE = "WITH " + LEDGER + "," + PERIODS + "," + SCOPE


def _sum(col: str, alias: str | None = None, dtype: str = "DECIMAL(28,2)") -> str:
    return f"CAST(COALESCE(SUM({col}), 0) AS {dtype}) AS {alias or col}"


def _div(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"


SCORECARD = f"""
scorecard AS (
  SELECT advisor,
         {_sum('gross_revenue')}, {_sum('commission')}, {_sum('withheld_tax')},
         {_sum('advisor_payout')}, {_sum('company_profit')},
         COUNT(*) AS transactions
  FROM scope WHERE advisor IS NOT NULL GROUP BY advisor
),
card AS (
  SELECT *, {_div('commission', 'transactions')} AS avg_transaction,
         {_div('company_profit', 'commission')} * 100 AS margin_pct
  FROM scorecard WHERE commission >= 0 AND transactions >= 0
)"""

WITH_CARD = WITH_SCOPE + "," + SCORECARD

ADVISOR_SCORECARD_SQL = WITH_CARD + """
SELECT advisor, gross_revenue, commission, withheld_tax, advisor_payout, company_profit,
       transactions, avg_transaction, margin_pct
FROM card ORDER BY commission DESC, advisor
"""

ADVISOR_KPIS_SQL = WITH_SCOPE + f"""
SELECT advisor, {_sum('gross_revenue')}, {_sum('commission')}, COUNT(*) AS transactions,
       {_sum('advisor_payout')}, {_sum('company_profit')},
       CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) AS mean_commission,
       CASE WHEN COALESCE(SUM(commission), 0) > 0
            THEN CAST(COALESCE(SUM(company_profit), 0) AS DOUBLE) / CAST(SUM(commission) AS DOUBLE) * 100
            ELSE 0.0 END AS margin_pct
FROM scope WHERE advisor IS NOT NULL GROUP BY advisor
"""

ADVISOR_MONTHLY_SQL = WITH_SCOPE + f"""
SELECT advisor, period_key, MIN(period_date) AS period_date, {_sum('commission')},
       {_sum('company_profit')}, {_sum('advisor_payout')}, COUNT(*) AS transactions
FROM scope WHERE advisor IS NOT NULL GROUP BY advisor, period_key
ORDER BY advisor, period_date NULLS LAST, period_key
"""

ADVISOR_CATEGORIES_SQL = WITH_SCOPE + f""",
cats AS (
  SELECT advisor, category, {_sum('commission')}, {_sum('withheld_tax')},
         {_sum('advisor_payout')}, {_sum('company_profit')}, COUNT(*) AS transactions
  FROM scope WHERE advisor IS NOT NULL AND category IS NOT NULL GROUP BY advisor, category
)
SELECT *, {_div('commission', 'transactions')} AS avg_transaction,
       {_div('company_profit', 'commission')} * 100 AS margin_pct
FROM cats ORDER BY advisor, commission DESC, category
"""

CATEGORY_SHARE_SQL = WITH_SCOPE + f""",
cats AS (
  SELECT category, {_sum('commission')} FROM scope WHERE category IS NOT NULL GROUP BY category
)
SELECT category, commission,
       {_div('commission', 'SUM(commission) OVER ()')} * 100 AS share_pct
FROM cats ORDER BY commission DESC, category
"""

ADVISOR_CATEGORY_SHARE_SQL = WITH_SCOPE + f""",
cats AS (
  SELECT advisor, category, {_sum('commission')} FROM scope
  WHERE advisor IS NOT NULL AND category IS NOT NULL GROUP BY advisor, category
)
SELECT advisor, category, commission,
       {_div('commission', 'SUM(commission) OVER (PARTITION BY advisor)')} * 100 AS share_pct
FROM cats ORDER BY advisor, commission DESC, category
"""

LARGEST_TRANSACTIONS_SQL = WITH_SCOPE + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY advisor
                                   ORDER BY commission DESC NULLS LAST, line_id) AS INTEGER) AS position
  FROM scope WHERE advisor IS NOT NULL
)
SELECT advisor, position, line_id, period_key, category, commission, company_profit
FROM ranked WHERE position <= 10 ORDER BY advisor, position
"""

ADVISOR_VS_COMPANY_SQL = WITH_SCOPE + f""",
adv AS (
  SELECT advisor,
         CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) AS mean_commission,
         CAST(COALESCE(SUM(commission), 0) AS DECIMAL(28,2)) AS commission,
         COALESCE(SUM(company_profit), 0) AS profit,
         COUNT(*) AS transactions
  FROM scope WHERE advisor IS NOT NULL GROUP BY advisor
),
company AS (
  SELECT CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) AS company_mean_commission,
         CASE WHEN COALESCE(SUM(commission), 0) > 0
              THEN CAST(COALESCE(SUM(company_profit), 0) AS DOUBLE) / CAST(SUM(commission) AS DOUBLE) * 100
              ELSE 0.0 END AS company_margin_pct,
         CAST(COUNT(*) // NULLIF(COUNT(DISTINCT advisor), 0) AS BIGINT) AS company_rows_per_advisor
  FROM ledger
)
SELECT advisor, mean_commission,
       CASE WHEN commission > 0 THEN CAST(profit AS DOUBLE) / CAST(commission AS DOUBLE) * 100
            ELSE 0.0 END AS margin_pct,
       commission, transactions, company_mean_commission, company_margin_pct, company_rows_per_advisor
FROM adv, company
"""

ADVISOR_STATEMENT_ROWS_SQL = WITH_SCOPE + """
SELECT advisor, period_key, line_id, revenue_date, account, client, product, asset, gross_revenue,
       net_revenue, commission, withheld_tax, pass_through, advisor_payout
FROM scope WHERE advisor IS NOT NULL
"""

ADVISOR_COMPARISON_SQL = WITH_LEDGER + f""",
per AS (
  SELECT advisor, {_sum('commission')}, {_sum('company_profit')}, {_sum('advisor_payout')},
         COUNT(period_key) AS periods
  FROM ledger WHERE advisor IS NOT NULL GROUP BY advisor
),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY commission DESC, advisor) AS INTEGER) AS rank,
         {_div('commission', 'periods')} AS average,
         {_div('company_profit', 'commission')} * 100 AS margin_pct
  FROM per ORDER BY commission DESC, advisor LIMIT 10
)
SELECT advisor, rank, commission, company_profit, advisor_payout, periods, average, margin_pct,
       CASE WHEN rank <= 5 THEN {_div('commission', 'MAX(commission) OVER ()')} * 100 END AS commission_score,
       CASE WHEN rank <= 5 THEN {_div('company_profit', 'MAX(company_profit) OVER ()')} * 100 END AS profit_score,
       CASE WHEN rank <= 5 THEN {_div('advisor_payout', 'MAX(advisor_payout) OVER ()')} * 100 END AS payout_score,
       CASE WHEN rank <= 5 THEN {_div('average', 'MAX(average) OVER ()')} * 100 END AS average_score,
       CASE WHEN rank <= 5 AND margin_pct IS NOT NULL THEN LEAST(100.0, GREATEST(0.0, margin_pct)) END AS margin_score
FROM top ORDER BY rank
"""

COMPARISON_BY_MEASURE_SQL = WITH_LEDGER + f""",
per AS (
  SELECT advisor, {_sum('commission')}, {_sum('company_profit')}, {_sum('advisor_payout')}, COUNT(period_key) AS periods, COUNT(*) AS transactions
  FROM ledger WHERE advisor IS NOT NULL GROUP BY advisor
),
full_per AS (SELECT *, {_div('commission', 'periods')} AS average, {_div('company_profit', 'commission')} * 100 AS margin_pct FROM per),
top AS (
  SELECT 'revenue' AS measure, row_number() OVER (ORDER BY commission DESC, advisor) AS rank, * FROM full_per
  UNION ALL SELECT 'profit', row_number() OVER (ORDER BY company_profit DESC, advisor), * FROM full_per
  UNION ALL SELECT 'margin', row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, advisor), * FROM full_per
  UNION ALL SELECT 'transactions', row_number() OVER (ORDER BY transactions DESC, advisor), * FROM full_per
),
ten AS (SELECT * FROM top WHERE rank <= 10)
SELECT measure, CAST(rank AS INTEGER) AS rank, advisor, commission, company_profit, advisor_payout, periods, average, margin_pct,
       CASE WHEN rank <= 5 THEN {_div('commission', 'MAX(commission) OVER w')} * 100 END AS commission_score,
       CASE WHEN rank <= 5 THEN {_div('company_profit', 'MAX(company_profit) OVER w')} * 100 END AS profit_score,
       CASE WHEN rank <= 5 THEN {_div('advisor_payout', 'MAX(advisor_payout) OVER w')} * 100 END AS payout_score,
       CASE WHEN rank <= 5 THEN {_div('average', 'MAX(average) OVER w')} * 100 END AS average_score,
       CASE WHEN rank <= 5 AND margin_pct IS NOT NULL THEN LEAST(100.0, GREATEST(0.0, margin_pct)) END AS margin_score
FROM ten WINDOW w AS (PARTITION BY measure)
"""

YEARLY_ADVISOR_RANKING_SQL = WITH_LEDGER + f""",
per AS (
  SELECT CAST(year(period_date) AS INTEGER) AS year, advisor, {_sum('commission')}, {_sum('advisor_payout')}, {_sum('company_profit')}, COUNT(*) AS transactions
  FROM ledger WHERE advisor IS NOT NULL AND period_date IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY commission DESC, advisor) AS INTEGER) AS rank,
                  SUM(commission) OVER (PARTITION BY year) AS whole FROM per)
SELECT r.year, r.advisor, r.rank, p.rank AS previous_rank, r.commission, r.advisor_payout, r.company_profit, r.transactions,
       {_div('r.company_profit', 'r.commission')} * 100 AS margin_pct, {_div('r.commission', 'r.whole')} * 100 AS share_pct
FROM ranked r LEFT JOIN ranked p ON p.year = r.year - 1 AND p.advisor = r.advisor
"""

DUPLICATE_PAYOUTS_SQL = """
SELECT line_id, ANY_VALUE(advisor) AS advisor, ANY_VALUE(period_key) AS period_key, COUNT(*) AS copies,
       CAST((COUNT(*) - 1) * COALESCE(ANY_VALUE(commission), 0) AS DECIMAL(28,2)) AS excess_commission,
       CAST((COUNT(*) - 1) * COALESCE(ANY_VALUE(advisor_payout), 0) AS DECIMAL(28,2)) AS excess_payout
FROM commission_ledger GROUP BY line_id HAVING COUNT(*) > 1
"""

EXECUTIVE_KPIS_SQL = WITH_SCOPE + f"""
SELECT {_sum('commission', 'total_commission')}, {_sum('advisor_payout', 'total_payout')},
       {_sum('company_profit', 'total_profit')},
       CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) AS mean_commission,
       COUNT(DISTINCT advisor) AS advisors
FROM scope
"""


def _metric_amount(x: str) -> str:
    return (f"COALESCE(CASE WHEN abs({x}) >= 1000 THEN 'R$ ' || format('{{:,.2f}}', CAST({x} AS DOUBLE)) "
            f"ELSE format('{{:,.2f}}', CAST({x} AS DOUBLE)) END, 'nan')")


FORMATTED_KPIS_SQL = WITH_SCOPE + f""",
k AS (
  SELECT COALESCE(SUM(commission), 0) AS total_commission, COALESCE(SUM(advisor_payout), 0) AS total_payout,
         COALESCE(SUM(company_profit), 0) AS total_profit,
         CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) AS mean_commission,
         COUNT(DISTINCT advisor) AS advisors
  FROM scope
)
SELECT 'Total Revenue' AS metric, {_metric_amount('total_commission')} AS value_text FROM k
UNION ALL SELECT 'Total Payout', {_metric_amount('total_payout')} FROM k
UNION ALL SELECT 'Total Profit', {_metric_amount('total_profit')} FROM k
UNION ALL SELECT 'Average Transaction', {_metric_amount('mean_commission')} FROM k
UNION ALL SELECT 'Active Advisors', format('{{:,}}', advisors) FROM k
"""

LEDGER_OVERVIEW_SQL = WITH_LEDGER + f"""
SELECT COUNT(*) AS rows, COUNT(DISTINCT advisor) AS advisors, COUNT(DISTINCT period_key) AS periods,
       {_sum('commission', 'total_commission')}, {_sum('company_profit', 'total_profit')},
       MIN(period_date) AS first_period, MAX(period_date) AS last_period,
       COUNT(DISTINCT category) AS categories
FROM ledger
"""

LEDGER_COLUMNS = ("line_id", "period_key", "revenue_date", "advisor", "category", "account", "client",
                  "product", "asset", "gross_revenue", "net_revenue", "commission", "withheld_tax",
                  "pass_through", "advisor_payout", "company_profit", "period_date", "period_year",
                  "period_month")

LEDGER_NULL_PROFILE_SQL = WITH_LEDGER + """,
full_ledger AS (
  SELECT *, CAST(year(period_date) AS INTEGER) AS period_year,
         CAST(month(period_date) AS INTEGER) AS period_month
  FROM ledger
),
counts AS (
  SELECT """ + ",\n         ".join(f"COUNT(*) - COUNT({c}) AS {c}" for c in LEDGER_COLUMNS) + """
  FROM full_ledger
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""

LOAD_LEDGER_EXTRACT_SQL = WITH_LEDGER + """
SELECT line_id, period_key, revenue_date, advisor, category, account, client, product, asset,
       gross_revenue, net_revenue, commission, withheld_tax, pass_through, advisor_payout,
       company_profit, period_date, CAST(year(period_date) AS INTEGER) AS period_year,
       CAST(month(period_date) AS INTEGER) AS period_month
FROM ledger
"""

SORTED_PERIODS_SQL = WITH_LEDGER + "," + PERIODS + """
SELECT period_key, period_date, position FROM periods ORDER BY position
"""

LATEST_PERIOD_ROWS_SQL = WITH_SCOPE + """
SELECT line_id, period_key, revenue_date, advisor, category, account, client, product, asset,
       gross_revenue, net_revenue, commission, withheld_tax, pass_through, advisor_payout,
       company_profit, period_date, CAST(year(period_date) AS INTEGER) AS period_year,
       CAST(month(period_date) AS INTEGER) AS period_month
FROM scope
"""

SUMMARY_STATISTICS_SQL = WITH_LEDGER + """,
per AS (
  SELECT advisor,
         CAST(round_even(COALESCE(SUM(commission), 0), 2) AS DECIMAL(28,2)) AS commission_sum,
         round_even(CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) * 100, 0) / 100
           AS commission_mean,
         COUNT(commission) AS commission_count,
         CAST(round_even(COALESCE(SUM(company_profit), 0), 2) AS DECIMAL(28,2)) AS company_profit_sum,
         CAST(round_even(COALESCE(SUM(advisor_payout), 0), 2) AS DECIMAL(28,2)) AS advisor_payout_sum
  FROM ledger WHERE advisor IS NOT NULL GROUP BY advisor
)
SELECT *, round_even(CAST(company_profit_sum AS DOUBLE) / NULLIF(CAST(commission_sum AS DOUBLE), 0)
                     * 100 * 100, 0) / 100 AS margin_pct
FROM per
"""

TOP_CATEGORIES_SQL = WITH_LEDGER + """,
counts AS (SELECT category, COUNT(*) AS rows FROM ledger WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, category) AS INTEGER) AS rank, category, rows
FROM counts ORDER BY rows DESC, category LIMIT 3
"""

_MEASURES = WITH_LEDGER + f""",
per AS (
  SELECT advisor, {_sum('commission')}, {_sum('company_profit')}, {_sum('advisor_payout')},
         COUNT(*) AS transactions
  FROM ledger WHERE advisor IS NOT NULL GROUP BY advisor
),
measures AS (
  SELECT advisor, 'commission' AS measure, CAST(commission AS DOUBLE) AS value FROM per
  UNION ALL SELECT advisor, 'company_profit', CAST(company_profit AS DOUBLE) FROM per
  UNION ALL SELECT advisor, 'advisor_payout', CAST(advisor_payout AS DOUBLE) FROM per
  UNION ALL SELECT advisor, 'transactions', CAST(transactions AS DOUBLE) FROM per
  UNION ALL SELECT advisor, 'margin_pct', {_div('company_profit', 'commission')} * 100 FROM per
)"""

TOP_ADVISORS_SQL = _MEASURES + """,
ranked AS (
  SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, advisor)
                       AS INTEGER) AS rank, advisor, value
  FROM measures
)
SELECT measure, rank, advisor, value FROM ranked WHERE rank <= 10 ORDER BY measure, rank
"""

TOP_ADVISOR_ROWS_SQL = WITH_LEDGER + """,
top AS (
  SELECT advisor FROM ledger WHERE advisor IS NOT NULL GROUP BY advisor
  ORDER BY COALESCE(SUM(commission), 0) DESC, advisor LIMIT 10
)
SELECT line_id, period_key, advisor, category, commission, advisor_payout, company_profit, withheld_tax
FROM ledger WHERE advisor IN (SELECT advisor FROM top)
"""

SCORECARD_OVERVIEW_SQL = WITH_CARD + """
SELECT COUNT(*) AS advisors, CAST(SUM(commission) AS DECIMAL(28,2)) AS total_commission,
       CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(*), 0) AS mean_commission,
       CAST(SUM(company_profit) AS DECIMAL(28,2)) AS total_profit,
       AVG(margin_pct) AS mean_margin_pct,
       CAST(SUM(transactions) AS BIGINT) AS total_transactions,
       CAST(SUM(transactions) AS DOUBLE) / NULLIF(COUNT(*), 0) AS mean_transactions
FROM card
"""

COMMISSION_HISTOGRAM_SQL = WITH_CARD + """,
bounds AS (
  SELECT MIN(CAST(commission AS DOUBLE)) AS lo, MAX(CAST(commission AS DOUBLE)) AS hi,
         (MAX(CAST(commission AS DOUBLE)) - MIN(CAST(commission AS DOUBLE))) / 20.0 AS w
  FROM card
),
placed AS (
  SELECT CAST(CASE WHEN w > 0 THEN LEAST(20, FLOOR((CAST(commission AS DOUBLE) - lo) / w) + 1)
                   ELSE 1 END AS INTEGER) AS bin
  FROM card, bounds
),
counts AS (SELECT bin, COUNT(*) AS advisors FROM placed GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS bin_low, lo + b.bin * w AS bin_high,
       CAST(COALESCE(c.advisors, 0) AS BIGINT) AS advisors
FROM (SELECT range + 1 AS bin FROM range(20)) b CROSS JOIN bounds
LEFT JOIN counts c ON c.bin = b.bin
ORDER BY b.bin
"""

PERFORMANCE_QUADRANTS_SQL = WITH_CARD + """,
med AS (
  SELECT median(CAST(commission AS DOUBLE)) AS median_commission, median(margin_pct) AS median_margin
  FROM card
),
placed AS (
  SELECT advisor, commission, margin_pct, median_commission, median_margin,
         CAST(commission AS DOUBLE) >= median_commission AS high_commission,
         margin_pct >= median_margin AS high_margin
  FROM card, med
)
SELECT *, CASE WHEN high_margin IS NULL THEN NULL
               WHEN high_commission AND high_margin THEN 'high commission, high margin'
               WHEN high_commission THEN 'high commission, low margin'
               WHEN high_margin THEN 'low commission, high margin'
               ELSE 'low commission, low margin' END AS quadrant
FROM placed
"""

SCORECARD_INSIGHTS_SQL = WITH_CARD + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY commission DESC, advisor) AS rank FROM card
),
stats AS (
  SELECT quantile_cont(margin_pct, 0.75) AS p75, quantile_cont(margin_pct, 0.25) AS p25,
         AVG(margin_pct) AS mean_margin, stddev_samp(margin_pct) AS sd, COUNT(*) AS n,
         AVG(avg_transaction) AS all_avg_tx,
         CAST(SUM(commission) AS DOUBLE) AS total
  FROM card
)
SELECT CAST(COALESCE(SUM(CASE WHEN margin_pct > p75 THEN commission END), 0) AS DOUBLE)
         / NULLIF(ANY_VALUE(total), 0) * 100 AS high_margin_share_pct,
       CAST(COUNT(CASE WHEN margin_pct < p25 THEN 1 END) AS BIGINT) AS low_margin_advisors,
       ANY_VALUE(p25) AS margin_p25,
       ANY_VALUE(mean_margin) AS mean_margin_pct,
       CAST(MAX(transactions) AS BIGINT) AS max_transactions,
       CAST(COALESCE(SUM(CASE WHEN rank <= GREATEST(1, n // 10) THEN commission END), 0) AS DOUBLE)
         / NULLIF(ANY_VALUE(total), 0) * 100 AS top_share_pct,
       COALESCE(ANY_VALUE(sd) > 10, FALSE) AS spread_flag,
       COALESCE(AVG(CASE WHEN rank <= 10 THEN avg_transaction END) > 1.5 * ANY_VALUE(all_avg_tx), FALSE)
         AS concentration_flag
FROM ranked, stats
"""

NORMALIZED_SCORES_SQL = WITH_CARD + """,
pool AS (
  SELECT *, CAST(row_number() OVER (ORDER BY commission DESC, advisor) AS INTEGER) AS rank
  FROM card ORDER BY commission DESC, advisor LIMIT 10
),
scored AS (
  SELECT advisor, rank,
    round_even(CAST(commission AS DOUBLE) / NULLIF(CAST(MAX(commission) OVER () AS DOUBLE), 0) * 100 * 10, 0) / 10
      AS commission_score,
    round_even(margin_pct / NULLIF(MAX(margin_pct) OVER (), 0) * 100 * 10, 0) / 10 AS margin_score,
    round_even(CAST(transactions AS DOUBLE) / NULLIF(CAST(MAX(transactions) OVER () AS DOUBLE), 0) * 100 * 10, 0) / 10
      AS transaction_score
  FROM pool
)
SELECT * FROM scored WHERE rank <= 5 ORDER BY rank
"""


def _ranked(name: str, order: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{name}' AS ordering,
         CAST(row_number() OVER (ORDER BY {order}, advisor) AS INTEGER) AS position,
         advisor, commission, transactions, avg_transaction, margin_pct, company_profit
  FROM card
) WHERE position <= 50"""


RANKED_SCORECARD_SQL = WITH_CARD + "\nUNION ALL".join([
    _ranked("commission_desc", "commission DESC NULLS LAST"),
    _ranked("commission_asc", "commission ASC NULLS LAST"),
    _ranked("margin_desc", "margin_pct DESC NULLS LAST"),
    _ranked("margin_asc", "margin_pct ASC NULLS LAST"),
    _ranked("transactions_desc", "transactions DESC NULLS LAST"),
]) + "\n"


def _money(x: str) -> str:
    return f"COALESCE('R$ ' || format('{{:,.2f}}', CAST({x} AS DOUBLE)), 'R$ 0,00')"


FORMATTED_SCORECARD_SQL = WITH_CARD + f"""
SELECT advisor,
       CASE WHEN length(advisor) > 15 THEN substr(advisor, 1, 15) || '...' ELSE advisor END AS short_name,
       {_money('commission')} AS commission_text,
       {_money('advisor_payout')} AS payout_text,
       {_money('company_profit')} AS profit_text,
       COALESCE(format('{{:.1f}}', margin_pct) || '%', '0.0%') AS margin_text,
       format('{{:,}}', transactions) AS transactions_text
FROM card
"""

PERIOD_TOTALS_SQL = WITH_SCOPE + f"""
SELECT period_key, MIN(period_date) AS period_date, {_sum('commission')}, {_sum('advisor_payout')},
       {_sum('company_profit')}
FROM scope WHERE period_key IS NOT NULL GROUP BY period_key
ORDER BY period_date NULLS LAST, period_key
"""

PERIOD_MARGIN_SQL = WITH_SCOPE + f""",
per AS (
  SELECT period_key, MIN(period_date) AS period_date, {_sum('commission')}, {_sum('company_profit')}
  FROM scope WHERE period_key IS NOT NULL GROUP BY period_key
)
SELECT *, {_div('company_profit', 'commission')} * 100 AS margin_pct
FROM per ORDER BY period_date NULLS LAST, period_key
"""

TREND = f"""
trend AS (
  SELECT period_key, MIN(period_date) AS period_date,
         {_sum('commission')}, {_sum('company_profit')}, {_sum('advisor_payout')},
         COUNT(DISTINCT advisor) AS advisors
  FROM ledger WHERE period_key IS NOT NULL GROUP BY period_key
),
ordered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY period_date NULLS LAST, period_key) AS INTEGER) AS position
  FROM trend
)"""

MONTHLY_TREND_SQL = WITH_LEDGER + "," + TREND + """
SELECT period_key, period_date, position, commission, company_profit, advisor_payout, advisors
FROM ordered ORDER BY position
"""

GROWTH = """
growth AS (
  SELECT period_key, period_date, position, commission, company_profit,
         (CAST(commission AS DOUBLE) - CAST(lag(commission) OVER w AS DOUBLE))
           / NULLIF(CAST(lag(commission) OVER w AS DOUBLE), 0) * 100 AS commission_growth,
         (CAST(company_profit AS DOUBLE) - CAST(lag(company_profit) OVER w AS DOUBLE))
           / NULLIF(CAST(lag(company_profit) OVER w AS DOUBLE), 0) * 100 AS profit_growth
  FROM ordered
  WINDOW w AS (ORDER BY position)
)"""

PERIOD_GROWTH_SQL = WITH_LEDGER + "," + TREND + "," + GROWTH + """
SELECT * FROM growth ORDER BY position
"""

GROWTH_STATISTICS_SQL = WITH_LEDGER + "," + TREND + "," + GROWTH + """
SELECT AVG(commission_growth) AS mean_growth, MAX(commission_growth) AS max_growth,
       MIN(commission_growth) AS min_growth, stddev_samp(commission_growth) AS stddev_growth
FROM growth
"""

SEASONAL = f"""
seasonal AS (
  SELECT CAST(month(period_date) AS INTEGER) AS month, strftime(MIN(period_date), '%B') AS month_name,
         {_sum('commission')}, {_sum('company_profit')}, COUNT(DISTINCT advisor) AS advisors
  FROM ledger WHERE period_date IS NOT NULL GROUP BY month(period_date)
)"""

SEASONAL_PROFILE_SQL = WITH_LEDGER + "," + SEASONAL + """
SELECT * FROM seasonal ORDER BY month
"""

SEASONAL_INSIGHTS_SQL = WITH_LEDGER + "," + SEASONAL + """
SELECT arg_min(month_name, (-commission, month)) AS best_month,
       arg_min(commission, (-commission, month)) AS best_commission,
       arg_min(month_name, (commission, month)) AS worst_month,
       arg_min(commission, (commission, month)) AS worst_commission,
       stddev_samp(CAST(commission AS DOUBLE)) / NULLIF(AVG(CAST(commission AS DOUBLE)), 0) * 100 AS cv_pct
FROM seasonal
"""

BASELINE = WITH_LEDGER + "," + PERIODS + f""",
base AS (SELECT period_key FROM periods WHERE position = 1),
comp AS (SELECT period_key, position FROM periods WHERE position <> 1 ORDER BY position DESC LIMIT 3),
sums AS (
  SELECT period_key, advisor, {_sum('commission')}, {_sum('company_profit')}
  FROM ledger
  WHERE advisor IS NOT NULL
    AND (period_key IN (SELECT period_key FROM base) OR period_key IN (SELECT period_key FROM comp))
  GROUP BY period_key, advisor
),
b AS (SELECT advisor, commission, company_profit FROM sums WHERE period_key IN (SELECT period_key FROM base)),
grid AS (SELECT comp.period_key, b.advisor, b.commission, b.company_profit FROM b CROSS JOIN comp),
cur AS (SELECT * FROM sums WHERE period_key IN (SELECT period_key FROM comp)),
joined AS (
  SELECT COALESCE(g.period_key, c.period_key) AS period_key, COALESCE(g.advisor, c.advisor) AS advisor,
         CAST(COALESCE(g.commission, 0) AS DECIMAL(28,2)) AS commission_base,
         CAST(COALESCE(c.commission, 0) AS DECIMAL(28,2)) AS commission_cur,
         CAST(COALESCE(g.company_profit, 0) AS DECIMAL(28,2)) AS profit_base,
         CAST(COALESCE(c.company_profit, 0) AS DECIMAL(28,2)) AS profit_cur
  FROM grid g FULL OUTER JOIN cur c ON g.period_key = c.period_key AND g.advisor = c.advisor
),
growth AS (
  SELECT *,
    COALESCE((CAST(commission_cur AS DOUBLE) - CAST(commission_base AS DOUBLE))
             / NULLIF(CAST(commission_base AS DOUBLE), 0) * 100, 0.0) AS commission_growth,
    COALESCE((CAST(profit_cur AS DOUBLE) - CAST(profit_base AS DOUBLE))
             / NULLIF(CAST(profit_base AS DOUBLE), 0) * 100, 0.0) AS profit_growth
  FROM joined
)"""

BASELINE_GROWTH_SQL = BASELINE + """
SELECT * FROM growth
"""

BASELINE_GROWTH_SUMMARY_SQL = BASELINE + """
SELECT g.period_key, AVG(commission_growth) AS mean_commission_growth,
       AVG(profit_growth) AS mean_profit_growth,
       CAST(COUNT(CASE WHEN commission_growth > 0 THEN 1 END) AS BIGINT) AS advisors_growing,
       COUNT(*) AS advisors,
       round_even(CAST(COUNT(CASE WHEN commission_growth > 0 THEN 1 END) AS DOUBLE) / COUNT(*) * 100 * 10, 0) / 10
         AS success_rate_pct
FROM growth g JOIN periods p ON p.period_key = g.period_key
GROUP BY g.period_key ORDER BY ANY_VALUE(p.position)
"""

GROWTH_MOVERS_SQL = BASELINE + """,
last_key AS (SELECT period_key FROM comp ORDER BY position DESC LIMIT 1),
rows_last AS (SELECT * FROM growth WHERE period_key IN (SELECT period_key FROM last_key)),
sides AS (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY commission_growth DESC, advisor) AS INTEGER) AS rank,
         period_key, advisor, commission_growth FROM rows_last
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY commission_growth ASC, advisor) AS INTEGER),
         period_key, advisor, commission_growth FROM rows_last
)
SELECT side, rank, period_key, advisor, round_even(commission_growth * 10, 0) / 10 AS commission_growth
FROM sides WHERE rank <= 10 ORDER BY side, rank
"""

ADVISOR_PERIOD_GROWTH_SQL = WITH_LEDGER + f""",
per AS (
  SELECT advisor, period_key, MIN(period_date) AS period_date, {_sum('commission')}, {_sum('company_profit')}
  FROM ledger WHERE period_date IS NOT NULL AND advisor IS NOT NULL GROUP BY advisor, period_key
)
SELECT advisor, period_key, period_date, commission, company_profit,
       (CAST(commission AS DOUBLE) - CAST(lag(commission) OVER w AS DOUBLE))
         / NULLIF(CAST(lag(commission) OVER w AS DOUBLE), 0) * 100 AS commission_growth,
       (CAST(company_profit AS DOUBLE) - CAST(lag(company_profit) OVER w AS DOUBLE))
         / NULLIF(CAST(lag(company_profit) OVER w AS DOUBLE), 0) * 100 AS profit_growth
FROM per
WINDOW w AS (PARTITION BY advisor ORDER BY period_date, period_key)
"""

ADVISOR_SCORECARD_REPORT_SQL = WITH_CARD + """
SELECT advisor, gross_revenue, commission, withheld_tax, advisor_payout, company_profit,
       transactions, avg_transaction, margin_pct,
       CAST(row_number() OVER (ORDER BY commission DESC, advisor) AS INTEGER) AS rank
FROM card
"""

ADVISOR_STATEMENT_REPORT_SQL = ADVISOR_KPIS_SQL

ANALYTICS_REPORT_SQL = SUMMARY_STATISTICS_SQL

STREAM_LEDGER_TREND_SQL = WITH_LEDGER + "," + TREND + """
SELECT period_key, period_date, commission, company_profit, advisor_payout, advisors FROM trend
"""
