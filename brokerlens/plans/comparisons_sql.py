"""Reference SQL (DuckDB dialect) for jobs over ``commission_ledger`` and ``workbook_rows`` together."""

from brokerlens.plans.ledger_sql import LEDGER
from brokerlens.plans.payouts_sql import DATA_ROWS, NARROW_LAYOUT, PAYOUT_LEDGER, STANDARD_ALIASES, WIDE_LAYOUT, cell, has_all, sheets_cte

MONTH = """CASE WHEN regexp_matches(trim(period_key), '^(0?[1-9]|1[0-2])_[0-9]{4}$')
     THEN make_date(CAST(split_part(trim(period_key), '_', 2) AS INTEGER), CAST(split_part(trim(period_key), '_', 1) AS INTEGER), 1) END"""

PAYOUT_RECONCILIATION_SQL = PAYOUT_LEDGER + "," + LEDGER + f""",
a AS (SELECT upper(trim(advisor)) AS advisor, {MONTH} AS period_date, COUNT(*) AS n, SUM(advisor_payout) AS payout, SUM(company_profit) AS profit
      FROM ledger GROUP BY 1, 2),
b AS (SELECT upper(trim(advisor)) AS advisor, {MONTH} AS period_date, COUNT(*) AS n, SUM(advisor_payout) AS payout, SUM(company_profit) AS profit
      FROM payout GROUP BY 1, 2),
both_sides AS (
  SELECT advisor, period_date, COALESCE(a.n, 0) AS ledger_rows, COALESCE(b.n, 0) AS workbook_rows,
         COALESCE(a.payout, 0) AS ledger_payout, COALESCE(b.payout, 0) AS workbook_payout, COALESCE(a.profit, 0) AS ledger_profit, COALESCE(b.profit, 0) AS workbook_profit
  FROM (SELECT * FROM a WHERE advisor <> '' AND period_date IS NOT NULL) a
  FULL JOIN (SELECT * FROM b WHERE advisor <> '' AND period_date IS NOT NULL) b USING (advisor, period_date)
)
SELECT advisor, period_date, ledger_rows, workbook_rows, ledger_payout, workbook_payout, ledger_payout - workbook_payout AS payout_difference,
       ledger_profit, workbook_profit, ledger_profit - workbook_profit AS profit_difference,
       CASE WHEN workbook_rows = 0 THEN 'ledger only' WHEN ledger_rows = 0 THEN 'workbooks only'
            WHEN ledger_payout = workbook_payout AND ledger_profit = workbook_profit THEN 'equal' ELSE 'different' END AS status
FROM both_sides
"""

PAYOUT_PERIOD_FILTER_SQL = PAYOUT_LEDGER + f""",
dated AS (SELECT *, CAST(year({MONTH}) AS INTEGER) AS year FROM payout),
named AS (SELECT *, 'all' AS "grouping", '' AS name FROM dated
          UNION ALL SELECT *, 'distributor', distributor FROM dated
          UNION ALL SELECT *, 'advisor', advisor FROM dated)
SELECT year, "grouping", name, COUNT(*) AS rows, COALESCE(SUM(commission), 0) AS commission, COALESCE(SUM(tax), 0) AS tax,
       COALESCE(SUM(advisor_payout), 0) AS advisor_payout, COALESCE(SUM(company_profit), 0) AS company_profit
FROM named WHERE year IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2, 3
"""


def _converted(source: str, accepted: str, layout, sheet: str) -> str:
    cells = ", ".join(f"{cell(c)} AS {c}" for c in ("Chave", "AssessorReal", "Categoria", "Comissao", "Pix_Assessor", "Lucro_Empresa"))
    data = DATA_ROWS.replace("data AS", f"{source}_data AS").replace("accepted", f"{source}_accepted").lstrip()
    return f"""
{source}_accepted AS (SELECT * FROM sheets WHERE read_error IS NULL AND {accepted}),
{data},
{source}_rows AS (SELECT '{source}' AS source, file_name, {sheet} AS sheet, row_index, {cells} FROM {source}_data)"""


LEDGER_PREVIEW_SQL = "WITH " + sheets_cte(STANDARD_ALIASES) + "," + _converted("wide", "sheet_index = 0", WIDE_LAYOUT, "0") + "," + _converted(
    "narrow", has_all(("Cliente", "Pix_Assessor")), NARROW_LAYOUT, "sheet_index") + """
SELECT 'ledger' AS source, '' AS file_name, row_number() OVER (ORDER BY line_id) AS position, period_key, advisor, category,
       CAST(commission AS VARCHAR) AS commission, CAST(advisor_payout AS VARCHAR) AS advisor_payout, CAST(company_profit AS VARCHAR) AS company_profit
FROM commission_ledger
UNION ALL
SELECT source, file_name, row_number() OVER (PARTITION BY source, file_name ORDER BY Chave NULLS LAST, sheet, row_index),
       Chave, AssessorReal, Categoria, Comissao, Pix_Assessor, Lucro_Empresa
FROM (SELECT * FROM wide_rows UNION ALL SELECT * FROM narrow_rows)
"""
