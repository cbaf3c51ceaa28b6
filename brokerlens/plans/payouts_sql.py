"""Reference SQL (DuckDB dialect) for the workbook jobs, over a view ``workbook_rows``.

A sheet's header is its row 0 with cells trimmed and aliases renamed; a data cell
is looked up by the position of its column name in that header.
"""

NET_ALIAS = "CASE WHEN trim(x) = 'Valor Liquido' THEN 'VALOR_LIQUIDO_IR' ELSE trim(x) END"
STANDARD_ALIASES = ("CASE WHEN trim(x) = 'Valor Liquido' THEN 'VALOR_LIQUIDO_IR' "
                    "WHEN trim(x) = 'Tipo Receita' THEN 'Tipo_Receita' ELSE trim(x) END")


def sheets_cte(alias_expr: str) -> str:
    return f"""
sheets AS (
  SELECT file_name, sheet_index, ANY_VALUE(sheet_name) AS sheet_name, MAX(read_error) AS read_error,
         COUNT(CASE WHEN row_index >= 1 THEN 1 END) AS data_rows,
         list_transform(ANY_VALUE(CASE WHEN row_index = 0 THEN cells END), lambda x: {alias_expr}) AS header
  FROM workbook_rows GROUP BY file_name, sheet_index
)"""


def has_all(names) -> str:
    return " AND ".join(f"COALESCE(list_contains(header, '{n}'), FALSE)" for n in names)


def cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def number(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST({expr} AS DECIMAL(24,6)) END")


DATA_ROWS = """
data AS (
  SELECT r.file_name, r.sheet_index, r.row_index, r.cells, s.header, s.sheet_name
  FROM workbook_rows r JOIN accepted s ON r.file_name = s.file_name AND r.sheet_index = s.sheet_index
  WHERE r.row_index >= 1
)"""

PAYOUT_LEDGER = "WITH " + sheets_cte(NET_ALIAS) + f""",
accepted AS (
  SELECT * FROM sheets
  WHERE read_error IS NULL AND {has_all(('Chave', 'AssessorReal', 'Pix_Assessor'))} AND data_rows > 0
),""" + DATA_ROWS + f""",
payout AS (
  SELECT {cell('Chave')} AS period_key, {cell('AssessorReal')} AS advisor,
         {number(cell('Pix_Assessor'))} AS advisor_payout, {cell('Cliente')} AS client,
         {cell('Conta')} AS account, {cell('Ativo')} AS asset, {cell('Categoria')} AS category,
         {cell('Tipo Receita')} AS revenue_type, {cell('Código/CNPJ')} AS registry_code,
         {number(cell('VALOR_LIQUIDO_IR'))} AS net_of_tax, {number(cell('Comissão'))} AS commission,
         {number(cell('Imposto'))} AS tax, {number(cell('Lucro_Empresa'))} AS company_profit,
         {cell('Chave_Interna')} AS record_key, {cell('Data Receita')} AS revenue_date_text,
         sheet_name AS distributor, file_name, row_index
  FROM data
)"""

PROFIT_LEDGER = "WITH " + sheets_cte(NET_ALIAS) + f""",
accepted AS (
  SELECT * FROM sheets WHERE read_error IS NULL AND {has_all(('Chave', 'Lucro_Empresa'))}
),""" + DATA_ROWS + f""",
profit AS (
  SELECT {cell('Chave')} AS period_key, {number(cell('Lucro_Empresa'))} AS company_profit,
         sheet_name AS distributor, file_name, row_index
  FROM data
)"""

LOAD_DISTRIBUTOR_WORKBOOKS_SQL = PAYOUT_LEDGER + """
SELECT * FROM payout
"""

STREAM_DISTRIBUTOR_WORKBOOKS_SQL = PAYOUT_LEDGER + """
SELECT period_key, advisor, advisor_payout, commission, tax, company_profit, distributor, file_name, row_index
FROM payout
"""

LOAD_PROFIT_WORKBOOKS_SQL = PROFIT_LEDGER + """
SELECT * FROM profit
"""


def _audit_profile(name: str, required, needs_rows: bool) -> str:
    req = ", ".join(f"'{r}'" for r in required)
    empty = f"WHEN data_rows = 0 THEN 'empty'" if needs_rows else ""
    return f"""
  SELECT file_name, sheet_index, '{name}' AS profile, sheet_name,
         CASE WHEN read_error IS NOT NULL THEN 'read error' {empty}
              WHEN len(missing) > 0 THEN 'missing columns' END AS reason,
         missing, data_rows
  FROM (SELECT *, CASE WHEN read_error IS NULL
                       THEN list_sort(list_filter([{req}], lambda r: NOT COALESCE(list_contains(header, r), FALSE)))
                       ELSE [] END AS missing
        FROM sheets)"""


SHEET_AUDIT_SQL = "WITH " + sheets_cte(NET_ALIAS) + """,
per AS (""" + "\n  UNION ALL".join([
    _audit_profile("multi_sheet", ("Chave", "AssessorReal", "Pix_Assessor"), True),
    _audit_profile("standard_narrow", ("Cliente", "Pix_Assessor"), False),
    _audit_profile("profit_only", ("Chave", "Lucro_Empresa"), False),
]) + """
)
SELECT file_name, sheet_index, profile, sheet_name,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'skipped' END AS status, reason,
       CAST(missing AS VARCHAR[]) AS missing, data_rows,
       bool_or(reason IS NULL) OVER (PARTITION BY file_name, profile) AS accepted_in_file
FROM per ORDER BY file_name, sheet_index, profile
"""

WIDE_LAYOUT = (
    "Data_Receita", "Conta", "Cliente", "Codigo_Assessor", "Assessor_Principal", "Categoria",
    "Produto", "Ativo", "Codigo_CNPJ", "Tipo_Receita", "Receita_Bruta", "Receita_Liquida",
    "Comissao", "Chave", "Chave_Interna", "AssessorReal", "Exc_Cliente", "Exc_Mes", "Standard",
    "Repasse", "Imposto_Retido", "Receita_Assessor", "Tributo_Retido", "Pix_Assessor",
    "Lucro_Empresa",
)

NARROW_LAYOUT = (
    "Chave", "AssessorReal", "Pix_Assessor", "Cliente", "Conta", "Ativo", "Categoria",
    "Tipo_Receita", "VALOR_LIQUIDO_IR", "Comissao", "Imposto", "Lucro_Empresa", "Chave_Interna",
    "Data_Receita",
)

CONVERT_WIDE_EXTRACTS_SQL = "WITH " + sheets_cte(STANDARD_ALIASES) + """,
accepted AS (SELECT * FROM sheets WHERE sheet_index = 0 AND read_error IS NULL),""" + DATA_ROWS + """
SELECT """ + ", ".join(f"{cell(c)} AS {c}" for c in WIDE_LAYOUT) + """, file_name, row_index
FROM data ORDER BY file_name, Chave NULLS LAST, row_index
"""

CONVERT_NARROW_WORKBOOKS_SQL = "WITH " + sheets_cte(STANDARD_ALIASES) + f""",
accepted AS (SELECT * FROM sheets WHERE read_error IS NULL AND {has_all(('Cliente', 'Pix_Assessor'))}),
""" + DATA_ROWS.lstrip() + """
SELECT """ + ", ".join(f"{cell(c)} AS {c}" for c in NARROW_LAYOUT) + """, sheet_name AS Distribuidor,
       file_name, sheet_index, row_index
FROM data ORDER BY file_name, Chave NULLS LAST, sheet_index, row_index
"""


def _sum(col: str, alias: str | None = None, dtype: str = "DECIMAL(38,6)") -> str:
    return f"CAST(COALESCE(SUM({col}), 0) AS {dtype}) AS {alias or col}"


PAYOUT_KPIS_SQL = PAYOUT_LEDGER + f"""
SELECT {_sum('commission', 'total_commission')}, {_sum('tax', 'total_tax')},
       {_sum('advisor_payout', 'total_payout')}, {_sum('company_profit', 'total_profit')}
FROM payout
"""

ADVISOR_PAYOUT_KPIS_SQL = PAYOUT_LEDGER + f"""
SELECT advisor, {_sum('commission')}, {_sum('tax')}, {_sum('advisor_payout')}, COUNT(*) AS rows
FROM payout WHERE advisor IS NOT NULL GROUP BY advisor ORDER BY advisor
"""

CENTS = "CAST(round_even({x}, 2) AS DECIMAL(38,2))"

ADVISOR_DISTRIBUTOR_PIVOT_SQL = PAYOUT_LEDGER + """,
named AS (SELECT * FROM payout WHERE advisor IS NOT NULL),
cells AS (
  SELECT advisor, distributor, COALESCE(SUM(advisor_payout), 0) AS payout FROM named GROUP BY advisor, distributor
),
advisors AS (SELECT DISTINCT advisor, FALSE AS is_total_row FROM named UNION ALL SELECT 'Total', TRUE),
distributors AS (SELECT DISTINCT distributor, FALSE AS is_total_column FROM named UNION ALL SELECT 'Total', TRUE),
grid AS (SELECT * FROM advisors CROSS JOIN distributors),
totals AS (
  SELECT g.advisor, g.distributor, g.is_total_row, g.is_total_column,
         CASE WHEN NOT g.is_total_row AND NOT g.is_total_column
                THEN (SELECT COALESCE(SUM(payout), 0) FROM cells c WHERE c.advisor = g.advisor AND c.distributor = g.distributor)
              WHEN NOT g.is_total_row
                THEN (SELECT COALESCE(SUM(payout), 0) FROM cells c WHERE c.advisor = g.advisor)
              WHEN NOT g.is_total_column
                THEN (SELECT COALESCE(SUM(payout), 0) FROM cells c WHERE c.distributor = g.distributor)
              ELSE (SELECT COALESCE(SUM(payout), 0) FROM cells) END AS payout
  FROM grid g
)
SELECT advisor, distributor, is_total_row, is_total_column,
       CAST(round_even(payout, 2) AS DECIMAL(38,2)) AS payout
FROM totals
"""

DISTRIBUTOR_PERIOD_PIVOT_SQL = PAYOUT_LEDGER + """,
named AS (SELECT * FROM payout WHERE advisor IS NOT NULL AND period_key IS NOT NULL),
cells AS (
  SELECT advisor, distributor, period_key, SUM(advisor_payout) AS payout
  FROM named GROUP BY advisor, distributor, period_key
),
dists AS (SELECT DISTINCT advisor, distributor, FALSE AS is_total_row FROM named
          UNION ALL SELECT DISTINCT advisor, 'Total', TRUE FROM named),
pers AS (SELECT DISTINCT advisor, period_key, FALSE AS is_total_column FROM named
         UNION ALL SELECT DISTINCT advisor, 'Total', TRUE FROM named),
grid AS (SELECT d.advisor, d.distributor, p.period_key, d.is_total_row, p.is_total_column
         FROM dists d JOIN pers p ON d.advisor = p.advisor),
valued AS (
  SELECT g.*, (SELECT COALESCE(SUM(c.payout), 0) FROM cells c
               WHERE c.advisor = g.advisor
                 AND (g.is_total_row OR c.distributor = g.distributor)
                 AND (g.is_total_column OR c.period_key = g.period_key)) AS payout
  FROM grid g
)
SELECT advisor, distributor, period_key, is_total_row, is_total_column,
       CAST(round_even(payout, 2) AS DECIMAL(38,2)) AS payout
FROM valued
"""

DISTRIBUTOR_TOTALS_SQL = PAYOUT_LEDGER + f"""
SELECT distributor, {_sum('advisor_payout')}, {_sum('company_profit')}, COUNT(*) AS rows
FROM payout GROUP BY distributor ORDER BY advisor_payout DESC, distributor
"""

DISTRIBUTOR_MARGIN_SQL = PAYOUT_LEDGER + """,
per AS (SELECT distributor, COALESCE(SUM(commission), 0) AS c, COALESCE(SUM(company_profit), 0) AS p
        FROM payout GROUP BY distributor)
SELECT distributor, CAST(round_even(c, 2) AS DECIMAL(38,2)) AS commission,
       CAST(round_even(p, 2) AS DECIMAL(38,2)) AS company_profit,
       round_even(CAST(p AS DOUBLE) / NULLIF(CAST(c AS DOUBLE), 0) * 100 * 100, 0) / 100 AS margin_pct
FROM per ORDER BY distributor
"""

DISTRIBUTOR_GRAND_TOTAL_SQL = PAYOUT_LEDGER + """,
per AS (
  SELECT advisor, distributor, CAST(round_even(COALESCE(SUM(advisor_payout), 0), 2) AS DECIMAL(38,2)) AS payout
  FROM payout WHERE advisor IS NOT NULL GROUP BY advisor, distributor
),
ranked AS (
  SELECT advisor, CAST(row_number() OVER (PARTITION BY advisor ORDER BY payout DESC, distributor) AS INTEGER)
         AS position, distributor, FALSE AS is_grand_total, payout
  FROM per
)
SELECT * FROM ranked
UNION ALL
SELECT advisor, CAST(MAX(position) + 1 AS INTEGER), 'GRAND TOTAL', TRUE, CAST(SUM(payout) AS DECIMAL(38,2))
FROM ranked GROUP BY advisor
ORDER BY advisor, position
"""

PROFIT_OVERVIEW_SQL = PROFIT_LEDGER + """
SELECT CAST(COALESCE(SUM(company_profit), 0) AS DECIMAL(38,6)) AS total_profit,
       CAST(SUM(company_profit) AS DOUBLE) / NULLIF(COUNT(company_profit), 0) AS mean_profit,
       CAST(MAX(company_profit) AS DECIMAL(38,6)) AS max_profit
FROM profit
"""

PROFIT_BY_PERIOD_SQL = PROFIT_LEDGER + """
SELECT 'period' AS grouping, period_key AS key,
       CAST(round_even(COALESCE(SUM(company_profit), 0), 2) AS DECIMAL(38,2)) AS profit
FROM profit WHERE period_key IS NOT NULL GROUP BY period_key
UNION ALL
SELECT 'distributor', distributor, CAST(round_even(COALESCE(SUM(company_profit), 0), 2) AS DECIMAL(38,2))
FROM profit GROUP BY distributor
ORDER BY grouping, key
"""

PROFIT_REPORT_SQL = PROFIT_LEDGER + """
SELECT period_key, CAST(round_even(COALESCE(SUM(company_profit), 0), 2) AS DECIMAL(38,2)) AS profit
FROM profit WHERE period_key IS NOT NULL GROUP BY period_key ORDER BY period_key
"""

PAYOUT_SUMMARY_REPORT_SQL = ADVISOR_DISTRIBUTOR_PIVOT_SQL
PAYOUT_STATEMENT_REPORT_SQL = DISTRIBUTOR_GRAND_TOTAL_SQL

PERIOD_DATE = ("CASE WHEN regexp_matches(trim(period_key), '^(0?[1-9]|1[0-2])_[0-9]{4}$') "
               "THEN make_date(CAST(split_part(trim(period_key), '_', 2) AS INTEGER), "
               "CAST(split_part(trim(period_key), '_', 1) AS INTEGER), 1) END")

PAYOUT_BY_PERIOD_SQL = PAYOUT_LEDGER + f"""
SELECT period_key, {PERIOD_DATE} AS period_date, {_sum('advisor_payout')}, COUNT(*) AS rows
FROM payout WHERE period_key IS NOT NULL GROUP BY period_key
ORDER BY period_date NULLS LAST, period_key
"""

TOP_PAYOUT_ADVISORS_SQL = PAYOUT_LEDGER + f""",
per AS (SELECT advisor, {_sum('advisor_payout')} FROM payout WHERE advisor IS NOT NULL GROUP BY advisor)
SELECT CAST(row_number() OVER (ORDER BY advisor_payout DESC, advisor) AS INTEGER) AS rank, advisor, advisor_payout
FROM per ORDER BY advisor_payout DESC, advisor LIMIT 10
"""
