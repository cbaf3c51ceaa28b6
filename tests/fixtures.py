"""Small hand-worked tables, written as Parquet folders that the jobs can read."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import SparkSession

LEDGER_SCHEMA = (
    "line_id bigint, period_key string, revenue_date date, advisor string, category string, "
    "account string, client string, product string, asset string, gross_revenue decimal(18,2), "
    "net_revenue decimal(18,2), commission decimal(18,2), withheld_tax decimal(18,2), "
    "pass_through decimal(18,4), advisor_payout decimal(18,2), company_profit decimal(18,2)"
)

BACKTEST_SCHEMA = (
    "file_name string, line_no bigint, Loop_Date string, Operou_Dia string, Ativo string, "
    "Gatilho_Dia string, PNL string, Rastreador string, Alvo string"
)

WORKBOOK_SCHEMA = (
    "file_name string, sheet_name string, sheet_index int, row_index bigint, "
    "cells array<string>, read_error string"
)


def _d(x):
    return None if x is None else Decimal(str(x))


# line_id, period_key, advisor, category, commission, withheld_tax, advisor_payout, company_profit
LEDGER_GOLDEN = [
    (1, "12_2023", "A", "Funds", 100, 10, 60, 30),
    (2, "12_2023", "B", "Bonds", 200, 20, 100, 80),
    (3, "01_2024", "A", "Funds", 150, 15, 90, 45),
    (4, "01_2024", "A", "Bonds", None, None, 10, 5),
    (5, "01_2024", "C", "Funds", 50, None, 25, -10),
    (6, "03_2024", None, "Funds", 40, 4, 20, 10),
    (7, "03_2024", "D", None, 0, 0, 0, 5),
    (8, "bad", "B", "Bonds", 70, 7, 35, 20),
]

# line_no, Loop_Date, Operou_Dia, Ativo, Gatilho_Dia, PNL, Rastreador
TRADES_GOLDEN = [
    (1, "2024-01-02", "True", "AAA", "25", "-0.10", "Corpo Buy"),
    (2, "2024-01-02", "1", "BBB", "33", "0.40", "GAP Sell"),
    (3, "2024-01-03", "true", "AAA", "600", "-3", "GAP Corpo Sell"),
    (4, "2024-01-03", "False", "AAA", "10", "9", "Pavio Buy"),
    (5, "junk", "True", "AAA", "10", "9", "Pavio Buy"),
    (6, "2024-02-01", "TRUE", "BBB", None, "bad", "Movimento Sell Buy"),
    (7, "2024-02-02", "True", "AAA", "0", "1.5", "gap"),
    (8, "2024-02-02", "True", None, "50", "-1", "Pavio Buy"),
]


def write_tables(spark: SparkSession, folder: str, ledger=None, trades=None, workbooks=None) -> str:
    os.makedirs(folder, exist_ok=True)
    if ledger is not None:
        rows = [(i, k, None, a, c, None, None, None, None, None, None, _d(m), _d(t), None, _d(p), _d(f))
                for i, k, a, c, m, t, p, f in ledger]
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/commission_ledger.parquet")
    if trades is not None:
        rows = [("golden.csv", n, d, f, a, g, p, s, None) for n, d, f, a, g, p, s in trades]
        spark.createDataFrame(rows, BACKTEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/backtest_rows.parquet")
    if workbooks is not None:
        spark.createDataFrame(workbooks, WORKBOOK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/workbook_rows.parquet")
    return folder
