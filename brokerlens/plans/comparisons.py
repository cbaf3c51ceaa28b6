"""Named jobs that set the commission ledger beside the distributor workbooks, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import job_dir
from brokerlens.operators.ranking import position_within
from brokerlens.operators.reconciliation import comparable, reconcile
from brokerlens.plans.ledger import ledger
from brokerlens.plans.payouts import payout_rows, staged_rows
from brokerlens.sources.workbooks import standardize_sheets, standardize_wide


def payout_reconciliation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare payout and profit of both sources per advisor and accounting month, and write the comparison.

    Rows that can't be compared are written to ``quarantine``, with their side, reason and place, so that every
    row of both sources is either counted in the comparison or listed there.
    """
    root = job_dir(spark, "payout_reconciliation", output_dir)
    rows = comparable(ledger(spark, base_dir), "ledger", "line_id").unionByName(
        comparable(payout_rows(spark, base_dir), "workbook", "file_name", "distributor", "row_index"))
    (rows.where(F.col("reason").isNotNull()).select("side", "reason", "source", F.col("advisor_text").alias("advisor"), "period_key", "advisor_payout", "company_profit")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    reconcile(rows).write.mode("overwrite").parquet(f"{root}/reconciliation")
    return spark.read.parquet(f"{root}/reconciliation")


def ledger_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the ledger and of each converted workbook, numbered in the order in which it is put out.

    Any page of a listing is then a range of positions. Ledger lines follow line_id; converted files follow their
    period text, nulls last, then sheet and row. Copies of a row stand side by side.
    """
    staged = staged_rows(spark, base_dir)
    shown = ("period_key", "advisor", "category", "commission", "advisor_payout", "company_profit")
    cells = ("Chave", "AssessorReal", "Categoria", "Comissao", "Pix_Assessor", "Lucro_Empresa")
    lines = ledger(spark, base_dir).select(
        F.lit("ledger").alias("source"), F.lit("").alias("file_name"), F.lit(None).cast("string").alias("_by_text"), F.col("line_id").alias("_by_sheet"),
        F.lit(0).cast("bigint").alias("_by_row"), *(F.col(c).cast("decimal(18,2)").cast("string").alias(c) if c in shown[3:] else F.col(c) for c in shown))

    def converted(rows: DataFrame, source: str, sheet) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), "file_name", F.col("Chave").alias("_by_text"), sheet.cast("bigint").alias("_by_sheet"),
                           F.col("row_index").alias("_by_row"), *(F.col(a).alias(b) for a, b in zip(cells, shown, strict=True)))

    rows = (lines.unionByName(converted(standardize_wide(staged), "wide", F.lit(0)))
            .unionByName(converted(standardize_sheets(staged), "narrow", F.col("sheet_index"))))
    order = [F.col("_by_text").asc_nulls_last(), F.col("_by_sheet").asc_nulls_last(), F.col("_by_row").asc_nulls_last(), F.xxhash64(*shown)]
    return position_within(rows, ["source", "file_name"], order).select("source", "file_name", "position", *shown)
