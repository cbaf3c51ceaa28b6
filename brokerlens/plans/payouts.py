"""Named jobs over staged workbook rows, each a function of (spark, base_dir).

``base_dir`` holds ``workbook_rows.parquet``: one row per sheet row of every
uploaded workbook (see :mod:`brokerlens.sources.workbooks`). Distributor jobs read
the typed payout ledger derived from the accepted distributor sheets; profit jobs
read the profit ledger of the ``profit_only`` sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import job_dir, read_table
from brokerlens.functions.periods import parse_period
from brokerlens.operators import distributors as dist
from brokerlens.sources import workbooks as wb
from brokerlens.sources.datasets import current_rows, loaded_rows, replace_by_key
from brokerlens.sources.sinks import run_concurrently, write_bundle, write_csv

WORKBOOK_TABLE = "workbook_rows"


class NoAcceptedSheetError(ValueError):
    """No sheet of any input file was accepted under the profile."""


def staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WORKBOOK_TABLE)


def payout_rows(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.filter_periods(wb.payout_ledger(staged_rows(spark, base_dir)), periods)


def profit_rows(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.filter_periods(wb.profit_ledger(staged_rows(spark, base_dir)), periods)


def sheet_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admit or skip every sheet under each profile, and say why."""
    return wb.sheet_audit(staged_rows(spark, base_dir)).orderBy("file_name", "sheet_index", "profile")


def _check_accepted(audit: DataFrame, profile: str) -> None:
    if not audit.where((F.col("profile") == profile) & (F.col("status") == "accepted")).take(1):
        raise NoAcceptedSheetError(f"no sheet accepted under {profile}")


def load_distributor_workbooks(spark: SparkSession, base_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Merge accepted distributor sheets into the payout ledger and write it with its audit.

    In both datasets a rerun replaces the rows of the files it reads, leaving other
    files' rows in place. Returns the payout ledger rows.
    """
    staged = staged_rows(spark, base_dir)
    root = job_dir(spark, "payouts", output_dir)
    audit_id = replace_by_key(wb.sheet_audit(staged, (wb.MULTI_SHEET,)), staged, f"{root}/sheet_audit", "file_name")
    _check_accepted(loaded_rows(spark, f"{root}/sheet_audit", audit_id), wb.MULTI_SHEET.name)
    load_id = replace_by_key(wb.payout_ledger(staged), staged, f"{root}/payout_ledger", "file_name")
    landed = loaded_rows(spark, f"{root}/payout_ledger", load_id)
    return landed.select(*[c for c, _, _ in wb.PAYOUT_LAYOUT], "distributor", "file_name", "row_index")


def payout_ledger_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The current payout ledger kept by :func:`load_distributor_workbooks` under ``root``."""
    return current_rows(spark, f"{root}/payout_ledger", "file_name")


def load_profit_workbooks(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the period-and-profit sheets into the profit ledger; write it with its audit."""
    staged = staged_rows(spark, base_dir)
    root = job_dir(spark, "profits", output_dir)
    wb.sheet_audit(staged, (wb.PROFIT_ONLY,)).write.mode("overwrite").parquet(f"{root}/sheet_audit")
    wb.profit_ledger(staged).write.mode("overwrite").parquet(f"{root}/profit_ledger")
    return spark.read.parquet(f"{root}/profit_ledger").select(
        "period_key", "company_profit", "distributor", "file_name", "row_index")


def convert_wide_extracts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each file's first sheet in the 25-column standard layout, written as CSV with a BOM.

    One folder per input file; its part files, in name order, run by ``Chave`` as text
    (nulls last), then row. The rows are landed as Parquet first and the CSV is
    exported from that copy, so the conversion runs once.
    """
    root = job_dir(spark, "convert_wide", output_dir)
    wb.standardize_wide(staged_rows(spark, base_dir)).write.mode("overwrite").parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    order = [F.col("Chave").asc_nulls_last(), F.col("row_index").asc()]
    _write_layout_csv(rows, f"{root}/csv", wb.STANDARD_WIDE, order)
    return rows.select(*wb.STANDARD_WIDE, "file_name", "row_index")


def _write_layout_csv(rows: DataFrame, path: str, layout, order) -> None:
    """CSV of the layout columns only, one folder per file, ordered within each file."""
    write_csv(rows, path, bom=True, partition_by=("file_name",), order=order, columns=layout)


def convert_narrow_workbooks(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every client-and-payout sheet stacked in the 15-column layout; CSV per input file.

    Skipped sheets and their reasons are written beside the CSV.
    """
    staged = staged_rows(spark, base_dir)
    root = job_dir(spark, "convert_narrow", output_dir)
    audit = wb.sheet_audit(staged, (wb.STANDARD_NARROW,))
    audit.where(F.col("status") == "skipped").write.mode("overwrite").parquet(f"{root}/skipped_sheets")
    wb.standardize_sheets(staged).write.mode("overwrite").parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    order = [F.col("Chave").asc_nulls_last(), F.col("sheet_index").asc(), F.col("row_index").asc()]
    _write_layout_csv(rows, f"{root}/csv", wb.STANDARD_NARROW_LAYOUT, order)
    return rows.select(*wb.STANDARD_NARROW_LAYOUT, "file_name", "sheet_index", "row_index")


def payout_kpis(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.payout_kpis(payout_rows(spark, base_dir, periods))


def payout_period_filter(spark: SparkSession, base_dir: str, advisors=None) -> DataFrame:
    """The payout totals of every calendar year's periods: overall, per distributor and per advisor."""
    rows = payout_rows(spark, base_dir).withColumn("period_date", parse_period("period_key"))
    return dist.totals_by_choice(rows, advisors=advisors).withColumnRenamed("choice", "year")


def advisor_payout_kpis(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.advisor_payout_kpis(payout_rows(spark, base_dir, periods)).orderBy("advisor")


def advisor_distributor_pivot(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.advisor_distributor_pivot(payout_rows(spark, base_dir, periods))


def distributor_period_pivot(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.distributor_period_pivot(payout_rows(spark, base_dir, periods))


def distributor_totals(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.distributor_totals(payout_rows(spark, base_dir, periods))


def distributor_margin(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.distributor_margin(payout_rows(spark, base_dir, periods)).orderBy("distributor")


def distributor_grand_total(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.distributor_grand_total(payout_rows(spark, base_dir, periods)).orderBy("advisor", "position")


def profit_overview(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.profit_overview(profit_rows(spark, base_dir, periods))


def profit_by_period(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.profit_by_period(profit_rows(spark, base_dir, periods)).orderBy("grouping", "key")


def payout_by_period(spark: SparkSession, base_dir: str, periods=None) -> DataFrame:
    return dist.payout_by_period(payout_rows(spark, base_dir, periods))


def top_payout_advisors(spark: SparkSession, base_dir: str, periods=None, n: int = 10) -> DataFrame:
    return dist.top_payout_advisors(payout_rows(spark, base_dir, periods), n)


PAYOUT_STATEMENT_COLUMNS = ("advisor", "period_key", "account", "client", "asset", "category",
                            "revenue_type", "commission", "advisor_payout", "distributor")


def payout_summary_report(spark: SparkSession, base_dir: str, periods=None,
                          output_dir: str | None = None) -> DataFrame:
    """Write Raw_Data (the filtered payout rows), Summary_Table (the pivot) and a CSV of the rows."""
    root = job_dir(spark, "payout_summary", output_dir)
    rows = payout_rows(spark, base_dir, periods)
    rows.write.mode("overwrite").parquet(f"{root}/Raw_Data")
    raw = spark.read.parquet(f"{root}/Raw_Data")
    pivot = dist.advisor_distributor_pivot(raw)
    run_concurrently(lambda: pivot.write.mode("overwrite").parquet(f"{root}/Summary_Table"),
                     lambda: write_csv(raw, f"{root}/Raw_Data_csv"))
    return spark.read.parquet(f"{root}/Summary_Table")


def payout_statement_report(spark: SparkSession, base_dir: str, periods=None,
                            output_dir: str | None = None) -> DataFrame:
    """Write every advisor's statement bundle in one run, partitioned by advisor.

    Tables: Raw_Data (statement lines), Summary_Table (distributor × period pivot) and
    Distribuidor_Totals (rounded payout per distributor with the grand total).
    """
    root = job_dir(spark, "payout_statements", output_dir)
    rows = payout_rows(spark, base_dir, periods).where(F.col("advisor").isNotNull())
    rows.write.mode("overwrite").parquet(f"{root}/_rows")
    landed = spark.read.parquet(f"{root}/_rows")
    totals = dist.distributor_grand_total(landed)
    write_bundle({
        "Raw_Data": landed.select(*PAYOUT_STATEMENT_COLUMNS),
        "Summary_Table": dist.distributor_period_pivot(landed),
        "Distribuidor_Totals": totals,
    }, root, partition_by=("advisor",), gathered=("Summary_Table",))
    # from the landed rows: reading the table back would list a folder for every advisor
    return totals.select("advisor", "position", "distributor", "is_grand_total", "payout")


def profit_report(spark: SparkSession, base_dir: str, periods=None, output_dir: str | None = None) -> DataFrame:
    """Write Raw_Profit_Data and Profit_Summary (profit per period key, rounded to cents)."""
    root = job_dir(spark, "profit_report", output_dir)
    rows = profit_rows(spark, base_dir, periods)
    rows.write.mode("overwrite").parquet(f"{root}/Raw_Profit_Data")
    raw = spark.read.parquet(f"{root}/Raw_Profit_Data")
    summary = (dist.profit_by_period(raw).where(F.col("grouping") == "period")
               .select(F.col("key").alias("period_key"), "profit"))
    summary.write.mode("overwrite").parquet(f"{root}/Profit_Summary")
    return spark.read.parquet(f"{root}/Profit_Summary").orderBy("period_key")
