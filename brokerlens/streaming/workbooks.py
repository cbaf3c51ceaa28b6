"""Payout ledger and sheet audit kept current as staged workbook rows arrive.

Staged rows are landed per batch, in a fixed number of parts by file. For every file a batch touches, the
file's latest rows — a file that arrives again replaces all its earlier rows, also
those that it no longer has — are judged sheet
by sheet and the file's payout rows and audit rows are replaced. A sheet whose
data rows are still arriving is judged again when they come, so once every row has
arrived the tables equal the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens.config import table_path
from brokerlens.sources import workbooks as wb
from brokerlens.sources.datasets import current_rows, replace_by_key
from brokerlens.streaming.common import (
    read_if_exists,
    run_until_caught_up,
    source_stream,
    stream_root,
)

PARTS = 16
ROW_KEY = ("file_name", "sheet_index", "row_index")
LEDGER_COLUMNS = ("period_key", "advisor", "advisor_payout", "commission", "tax", "company_profit",
                  "distributor", "file_name", "row_index")


def latest_rows(staged: DataFrame) -> DataFrame:
    """The most recently landed version of every staged row key."""
    w = Window.partitionBy(*ROW_KEY).orderBy(F.col("batch_id").desc())
    return (staged.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1)
            .drop("_v", "batch_id"))


def latest_version(staged: DataFrame) -> DataFrame:
    """``staged`` without what files held before they were last sent again.

    A file's rows may come in several batches. It is sent again when the first row of one of its sheets comes
    again, at the latest with that sheet's other rows; from that batch on its rows are the new version.
    """
    arrivals = (staged.where(F.coalesce("row_index", F.lit(0)) == 0).groupBy("file_name", "sheet_index")
                .agg(F.array_sort(F.collect_set("batch_id")).alias("_batches")))
    begun = (arrivals.groupBy("file_name").agg(F.min_by(F.element_at("_batches", -1), F.struct(-F.size("_batches"), F.element_at("_batches", -1))).alias("_begun"),
                                               F.max(F.size("_batches")).alias("_versions")).where("_versions > 1"))
    return (staged.join(begun, "file_name", "left").where(F.col("_begun").isNull() | (F.col("batch_id") >= F.col("_begun")))
            .drop("_begun", "_versions"))


def _handle(root: str):
    staged_path, current_path = f"{root}/staged", f"{root}/current"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        # a batch of few files has few parts, and so reads few parts of the earlier batches
        (batch.withColumn("_part", F.pmod(F.hash("file_name"), F.lit(PARTS)))
         .write.mode("overwrite").partitionBy("_part").parquet(f"{staged_path}/batch_id={batch_id}"))
        staged = spark.read.parquet(staged_path)
        # the files this batch touched, a table since a first run may touch very many
        files = spark.read.parquet(staged_path).where(F.col("batch_id") == batch_id).select("_part", "file_name").distinct()
        touched = staged.join(files, ["_part", "file_name"], "left_semi").drop("_part")
        # landed once, since the ledger and the audit each read these rows several times
        latest_rows(latest_version(touched)).write.mode("overwrite").parquet(current_path)
        current = spark.read.parquet(current_path)
        # per-file manifest: a file whose new rows yield no payout rows drops its old ones
        replace_by_key(wb.payout_ledger(current), current, f"{root}/payout_ledger", "file_name")
        replace_by_key(wb.sheet_audit(current, (wb.MULTI_SHEET,)), current, f"{root}/sheet_audit", "file_name")

    return handle


def stream_distributor_workbooks(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the payout ledger and its audit up to date; return the payout ledger rows."""
    source = table_path(base_dir, "workbook_rows")
    root = stream_root(spark, "stream_distributor_workbooks", source, output_dir)
    run_until_caught_up(source_stream(spark, source, max_files_per_trigger), _handle(root),
                        f"{root}/checkpoint")
    if read_if_exists(spark, f"{root}/payout_ledger/loaded_keys") is None:
        raise RuntimeError("stream_distributor_workbooks: no rows have arrived yet")
    return current_rows(spark, f"{root}/payout_ledger", "file_name").select(*LEDGER_COLUMNS)


def streamed_audit(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The sheet audit the incremental load keeps beside its payout ledger."""
    root = stream_root(spark, "stream_distributor_workbooks", table_path(base_dir, "workbook_rows"),
                       output_dir)
    return current_rows(spark, f"{root}/sheet_audit", "file_name")
