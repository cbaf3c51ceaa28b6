"""The single-sheet commission ledger: check, derive accounting months, land as a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.functions.periods import parse_period
from brokerlens.sources.schema import require_columns

LEDGER_REQUIRED = (
    "period_key", "advisor", "category", "commission",
    "withheld_tax", "advisor_payout", "company_profit",
)

LEDGER_INPUT_COLUMNS = (
    "line_id", "period_key", "revenue_date", "advisor", "category", "account", "client",
    "product", "asset", "gross_revenue", "net_revenue", "commission", "withheld_tax",
    "pass_through", "advisor_payout", "company_profit",
)

LEDGER_DERIVED_COLUMNS = ("period_date", "period_year", "period_month")


def prepare_ledger(raw: DataFrame) -> DataFrame:
    """Every input row, repeats kept, plus ``period_date``, ``period_year``, ``period_month``.

    ``period_date`` is the first of the month named by the trimmed ``period_key`` and
    null for invalid keys; a period is valid when it has a date.
    """
    require_columns(raw, LEDGER_REQUIRED, "commission ledger")
    d = parse_period("period_key")
    return raw.select(
        "*",
        d.alias("period_date"),
        F.year(d).alias("period_year"),
        F.month(d).alias("period_month"),
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-or-raw ledger table from Parquet and derive its periods."""
    return prepare_ledger(spark.read.parquet(path))


def write_ledger_dataset(ledger: DataFrame, path: str) -> None:
    """Write the ledger partitioned by ``period_date``; a rerun replaces the dataset.

    Rows are range-partitioned on (period_date, line_id) before writing: each task
    covers a contiguous slice and so writes to few partition folders, and a period
    holding a large share of the rows is split over several tasks instead of one.
    Undated rows land under the null partition.
    """
    (ledger.repartitionByRange(F.col("period_date").asc_nulls_last(), F.col("line_id"))
        .write.mode("overwrite")
        .partitionBy("period_date")
        .parquet(path))


def read_ledger_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by :func:`write_ledger_dataset`, columns in ledger order."""
    df = spark.read.option("basePath", path).parquet(path)
    df = df.withColumn("period_date", F.col("period_date").cast("date"))
    order = [c for c in df.columns if c not in LEDGER_DERIVED_COLUMNS] + list(LEDGER_DERIVED_COLUMNS)
    return df.select(*order)
