"""Datasets whose rows are replaced per key (a file, a portfolio) on every reload.

Every load writes its rows to a folder of its own, named by its load id, and touches
no earlier one. It then adds a manifest row for each key it read, with that id and the
load's number; the current rows of a key are those of its latest load, none if that load
had none. So the manifest, written last, is the commit: a load that is cut off before it
changes nothing. Keys are a column, not folders, so a load makes as many files as it has
tasks, however many keys it reads. Folders of earlier loads stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _next_number(spark: SparkSession, manifest: str) -> int:
    try:
        return (spark.read.parquet(manifest).agg(F.max("load_no")).first()[0] or 0) + 1
    except AnalysisException:  # nothing loaded yet
        return 1


def replace_by_key(rows: DataFrame, keys: DataFrame, path: str, key: str) -> str:
    """Replace the rows of every ``key`` value in ``keys`` with ``rows``; returns the load id."""
    load_id = f"load-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/loads/load_id={load_id}")
    number = _next_number(rows.sparkSession, f"{path}/loaded_keys")
    (keys.select(key).distinct().withColumns({"load_no": F.lit(number).cast("long"), "load_id": F.lit(load_id)})
        .write.mode("append").parquet(f"{path}/loaded_keys"))
    return load_id


def current_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows of the latest load of every key."""
    latest = spark.read.parquet(f"{path}/loaded_keys").groupBy(key).agg(
        F.max(F.struct("load_no", "load_id"))["load_id"].alias("load_id"))
    return spark.read.parquet(f"{path}/loads").join(latest, [key, "load_id"], "left_semi").drop("load_id")


def loaded_rows(spark: SparkSession, path: str, load_id: str) -> DataFrame:
    """Rows written by one load."""
    return spark.read.parquet(f"{path}/loads/load_id={load_id}")
