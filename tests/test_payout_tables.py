"""Small hand-worked tables for the cross-tabs, the ranking, and files that keep order and keys."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from brokerlens.operators import distributors
from brokerlens.operators.ranking import ordered_position
from brokerlens.plans import payouts
from brokerlens.sources.sinks import write_bundle
from conftest import data_dir

PAYOUTS = [("Ana", "XP Inc. SA", "Total", 1.005), ("Ana", "Safra", "2024.01", 2.0), ("Bia", "SAFRA", "2024.01", -4.0)]


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(PAYOUTS, "advisor string, distributor string, period_key string, advisor_payout double").withColumn(
        "advisor_payout", F.col("advisor_payout").cast("decimal(38,6)"))


def test_cross_tab_takes_any_distributor_name(ledger):
    rows = {(r.advisor, r.distributor): float(r.payout) for r in distributors.advisor_distributor_pivot(ledger).collect()}
    assert len(rows) == 3 * 4
    assert rows["Ana", "XP Inc. SA"] == 1.0 and rows["Ana", "SAFRA"] == 0 and rows["Bia", "SAFRA"] == -4
    assert rows["Total", "Safra"] == 2 and rows["Bia", "Total"] == -4


def test_period_called_total_is_no_margin(ledger):
    rows = distributors.distributor_period_pivot(ledger).where("advisor = 'Ana' and not is_total_row").collect()
    found = {(r.distributor, r.period_key, r.is_total_column): float(r.payout) for r in rows}
    assert found == {("XP Inc. SA", "Total", False): 1.0, ("XP Inc. SA", "2024.01", False): 0, ("XP Inc. SA", "Total", True): 1.0,
                     ("Safra", "Total", False): 0, ("Safra", "2024.01", False): 2, ("Safra", "Total", True): 2}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ranks_of_many_rows_are_whole(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(100_000).select(F.concat(F.lit("advisor "), "id").alias("advisor"), (F.col("id") % 977).alias("commission"),
                                           *(F.sha2(F.concat(F.lit(i), "id"), 256).alias(f"c{i}") for i in range(4)))
        ranks = ordered_position(rows.repartition(16), [F.desc("commission"), F.asc("advisor")], "rank")
        assert ranks.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (100_000, 100_000, 1, 100_000)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("job", [payouts.convert_wide_extracts, payouts.convert_narrow_workbooks])
def test_converted_files_are_in_key_order(spark, tmp_path, job):
    job(spark, data_dir("sf0.01"), str(tmp_path))
    folders = glob.glob(f"{tmp_path}/*/csv/file_name=*")
    assert folders
    for folder in folders:
        parts = [spark.read.option("header", True).option("escape", '"').csv(p) for p in sorted(glob.glob(os.path.join(glob.escape(folder), "part-*")))]
        keys = [r.Chave for part in parts for r in part.where("Chave is not null").select("Chave").collect()]
        assert keys == sorted(keys, key=str.encode)
        assert "row_index" not in parts[0].columns


def test_bundle_keeps_the_text_of_keys(spark, tmp_path):
    keys = ["00123", "123", "", None]
    write_bundle({"t": spark.createDataFrame([(k,) for k in keys], "advisor string")}, str(tmp_path), partition_by=("advisor",))
    assert {r.advisor for r in spark.read.parquet(f"{tmp_path}/t").collect()} == set(keys)
