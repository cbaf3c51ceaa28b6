"""Work over very many files and advisors: no folder, task or grouping for each of them where none is needed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from brokerlens.operators import distributors
from brokerlens.plans import payouts
from brokerlens.sources.sinks import clustered, write_bundle
from brokerlens.sources.xlsx import read_workbook_files
from brokerlens.streaming.workbooks import stream_distributor_workbooks, streamed_audit
from fixtures import write_tables

HEADER = ["Chave", "AssessorReal", "Pix_Assessor"]
FILES = 60


def many_workbooks(spark, folder: str) -> str:
    """Workbooks made up for the test, with one payout row each."""
    rows = [(f"w{i}.xlsx", "D", 0, r, cells, None) for i in range(FILES)
            for r, cells in enumerate([HEADER, ["01_2024", f"AS{i}", str(i)]])]
    return write_tables(spark, folder, workbooks=rows)


def folders(root: str) -> int:
    return sum(len(names) for _, names, _ in os.walk(root))


def test_a_load_makes_no_folder_for_each_file(spark, tmp_path):
    source = many_workbooks(spark, f"{tmp_path}/in")
    assert payouts.load_distributor_workbooks(spark, source, output_dir=f"{tmp_path}/out").count() == FILES
    assert payouts.payout_ledger_dataset(spark, f"{tmp_path}/out/payouts").count() == FILES
    assert folders(f"{tmp_path}/out/payouts") < FILES / 2


def test_an_incremental_load_makes_no_folder_for_each_file(spark, tmp_path):
    source = many_workbooks(spark, f"{tmp_path}/in")
    assert stream_distributor_workbooks(spark, source, output_dir=f"{tmp_path}/out").count() == FILES
    assert streamed_audit(spark, source, output_dir=f"{tmp_path}/out").count() == FILES
    assert folders(f"{tmp_path}/out") < FILES


def test_an_advisors_grid_is_written_by_one_task(spark):
    """So its cells, which can be far more than the payout rows, were neither moved nor grouped."""
    rows = spark.createDataFrame([(f"AS{i}", f"D{i % 3 + k}", f"{k + 1:02d}_2024", 1) for i in range(20) for k in range(9)],
                                 "advisor string, distributor string, period_key string, advisor_payout int")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cells = distributors.distributor_period_pivot(rows.withColumn("advisor_payout", F.col("advisor_payout").cast("decimal(24,6)")))
        found = cells.groupBy("advisor", F.spark_partition_id().alias("task")).agg(F.count("*").alias("cells"), F.sum("payout").alias("sum")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(found) == 20 and {(r.cells, int(r["sum"])) for r in found} == {(100, 36)}


def test_small_workbooks_share_a_task(spark, tmp_path):
    for i in range(FILES):
        (tmp_path / f"w{i}.xlsx").write_bytes(b"not an archive")
    rows = read_workbook_files(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() < FILES and rows.count() == FILES


def test_small_table_of_many_keys_is_written_by_several_tasks(spark, tmp_path):
    advisors = spark.range(200).select(F.format_string("AS%03d", "id").alias("advisor"))
    assert clustered(advisors, ["advisor"]).select(F.spark_partition_id()).distinct().count() > 4
    write_bundle({"t": advisors}, str(tmp_path), partition_by=("advisor",))
    assert folders(str(tmp_path)) == 201
