"""Loads write datasets that a rerun replaces instead of appending to."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from brokerlens.plans import backtests, ledger, payouts
from brokerlens.sources.ledger import read_ledger_dataset
from fixtures import LEDGER_GOLDEN, TRADES_GOLDEN, write_tables


def test_ledger_rerun_replaces_the_dataset(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "load_ledger"), ledger=LEDGER_GOLDEN)
    out = os.path.join(scratch, "load_ledger_out")
    first = ledger.load_ledger_extract(spark, folder, output_dir=out).count()
    second = ledger.load_ledger_extract(spark, folder, output_dir=out).count()
    landed = read_ledger_dataset(spark, f"{out}/ledger/ledger")
    assert first == second == landed.count() == len(LEDGER_GOLDEN)
    dates = {r.period_key: r.period_date for r in landed.select("period_key", "period_date").collect()}
    assert dates["bad"] is None and dates["01_2024"].isoformat() == "2024-01-01"


def test_backtest_reload_replaces_only_its_portfolio(spark, scratch):
    out = os.path.join(scratch, "load_bt_out")
    a = write_tables(spark, os.path.join(scratch, "load_bt_a"), trades=TRADES_GOLDEN)
    backtests.load_backtest_logs(spark, a, output_dir=out)
    other = spark.read.parquet(f"{a}/backtest_rows.parquet").withColumn("file_name", F.lit("other.csv"))
    b = os.path.join(scratch, "load_bt_b")
    other.write.mode("overwrite").parquet(f"{b}/backtest_rows.parquet")
    backtests.load_backtest_logs(spark, b, output_dir=out)
    current = backtests.trades_dataset(spark, f"{out}/backtests/trades")
    counts = {r.portfolio: r["count"] for r in current.groupBy("portfolio").count().collect()}
    assert counts == {"golden.csv": 6, "other.csv": 6}
    # the same log again, now with no traded day: its earlier trades stop counting
    none_traded = other.withColumn("Operou_Dia", F.lit("False"))
    none_traded.write.mode("overwrite").parquet(f"{b}/backtest_rows.parquet")
    assert backtests.load_backtest_logs(spark, b, output_dir=out).count() == 0
    current = backtests.trades_dataset(spark, f"{out}/backtests/trades")
    assert {r.portfolio for r in current.select("portfolio").distinct().collect()} == {"golden.csv"}


def test_payout_reload_returns_this_input(spark, scratch):
    from test_workbooks import STAGED
    folder = write_tables(spark, os.path.join(scratch, "load_wb"), workbooks=STAGED)
    out = os.path.join(scratch, "load_wb_out")
    first = payouts.load_distributor_workbooks(spark, folder, output_dir=out).count()
    again = payouts.load_distributor_workbooks(spark, folder, output_dir=out).count()
    current = payouts.payout_ledger_dataset(spark, f"{out}/payouts").count()
    assert first == again == current == 3
