"""Properties that must hold whatever the partitioning: the two-level prefix scan equals
one global running sum, drawdown never exceeds 0, and line numbers follow file order."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brokerlens.operators import equity
from brokerlens.plans import backtests
from brokerlens.sources.backtests import read_backtest_csv
from conftest import data_dir


@pytest.fixture(scope="module")
def trades(spark):
    return backtests.trades(spark, data_dir("sf0.001"))


def reference_curve(pdf: pd.DataFrame, capital=50000) -> pd.DataFrame:
    pdf = pdf.sort_values(["portfolio", "trade_date", "line_no"]).copy()
    pdf["pnl"] = pdf["trade_pnl"].astype(float)
    pdf["cum"] = pdf.groupby("portfolio")["pnl"].cumsum()
    pdf["bal"] = capital + pdf["cum"]
    pdf["pk"] = pdf.groupby("portfolio")["bal"].cummax()
    return pdf


@pytest.mark.parametrize("block", [1, 3, 64, equity.DEFAULT_BLOCK])
def test_bucketed_scan_equals_global_running_sum(trades, block):
    run = equity.curve_with_drawdown(trades.repartition(7), block=block).toPandas()
    ref = reference_curve(equity.size_trades(trades).toPandas())
    merged = run.merge(ref, on=["portfolio", "line_no"])
    assert len(merged) == len(ref) == len(run)
    assert (merged["cumulative_pnl"].astype(float) - merged["cum"]).abs().max() < 1e-6
    assert (merged["peak"].astype(float) - merged["pk"]).abs().max() < 1e-6
    assert (merged["drawdown"].astype(float) <= 0).all()


@pytest.mark.parametrize("block", [1, 5, equity.DEFAULT_BLOCK])
def test_overview_from_buckets_matches_rows(trades, block):
    rows = equity.curve_with_drawdown(trades, block=block).groupBy("portfolio").agg(
        F.min("drawdown").alias("dd"), F.max("balance").alias("hi"), F.count(F.lit(1)).alias("n"))
    over = equity.portfolio_overview(trades, block=block)
    got = {r.portfolio: (float(r.max_drawdown), r.trades) for r in over.collect()}
    want = {r.portfolio: (float(r.dd), r.n) for r in rows.collect()}
    assert got == want
    last = {r.portfolio: float(r.balance) for r in equity.curve_with_drawdown(trades, block=block)
            .groupBy("portfolio").agg(F.max_by("balance", F.struct("trade_date", "line_no")).alias("balance"))
            .collect()}
    assert {r.portfolio: float(r.final_balance) for r in over.collect()} == last


def test_monthly_closing_balance_is_last_trade_balance(trades):
    months = {(r.portfolio, r.month): float(r.closing_balance)
              for r in equity.monthly_returns(trades, block=4).collect()}
    run = equity.curve_with_drawdown(trades).withColumn("month", F.date_format("trade_date", "yyyy-MM"))
    last = run.groupBy("portfolio", "month").agg(
        F.max_by("balance", F.struct("trade_date", "line_no")).alias("b")).collect()
    assert months == {(r.portfolio, r.month): float(r.b) for r in last}


def test_csv_line_numbers_follow_file_order(spark, scratch):
    folder = os.path.join(scratch, "csv_logs")
    os.makedirs(folder, exist_ok=True)
    header = "Loop_Date,Operou_Dia,Ativo,Gatilho_Dia,PNL,Rastreador\n"
    for name, n in (("p1.csv", 2500), ("p2.csv", 700)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(header)
            for i in range(n):
                fh.write(f"2024-01-{1 + i % 28:02d},True,A{i},10,{i},Corpo Buy\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_backtest_csv(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, int(r.PNL)))
    for name, n in (("p1.csv", 2500), ("p2.csv", 700)):
        got = sorted(by_file[name])
        assert got == [(i + 1, i) for i in range(n)]


def test_results_do_not_depend_on_partitioning(spark):
    from brokerlens.operators import advisors
    from brokerlens.plans.ledger import ledger
    led = ledger(spark, data_dir("sf0.001"))
    a = sorted(tuple(r) for r in advisors.advisor_scorecard(led).collect())
    b = sorted(tuple(r) for r in advisors.advisor_scorecard(led.repartition(13, "line_id")).collect())
    assert a == b


def test_pivot_cells_add_up_to_their_margins(spark):
    from brokerlens.plans import payouts
    base = data_dir("sf0.001")
    cells = payouts.advisor_distributor_pivot(spark, base).collect()
    inner = [c for c in cells if not c.is_total_row and not c.is_total_column]
    row_totals = {c.advisor: float(c.payout) for c in cells if not c.is_total_row and c.is_total_column}
    sums = {}
    for c in inner:
        sums.setdefault(c.advisor, []).append(float(c.payout))
    for advisor, values in sums.items():
        # cells are rounded after summing, so they may miss the total by half a cent each
        assert abs(sum(values) - row_totals[advisor]) <= 0.005 * len(values) + 1e-9
    grand = [float(c.payout) for c in cells if c.is_total_row and c.is_total_column]
    assert len(grand) == 1 and abs(sum(row_totals.values()) - grand[0]) <= 0.005 * len(row_totals) + 1e-9
    distributors = {c.distributor for c in inner}
    assert all(len(v) == len(distributors) for v in sums.values())
