"""Physical plans: filters and column pruning reach the scan; no Python runs in the jobs."""

from __future__ import annotations

from brokerlens.plans import backtests, ledger, payouts
from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_scan_reads_only_needed_columns(spark):
    plan = plan_text(ledger.advisor_scorecard(spark, data_dir("sf0.001")))
    assert "ReadSchema" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("product" not in s and "client" not in s for s in scans)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_trade_filters_are_pushed_to_the_scan(spark):
    plan = plan_text(backtests.portfolio_overview(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan and "IsNotNull(Ativo)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_python_in_payout_jobs(spark):
    plan = plan_text(payouts.distributor_totals(spark, data_dir("sf0.001")))
    assert "Python" not in plan


def test_equity_window_is_partitioned_by_bucket(spark):
    plan = plan_text(backtests.drawdown(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("portfolio" in w for w in windows)
    assert "_blk" in plan


def _windows_without_partition(plan: str) -> list[str]:
    """Window operators with no partition key, which gather every row into one task.

    The offsets window of the distributed ranking (ordered by ``_part``, one row per
    shuffle partition) is the one allowed exception.
    """
    out = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(",", 1)[0]
            if (" ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")) \
                    and not first.startswith("_part"):
                out.append(line.strip())
    return out


def test_no_unpartitioned_window_over_trades_or_ledger_rows(spark):
    base = data_dir("sf0.001")
    for df in (backtests.drawdown(spark, base), backtests.daily_summary(spark, base),
               backtests.monthly_returns(spark, base), ledger.largest_transactions(spark, base),
               ledger.advisor_period_growth(spark, base), ledger.advisor_scorecard(spark, base)):
        assert not _windows_without_partition(plan_text(df))
