"""Hand-worked results on tiny tables; they catch misreadings that code and SQL would share."""

from __future__ import annotations

import math
import os

import pytest

from brokerlens.plans import backtests, ledger
from brokerlens.operators import equity, trends
from fixtures import LEDGER_GOLDEN, TRADES_GOLDEN, write_tables


@pytest.fixture(scope="module")
def ledger_dir(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "golden_ledger"), ledger=LEDGER_GOLDEN)


@pytest.fixture(scope="module")
def trades_dir(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "golden_trades"), trades=TRADES_GOLDEN)


def test_sorted_periods_drop_invalid_keys(spark, ledger_dir):
    rows = ledger.sorted_periods(spark, ledger_dir).collect()
    assert [r.period_key for r in rows] == ["12_2023", "01_2024", "03_2024"]


def test_executive_kpis(spark, ledger_dir):
    k = ledger.executive_kpis(spark, ledger_dir).first()
    assert (float(k.total_commission), float(k.total_payout), float(k.total_profit)) == (540, 305, 165)
    assert k.mean_commission == pytest.approx(90)
    assert k.advisors == 4


def test_scorecard_golden(spark, ledger_dir):
    rows = {r.advisor: r for r in ledger.advisor_scorecard(spark, ledger_dir).collect()}
    assert list(rows) == ["A", "B", "C", "D"]
    a, b, c, d = rows["A"], rows["B"], rows["C"], rows["D"]
    assert (float(a.commission), a.transactions) == (250, 3)
    assert a.avg_transaction == pytest.approx(83.3333, abs=1e-3) and a.margin_pct == pytest.approx(32)
    assert (float(b.commission), b.transactions, b.avg_transaction, b.margin_pct) == (200, 1, 200, 40)
    assert c.margin_pct == pytest.approx(-20) and float(c.withheld_tax) == 0
    assert float(d.commission) == 0 and d.margin_pct is None


def test_thresholds_are_inclusive(spark, ledger_dir):
    rows = ledger.advisor_scorecard(spark, ledger_dir, min_commission=50, min_transactions=1).collect()
    assert [r.advisor for r in rows] == ["A", "B", "C"]


def test_baseline_growth_golden(spark, ledger_dir):
    rows = [r for r in ledger.baseline_growth(spark, ledger_dir).collect() if r.period_key == "01_2024"]
    growth = {r.advisor: r.commission_growth for r in rows}
    assert growth == {"A": pytest.approx(50), "B": pytest.approx(-100), "C": 0.0}
    summary = {r.period_key: r for r in ledger.baseline_growth_summary(spark, ledger_dir).collect()}
    s = summary["01_2024"]
    assert s.mean_commission_growth == pytest.approx(-16.6667, abs=1e-3)
    assert (s.advisors_growing, s.advisors) == (1, 3)


def test_period_growth_keeps_invalid_keys_last(spark, ledger_dir):
    rows = ledger.period_growth(spark, ledger_dir).collect()
    assert [r.period_key for r in rows] == ["12_2023", "01_2024", "03_2024", "bad"]
    g = [r.commission_growth for r in rows]
    assert g[0] is None
    assert g[1:] == [pytest.approx(-33.3333, abs=1e-3), pytest.approx(-80), pytest.approx(75)]


def test_trade_curve_golden(spark, trades_dir):
    curve = {r.line_no: r for r in backtests.drawdown(spark, trades_dir).collect()}
    assert sorted(curve) == [1, 2, 3, 6, 7]
    assert [float(curve[i].balance) for i in (1, 2, 3, 6, 7)] == [49800, 50400, 50100, 50100, 50250]
    assert [float(curve[i].drawdown) for i in (1, 2, 3, 6, 7)] == [0, 0, -300, -300, -150]
    lots = {r.line_no: r.lot for r in backtests.equity_curve(spark, trades_dir).collect()}
    assert lots == {1: 2000, 2: 1500, 3: 100, 6: 100, 7: 100}


def test_portfolio_overview_golden(spark, trades_dir):
    o = backtests.portfolio_overview(spark, trades_dir).first()
    assert o.trades == 5 and o.return_pct == pytest.approx(0.5)
    assert float(o.max_drawdown) == -300 and o.max_drawdown_pct == pytest.approx(-0.6)


def test_null_assets_can_be_kept(spark, trades_dir):
    t = backtests.trades(spark, trades_dir, keep_null_assets=True)
    o = equity.portfolio_overview(t).first()
    assert float(o.max_drawdown) == -1150


def test_trade_statistics_golden(spark, trades_dir):
    s = backtests.trade_statistics(spark, trades_dir).first()
    assert (s.wins, s.losses, s.win_rate_pct) == (2, 2, 40)
    assert (s.mean_win, s.mean_loss, s.profit_factor) == (375, -250, 1.5)
    assert backtests.risk_metrics(spark, trades_dir).first().sharpe == pytest.approx(2.2450, abs=1e-4)


def test_asset_performance_golden(spark, trades_dir):
    rows = {r.asset: r for r in backtests.asset_performance(spark, trades_dir).collect()}
    assert rows["AAA"].total_pnl == -350
    assert rows["AAA"].signed_win_loss_ratio == pytest.approx(-0.5)
    assert rows["AAA"].profit_factor == pytest.approx(0.3)
    assert rows["BBB"].total_pnl == 600
    assert math.isinf(rows["BBB"].signed_win_loss_ratio) and math.isinf(rows["BBB"].profit_factor)


def test_daily_summary_golden(spark, trades_dir):
    days = backtests.daily_summary(spark, trades_dir).collect()
    assert [float(d.daily_pnl) for d in days] == [400, -300, 0, 150]
    assert [d.trades_executed for d in days] == [2, 1, 0, 1]
    stats = backtests.daily_statistics(spark, trades_dir).first()
    assert (stats.winning_days, stats.losing_days) == (2, 2)


def test_directions_and_strategies_golden(spark, trades_dir):
    log = {r.line_no: (r.direction, r.strategy) for r in backtests.trade_log(spark, trades_dir).collect()}
    assert log == {1: ("Buy", "Corpo"), 2: ("Sell", "GAP"), 3: ("Sell", "Corpo"),
                   6: ("Buy", "Movimento"), 7: ("Unknown", "Unknown")}


def test_trade_log_text(spark, trades_dir):
    r = {x.line_no: x for x in backtests.trade_log(spark, trades_dir).collect()}
    assert (r[1].trade_pnl_text, r[2].lot_text, r[1].balance_text) == ("$-200.00", "1,500", "$49,800.00")
    assert r[6].trigger_text == ""


def test_seasonal_ties_go_to_the_earliest_month(spark, scratch):
    rows = [(1, "01_2024", "A", "x", 10, 0, 0, 0), (2, "02_2024", "A", "x", 10, 0, 0, 0),
            (3, "03_2024", "A", "x", 5, 0, 0, 0), (4, "04_2024", "A", "x", 5, 0, 0, 0)]
    folder = write_tables(spark, os.path.join(scratch, "golden_seasonal"), ledger=rows)
    s = trends.seasonal_insights(trends.seasonal_profile(ledger.ledger(spark, folder))).first()
    assert (s.best_month, s.worst_month) == ("January", "March")


def test_ledger_filters_and_calendar_parts(spark, ledger_dir):
    from pyspark.sql import functions as F

    from brokerlens.functions import calendar_parts
    from brokerlens.operators.periods import filter_ledger
    from brokerlens.sources.ledger import read_ledger
    led = read_ledger(spark, f"{ledger_dir}/commission_ledger.parquet")
    assert filter_ledger(led).count() == 8 and filter_ledger(led, [], []).count() == 8
    assert filter_ledger(led, periods=["01_2024"], advisors=["A"]).count() == 2
    parts = led.where(F.col("line_id") == 3).select(
        *[v.alias(k) for k, v in calendar_parts("period_date").items()]).first()
    assert (parts.year, parts.month, parts.month_name, parts.year_month, parts.day_text) == \
        (2024, 1, "January", "2024-01", "2024-01-01")


def test_csv_logs_feed_the_trade_jobs(spark, scratch):
    from brokerlens.operators.equity import portfolio_overview
    from brokerlens.sources.backtests import filter_trades, prepare_trades, read_backtest_csv
    folder = os.path.join(scratch, "golden_csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "golden.csv"), "w", encoding="utf-8") as fh:
        fh.write("Loop_Date,Operou_Dia,Ativo,Gatilho_Dia,PNL,Rastreador\n")
        for _, d, f, a, g, p, s in TRADES_GOLDEN:
            fh.write(",".join(x if x is not None else "" for x in (d, f, a, g, p, s)) + "\n")
    trades = filter_trades(prepare_trades(read_backtest_csv(spark, folder)))
    o = portfolio_overview(trades).first()
    assert (o.portfolio, o.trades, float(o.max_drawdown)) == ("golden.csv", 5, -300)


def test_command_line_runner(spark, ledger_dir, scratch, capsys):
    from brokerlens.__main__ import jobs, main
    names = jobs()
    assert {"advisor_scorecard", "portfolio_overview", "stream_ledger_trend", "sheet_audit"} <= set(names)
    out = os.path.join(scratch, "cli_scorecard")
    main(["advisor_scorecard", ledger_dir, "--output", out])
    assert spark.read.parquet(out).count() == 4
