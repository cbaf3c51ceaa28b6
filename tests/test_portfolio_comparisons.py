"""Losing stretches, trade selections and correlations against plain Python, over small trades made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from brokerlens.operators.correlation import portfolio_correlation
from brokerlens.operators.equity import drawdown_episodes, portfolio_overview, trade_selections

COLUMNS = "portfolio string, line_no long, trade_date date, asset string, trigger_price decimal(24,6), unit_pnl decimal(24,6)"


@pytest.fixture(scope="module")
def trades():
    made, rows = random.Random(2), []
    for portfolio in "abc":
        for line in range(120 if portfolio != "c" else 1):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=made.choice([0, 1, 1, 2, 30, 31, 60]) if portfolio == "a" else line // 30)
            rows.append((portfolio, line, day, made.choice("xyz"), None, Decimal(made.choice([-3, -2, -1, 0, 1, 2, 3]))))
    return rows


def balances(rows):
    """(day, balance, peak) of one portfolio's trades in order, 100 units each."""
    balance, peak, out = 50000, None, []
    for _, _, day, _, _, pnl in sorted(rows, key=lambda r: (r[2], r[1])):
        balance += 100 * pnl
        peak = balance if peak is None else max(peak, balance)
        out.append((day, balance, peak))
    return out


@pytest.mark.parametrize("block", [1, 7, 1 << 16])
def test_losing_stretches_cross_buckets(spark, trades, block):
    wanted = []
    for portfolio in "abc":
        run, number = [], 0
        for day, balance, peak in [*balances([r for r in trades if r[0] == portfolio]), (None, 0, 0)]:
            if balance < peak:
                run.append((day, balance - peak, peak))
            elif run:
                number, start, depth = number + 1, run[0][0], min(d for _, d, _ in run)
                wanted.append((portfolio, number, run[0][2], start, next(x for x, d, _ in run if d == depth), day, depth, len(run), day and (day - start).days))
                run = []
    found = drawdown_episodes(spark.createDataFrame(trades, COLUMNS), block=block)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == wanted and len(wanted) >= 10


def test_selections_have_their_own_balance_and_peak(spark, trades):
    table = spark.createDataFrame(trades, COLUMNS)
    found = {(r.portfolio, r.selection, r.value): r for r in trade_selections(table, block=5).collect()}
    assert {k[:2] for k in found} == {(p, s) for p in "abc" for s in ("asset", "month")}
    for (portfolio, selection, value), r in found.items():
        rows = [x for x in trades if x[0] == portfolio and value == (x[3] if selection == "asset" else x[2].isoformat()[:7])]
        run = balances(rows)
        assert (r.trades, r.final_balance, r.max_drawdown) == (len(rows), run[-1][1], min(b - p for _, b, p in run))
        assert r.total_pnl == r.final_balance - 50000 and r.win_rate_pct == pytest.approx(100 * sum(x[5] > 0 for x in rows) / len(rows))
    for whole in portfolio_overview(table).collect():
        for selection in ("asset", "month"):
            assert whole.total_pnl == sum(r.total_pnl for k, r in found.items() if k[:2] == (whole.portfolio, selection))


def test_correlations_do_not_depend_on_blocks(spark):
    made = np.random.default_rng(4)
    days, names = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)], [f"p{i}" for i in range(23)]
    series = {n: {d: round(float(made.normal()), 2) for d in made.choice(days, made.choice([1, 2, 25]), replace=False)} for n in names}
    series["flat"] = dict.fromkeys(days, 0.1)
    daily = spark.createDataFrame([(n, d, Decimal(str(x))) for n, own in series.items() for d, x in own.items()], "portfolio string, trade_date date, daily_pnl decimal(38,6)")
    found = {(r.portfolio_a, r.portfolio_b): r for r in portfolio_correlation(daily, per_block=4).collect()}
    wanted = defaultdict(list)
    for a in series:
        for b in series:
            if a < b and (common := [(series[a][d], series[b][d]) for d in series[a] if d in series[b]]):
                wanted[a, b] = common
    assert set(found) == set(wanted)
    for pair, common in wanted.items():
        r, (x, y) = found[pair], np.array(common).T
        assert (r.common_days, r.both_losing_days) == (len(x), ((x < 0) & (y < 0)).sum())
        constant = len(x) < 2 or len({*x}) == 1 or len({*y}) == 1
        assert r.correlation is None if constant else r.correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
