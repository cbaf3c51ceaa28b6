"""Reconciliation, filters by many choices, and ranks within groups, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brokerlens.operators.advisors import duplicate_lines, yearly_ranking
from brokerlens.operators.distributors import totals_by_choice
from brokerlens.operators.ranking import position_within
from brokerlens.operators.reconciliation import comparable, reconcile
from brokerlens.plans.comparisons import ledger_preview, payout_reconciliation
from brokerlens.plans.ledger import ledger
from brokerlens.plans.payouts import payout_rows
from brokerlens.sources.ledger import prepare_ledger
from conftest import data_dir

AMOUNTS = "advisor string, period_key string, advisor_payout decimal(18,2), company_profit decimal(18,2), line_id long"


def test_both_sources_are_compared_by_advisor_and_month(spark):
    left = spark.createDataFrame([("AS1 ", "03_2024", Decimal(10), Decimal(1), 1), ("as1", "3_2024", None, Decimal(2), 2), ("AS2", "03_2024", Decimal(5), None, 3),
                                  ("AS3", "03_2024", Decimal(7), Decimal(7), 4), (" ", "03_2024", Decimal(1), Decimal(1), 5), ("AS1", "13_2024", Decimal(1), Decimal(1), 6)], AMOUNTS)
    right = spark.createDataFrame([("AS1", " 03_2024", Decimal(10), Decimal(3), 1), ("AS2", "03_2024", Decimal(4), None, 2), ("AS4", "04_2024", None, None, 3),
                                   (None, None, Decimal(1), None, 4)], AMOUNTS)
    rows = comparable(left, "ledger", "line_id").unionByName(comparable(right, "workbook", "line_id"))
    found = {r.advisor: r for r in reconcile(rows).collect()}
    assert {a: (r.ledger_rows, r.workbook_rows, r.payout_difference, r.profit_difference, r.status) for a, r in found.items()} == {
        "AS1": (2, 1, 0, 0, "equal"), "AS2": (1, 1, 1, 0, "different"), "AS3": (1, 0, 7, 7, "ledger only"), "AS4": (0, 1, 0, 0, "workbooks only")}
    aside = rows.where("reason is not null").select("side", "source", "reason").collect()
    assert sorted(map(tuple, aside)) == [("ledger", "5", "no advisor"), ("ledger", "6", "no valid period"), ("workbook", "4", "no valid period")]


def test_every_row_is_compared_or_set_aside(spark, tmp_path):
    folder = data_dir("odd")
    found = payout_reconciliation(spark, folder, str(tmp_path)).agg(F.sum("ledger_rows"), F.sum("workbook_rows")).first()
    aside = spark.read.parquet(f"{tmp_path}/payout_reconciliation/quarantine")
    assert aside.where("reason is null").count() == 0
    for compared, side, rows in zip(found, ("ledger", "workbook"), (ledger(spark, folder), payout_rows(spark, folder)), strict=True):
        assert compared + aside.where(F.col("side") == side).count() == rows.count()


def test_choices_may_overlap(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([("a", "X", day, Decimal(1)), ("a", None, day, Decimal(2)), (None, "X", dt.date(2024, 2, 1), None), ("b", "Y", None, Decimal(9))],
                                 "advisor string, distributor string, period_date date, commission decimal(24,6)")
    rows = rows.withColumns({c: F.col("commission") for c in ("tax", "advisor_payout", "company_profit")})
    choices = spark.createDataFrame([("january", day), ("both", day), ("both", dt.date(2024, 2, 1))], "choice string, period_date date")
    found = {(r.choice, r.grouping, r.name): (r.rows, r.tax) for r in totals_by_choice(rows, choices).collect()}
    assert found == {("january", "all", ""): (2, 3), ("january", "distributor", "X"): (1, 1), ("january", "advisor", "a"): (2, 3),
                     ("both", "all", ""): (3, 3), ("both", "distributor", "X"): (2, 1), ("both", "advisor", "a"): (2, 3)}
    assert {(r.grouping, r.rows) for r in totals_by_choice(rows, advisors=["b"]).collect()} == set()


def test_positions_within_groups_of_any_size(spark):
    rows = [("big", i) for i in range(500)] + [("small", 3), ("small", 1), (None, 5), (None, 4)]
    found = position_within(spark.createDataFrame(rows, "name string, value long").repartition(7), ["name"], [F.col("value").desc()])
    assert sorted((r.name or "", -r.value, r.position) for r in found.collect()) == sorted(
        [("big", -i, 500 - i) for i in range(500)] + [("small", -3, 1), ("small", -1, 2), ("", -5, 1), ("", -4, 2)])


def test_ranks_of_the_year_before(spark):
    rows = [(1, "12_2022", "a", 5), (2, "01_2023", "a", 1), (3, "02_2023", "b", 3), (4, "2_2023", "b", None), (5, "01_2025", "b", -2), (6, "bad", "c", 9), (7, "01_2023", None, 9)]
    table = spark.createDataFrame([(i, k, a, c and Decimal(c), c and Decimal(c)) for i, k, a, c in rows], "line_id long, period_key string, advisor string, commission decimal(18,2), advisor_payout decimal(18,2)")
    led = prepare_ledger(table.selectExpr("*", "'x' as category", "commission as withheld_tax", "commission as company_profit"))
    found = {(r.year, r.advisor): (r.rank, r.previous_rank, r.transactions, r.share_pct) for r in yearly_ranking(led).collect()}
    assert found == {(2022, "a"): (1, None, 1, 100), (2023, "b"): (1, None, 2, 75), (2023, "a"): (2, 1, 1, 25), (2025, "b"): (1, None, 1, 100)}
    twice = duplicate_lines(led.union(led.where("line_id in (4, 5)")).union(led.where("line_id = 5"))).collect()
    assert sorted((r.line_id, r.copies, r.excess_commission) for r in twice) == [(4, 2, 0), (5, 3, -4)]


def test_a_listing_has_every_row_once(spark):
    folder = data_dir("odd")
    found = ledger_preview(spark, folder)
    ends = found.groupBy("source", "file_name").agg(F.count("*").alias("n"), F.count_distinct("position").alias("places"), F.max("position").alias("last")).collect()
    assert ends and all(r.n == r.places == r.last for r in ends)
    assert next(r.n for r in ends if r.source == "ledger") == ledger(spark, folder).count()
