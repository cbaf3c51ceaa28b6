"""Incremental jobs fed in stages must end equal to the batch jobs over all rows.

Rows are shuffled, so later files carry late rows for old periods and days; the
second run restarts from the first run's checkpoint and must neither lose nor
repeat rows.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brokerlens.plans import backtests, ledger, payouts
from brokerlens.streaming.backtests import stream_daily_summary, stream_portfolio_overview
from brokerlens.streaming.ledger_trend import stream_ledger_trend
from brokerlens.streaming.workbooks import stream_distributor_workbooks, streamed_audit
from brokerlens.sources import workbooks as wb
from compare import diff_rows
from conftest import data_dir

STAGES = 4


def staged_copy(src_dir: str, dst_dir: str, table: str, chunks: list, stage: int):
    """Write chunk ``stage`` of a table as its own file in a folder-shaped table."""
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(chunks[stage], os.path.join(folder, f"part-{stage:03d}.parquet"))


def shuffled_chunks(src_dir: str, table: str, order_key=None):
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    df = t.to_pandas()
    if order_key is None:
        df = df.sample(frac=1.0, random_state=7)
    else:
        df = df.sort_values(order_key)
    size = -(-len(df) // STAGES)
    return [pa.Table.from_pandas(df.iloc[i * size:(i + 1) * size], schema=t.schema, preserve_index=False)
            for i in range(STAGES)]


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def run_in_stages(spark, source, target, table, job, batch_job, key_cols, chunks, out):
    for stage in range(STAGES):
        staged_copy(source, target, table, chunks, stage)
        if stage in (1, STAGES - 1):
            got = job(spark, target, output_dir=out, max_files_per_trigger=1)
    want = batch_job(spark, target)
    cols = got.columns
    problems = diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*cols).collect()])
    assert not problems, "\n".join(problems)


def test_ledger_trend_in_stages(spark, source, scratch):
    target, out = os.path.join(scratch, "stream_ledger_in"), os.path.join(scratch, "stream_ledger_out")
    chunks = shuffled_chunks(source, "commission_ledger")
    run_in_stages(spark, source, target, "commission_ledger", stream_ledger_trend,
                  lambda s, d: ledger.monthly_trend(s, d).drop("position"), ["period_key"], chunks, out)


def test_portfolio_overview_in_stages(spark, source, scratch):
    target, out = os.path.join(scratch, "stream_bt_in"), os.path.join(scratch, "stream_bt_out")
    chunks = shuffled_chunks(source, "backtest_rows")
    run_in_stages(spark, source, target, "backtest_rows", stream_portfolio_overview,
                  backtests.portfolio_overview, ["portfolio"], chunks, out)


def test_daily_summary_in_stages(spark, source, scratch):
    target, out = os.path.join(scratch, "stream_day_in"), os.path.join(scratch, "stream_day_out")
    chunks = shuffled_chunks(source, "backtest_rows")
    run_in_stages(spark, source, target, "backtest_rows", stream_daily_summary,
                  backtests.daily_summary, ["portfolio", "trade_date"], chunks, out)


def test_first_run_over_many_portfolios(spark, source, scratch):
    """A backlog of 1,500 portfolios comes as one batch."""
    target, out = os.path.join(scratch, "stream_many_in"), os.path.join(scratch, "stream_many_out")
    rows = [(f"p{i}.csv", 1, "2024-01-02", "True", "A", "10", "1", None, None) for i in range(1500)]
    schema = "file_name string, line_no long, Loop_Date string, Operou_Dia string, Ativo string, Gatilho_Dia string, PNL string, Rastreador string, Alvo string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(target, "backtest_rows.parquet"))
    assert stream_portfolio_overview(spark, target, output_dir=out).count() == 1500


def test_workbooks_in_stages(spark, source, scratch):
    """Files arrive in several parts; a sheet's header may come before its data rows."""
    target, out = os.path.join(scratch, "stream_wb_in"), os.path.join(scratch, "stream_wb_out")
    chunks = shuffled_chunks(source, "workbook_rows", order_key=["row_index"])
    run_in_stages(spark, source, target, "workbook_rows", stream_distributor_workbooks,
                  lambda s, d: payouts.payout_rows(s, d), ["file_name", "row_index"], chunks, out)
    audit = streamed_audit(spark, target, output_dir=out)
    want = wb.sheet_audit(payouts.staged_rows(spark, target), (wb.MULTI_SHEET,))
    cols = want.columns
    problems = diff_rows([tuple(r) for r in audit.select(*cols).collect()], [tuple(r) for r in want.collect()])
    assert not problems, "\n".join(problems)


def test_a_file_sent_again_replaces_all_its_rows(spark, scratch):
    """A workbook made up for the test comes with five payout rows, then again with two, in two parts."""
    target, out = os.path.join(scratch, "stream_again_in"), os.path.join(scratch, "stream_again_out")
    header, schema = ["Chave", "AssessorReal", "Pix_Assessor"], "file_name string, sheet_name string, sheet_index int, row_index long, cells array<string>, read_error string"

    def send(rows):
        table = spark.createDataFrame([("a.xlsx", "D", 0, i, cells, None) for i, cells in rows], schema)
        table.coalesce(1).write.mode("append").parquet(os.path.join(target, "workbook_rows.parquet"))
        return sorted(float(r.advisor_payout) for r in stream_distributor_workbooks(spark, target, output_dir=out).collect())

    assert send([(0, header), *((i, ["01_2024", "AS1", str(i)]) for i in range(1, 4))]) == [1, 2, 3]
    assert send([(i, ["01_2024", "AS1", str(i)]) for i in range(4, 6)]) == [1, 2, 3, 4, 5]
    assert send([(0, header), (1, ["01_2024", "AS1", "10"])]) == [10]
    assert send([(2, ["01_2024", "AS1", "20"])]) == [10, 20]
