"""A folder of backtest logs, made up for the test: every file and line is accounted for."""

from __future__ import annotations

from brokerlens.plans.reports import backtest_folder_report

LOGS = {
    "good one.csv": "PNL,Loop_Date,Operou_Dia,Ativo,Gatilho_Dia,Rastreador\n1,2024-01-02,True,X,,Buy GAP\n-3,2024-01-03,1,X,,\n5,2024-01-03,False,X,,\n5,nonsense,True,X,,\n5,2024-01-04,True,NA,,\n\n2,2024-01-01,true,Y,,\n",
    "idle.csv": "Loop_Date,Operou_Dia,Ativo,Gatilho_Dia,PNL\n2024-01-02,0,X,1,1\n",
    "empty.csv": "Loop_Date,Operou_Dia,Ativo,Gatilho_Dia,PNL\n",
    "odd.csv": "Loop_Date,Ativo,Gatilho_Dia,PNL\n2024-01-02,X,1,1\n",
}


def test_every_file_and_line_is_accounted_for(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for name, text in LOGS.items():
        (tmp_path / "logs" / name).write_text(text, encoding="utf-8")
    found = {r.portfolio: r for r in backtest_folder_report(spark, str(tmp_path / "logs"), str(tmp_path / "out")).collect()}
    assert {k: tuple(r)[1:7] for k, r in found.items()} == {
        "good one.csv": ("evaluated", 6, 1, 1, 1, 3), "idle.csv": ("no trades", 1, 1, 0, 0, 0),
        "empty.csv": ("no trades", 0, 0, 0, 0, 0), "odd.csv": ("rejected", 0, 0, 0, 0, 0)}
    good = found["good one.csv"]  # 100 units each: 200, then 100, then -300
    assert (good.final_balance, good.total_pnl, good.return_pct, good.max_drawdown) == (50000, 0, 0, -300)
    assert found["idle.csv"].final_balance is None and found["odd.csv"].max_drawdown is None
    root = f"{tmp_path}/out/backtest_folder"
    assert [(r.file_name, r.reason, r.columns) for r in spark.read.parquet(f"{root}/rejected_logs").collect()] == [
        ("odd.csv", "no column Operou_Dia", ["Loop_Date", "Ativo", "Gatilho_Dia", "PNL"])]
    assert [r.Loop_Date for r in spark.read.parquet(f"{root}/lines").where("outcome = 'bad_date'").collect()] == ["nonsense"]
    assert spark.read.parquet(f"{root}/Trade_Log").count() == 3
