"""Files that are named oddly, disagree, or are broken."""

from __future__ import annotations

import io
import zipfile

from brokerlens.sources.backtests import read_backtest_csv
from brokerlens.sources.xlsx import decode_workbook


def test_log_names_keep_spaces_and_plus_signs(spark, tmp_path):
    (tmp_path / "my log+1.csv").write_text("Ativo,PNL\nA,1\nB,2\n")
    rows = read_backtest_csv(spark, str(tmp_path)).collect()
    assert {(r.file_name, r.line_no, r.Ativo) for r in rows} == {("my log+1.csv", 1, "A"), ("my log+1.csv", 2, "B")}


def test_each_log_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Ativo,PNL,Operou_Dia\nA,1,True\n")
    (tmp_path / "b.csv").write_bytes('\ufeffObs,PNL,Operou_Dia,Ativo\r\n\r\n"x, ""y""", 2,NA,"B, ""b"""\r\nz,3,\r\n'.encode())
    (tmp_path / "c.csv").write_text("PNL,Ativo\n4,C\n")
    (tmp_path / "d.csv").write_text("PNL,Operou_Dia\n")
    rows = read_backtest_csv(spark, str(tmp_path), required=["Operou_Dia"]).collect()
    assert sorted((r.file_name, r.line_no, r.Ativo, r.PNL, r.Operou_Dia, r.Alvo) for r in rows) == [
        ("a.csv", 1, "A", "1", "True", None), ("b.csv", 1, 'B, "b"', " 2", "NA", None), ("b.csv", 2, None, "3", None, None)]


def test_broken_archive_gives_a_marker_row():
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", "<workbook>" + "<a/>" * 500 + "</workbook>")
    data = bytearray(held.getvalue())  # corrupted on purpose: the compressed stream makes no sense
    data[45:60] = b"\xff" * 15
    rows = [*decode_workbook("w.xlsx", bytes(data))]
    assert len(rows) == 1 and rows[0][0] == "w.xlsx" and rows[0][5]
