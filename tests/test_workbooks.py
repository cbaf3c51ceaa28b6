"""Sheet admission under each profile, header matching, and decoding real .xlsx bytes."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from brokerlens.plans import payouts
from brokerlens.sources import workbooks as wb
from brokerlens.sources.xlsx import decode_workbook, read_workbook_files
from fixtures import write_tables

FULL = [" Chave", "AssessorReal ", "Pix_Assessor", "Cliente", "Conta", "Ativo", "Categoria", "Tipo Receita",
        "Código/CNPJ", "Valor Liquido", "Comissão", "Imposto", "Lucro_Empresa", "Chave_Interna",
        "Data Receita", "Observacao"]
FULL_ROW = ["01_2024", "A1", "10.5", "C1", "K1", "T1", "Funds", "Fee", "R1", "1.234,56", "7", "0.5", "3",
            "I1", "2024-01-05", "note"]


def sheet(file, name, index, header, rows):
    out = [(file, name, index, 0, header, None)]
    out += [(file, name, index, i + 1, r, None) for i, r in enumerate(rows)]
    return out


STAGED = (
    sheet("book.xlsx", "Full", 0, FULL, [FULL_ROW, FULL_ROW])
    + sheet("book.xlsx", "Minimal", 1, ["Chave", "AssessorReal", "Pix_Assessor"], [["02_2024", "A2", "n/d"]])
    + sheet("book.xlsx", "Clients", 2, ["Cliente", "Pix_Assessor"], [["C9", "4"]])
    + sheet("book.xlsx", "House", 3, ["Chave", "Lucro_Empresa"], [["03_2024", "-2.5"]])
    + sheet("book.xlsx", "HeaderOnly", 4, FULL, [])
    + sheet("book.xlsx", "Notes", 5, ["Data", "Comentario"], [["x", "y"]])
    + [("book.xlsx", "Broken", 6, None, None, "unreadable sheet"),
       ("empty.xlsx", None, None, None, None, "empty file"),
       ("junk.xlsx", None, None, None, None, "not a zip archive")]
)

EXPECTED = {  # sheet -> (multi_sheet, standard_narrow, profit_only) reasons; None means accepted
    "Full": (None, None, None),
    "Minimal": (None, "missing columns", "missing columns"),
    "Clients": ("missing columns", None, "missing columns"),
    "House": ("missing columns", "missing columns", None),
    "HeaderOnly": ("empty", None, None),
    "Notes": ("missing columns", "missing columns", "missing columns"),
    "Broken": ("read error", "read error", "read error"),
}


@pytest.fixture(scope="module")
def book_dir(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "golden_books"), workbooks=STAGED)


def test_sheet_admission(spark, book_dir):
    audit = payouts.sheet_audit(spark, book_dir).collect()
    profiles = ("multi_sheet", "standard_narrow", "profit_only")
    got = {}
    for r in audit:
        if r.sheet_name in EXPECTED:
            got.setdefault(r.sheet_name, [None] * 3)[profiles.index(r.profile)] = r.reason
    assert {k: tuple(v) for k, v in got.items()} == EXPECTED
    files = {(r.file_name, r.profile): r for r in audit if r.sheet_index is None}
    assert files[("empty.xlsx", "multi_sheet")].reason == "read error"
    assert files[("junk.xlsx", "profit_only")].accepted_in_file is False
    minimal = [r for r in audit if r.sheet_name == "Minimal" and r.profile == "standard_narrow"][0]
    assert minimal.missing == ["Cliente"]


def test_payout_ledger_matches_trimmed_headers(spark, book_dir):
    rows = payouts.payout_rows(spark, book_dir).orderBy("distributor", "row_index").collect()
    assert [(r.distributor, r.row_index) for r in rows] == [("Full", 1), ("Full", 2), ("Minimal", 1)]
    full = rows[0]
    assert (full.period_key, full.advisor, float(full.advisor_payout)) == ("01_2024", "A1", 10.5)
    assert full.net_of_tax is None and float(full.commission) == 7 and full.revenue_type == "Fee"
    assert rows[2].advisor_payout is None


def test_converters_respect_exact_names(spark, book_dir):
    narrow = payouts.convert_narrow_workbooks(spark, book_dir).collect()
    assert sorted({r.Distribuidor for r in narrow}) == ["Clients", "Full"]
    full = [r for r in narrow if r.Distribuidor == "Full"][0]
    assert full.Comissao is None and full.Data_Receita is None
    assert full.VALOR_LIQUIDO_IR == "1.234,56" and full.Tipo_Receita == "Fee"


def test_bom_csv_export(spark, book_dir, scratch):
    payouts.convert_wide_extracts(spark, book_dir)
    root = os.path.join(scratch, "out", "convert_wide", "csv", "file_name=book.xlsx")
    parts = sorted(p for p in os.listdir(root) if p.endswith(".csv"))
    with open(os.path.join(root, parts[0]), "rb") as fh:
        head = fh.read(64)
    assert head.startswith("﻿Data_Receita,Conta".encode("utf-8"))


def xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook with inline-string cells, built for the test."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = list(sheets)
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(names)))
            + "</Relationships>")
        for i, n in enumerate(names):
            rows = []
            for r, cells in enumerate(sheets[n]):
                cs = "".join(
                    f'<c r="{chr(65 + j)}{r + 1}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str)
                    else (f'<c r="{chr(65 + j)}{r + 1}"><v>{v}</v></c>' if v is not None else "")
                    for j, v in enumerate(cells))
                rows.append(f'<row r="{r + 1}">{cs}</row>')
            zf.writestr(f"xl/worksheets/s{i + 1}.xml",
                        f'<worksheet xmlns="{ns}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_decode_workbook_bytes():
    data = xlsx({"Dist A": [["Chave", "Pix_Assessor", "Obs"], ["01_2024", 12.5, None], ["02_2024", None, "x"]],
                 "Empty": []})
    rows = list(decode_workbook("f.xlsx", data))
    assert rows[0] == ("f.xlsx", "Dist A", 0, 0, ["Chave", "Pix_Assessor", "Obs"], None)
    assert rows[1] == ("f.xlsx", "Dist A", 0, 1, ["01_2024", "12.5", None], None)
    assert rows[2] == ("f.xlsx", "Dist A", 0, 2, ["02_2024", None, "x"], None)
    assert rows[3] == ("f.xlsx", "Empty", 1, 0, [], None)
    assert list(decode_workbook("e.xlsx", b"")) == [("e.xlsx", None, None, None, None, "empty file")]
    assert list(decode_workbook("j.xlsx", b"junk"))[0][-1] == "not a zip archive"


def test_read_workbook_files_in_spark(spark, scratch):
    folder = os.path.join(scratch, "xlsx_in")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(xlsx({"S": [["Chave", "AssessorReal", "Pix_Assessor"], ["01_2024", "A", "1.5"]]}))
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(b"")
    staged = read_workbook_files(spark, folder)
    got = sorted((r.file_name, r.row_index, r.read_error) for r in staged.collect())
    assert got == [("a.xlsx", 0, None), ("a.xlsx", 1, None), ("b.xlsx", None, "empty file")]
    ledger = wb.payout_ledger(staged).collect()
    assert [(r.advisor, float(r.advisor_payout)) for r in ledger] == [("A", 1.5)]
