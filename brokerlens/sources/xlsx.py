"""Decode uploaded ``.xlsx`` workbooks into staged sheet rows, in parallel by file.

Files are listed with Spark's ``binaryFile`` source and decoded in ``mapInPandas``
tasks with the standard library only (``zipfile`` and an incremental XML parse), so
no spreadsheet package is needed on the executors. A workbook cannot be split, so
the unit of parallelism is the file; rows are emitted in chunks, never as one
whole-file frame. Only values are read: shared and inline strings, numbers,
booleans and cached formula results. Admission, header matching and typing happen
afterwards in Spark (:mod:`brokerlens.sources.workbooks`).

Output rows are ``(file_name, sheet_name, sheet_index, row_index, cells, read_error)``;
an empty or non-zip file gives one row with a null sheet, and a sheet whose XML
cannot be read gives one row with null ``row_index`` and ``cells``.
"""

from __future__ import annotations

import fnmatch
import functools
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import ship_package

STAGED_SCHEMA = ("file_name string, sheet_name string, sheet_index int, row_index bigint, "
                 "cells array<string>, read_error string")
STAGED_COLUMNS = ("file_name", "sheet_name", "sheet_index", "row_index", "cells", "read_error")

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

EMPTY_FILE = "empty file"
NOT_A_ZIP = "not a zip archive"
UNREADABLE_SHEET = "unreadable sheet"

CHUNK_ROWS = 5000

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


DIMENSION, ROW, CELL, VALUE, INLINE, ITEM, TEXT, PHONETIC = map(_q, ("dimension", "row", "c", "v", "is", "si", "t", "rPh"))


@functools.cache
def column_index(letters: str) -> int:
    """Zero-based column of spreadsheet column letters: A → 0, Z → 25, AA → 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Concatenated text of the ``t`` runs of a string item, skipping phonetic hints."""
    if len(elem) == 1 and elem[0].tag == TEXT and not len(elem[0]):
        return elem[0].text or ""
    parts = []
    for node in elem.iter():
        if node.tag == PHONETIC:
            continue
        if node.tag == TEXT and node.text:
            parts.append(node.text)
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, elem in ET.iterparse(data, events=("end",)):
        if elem.tag == ITEM:
            out.append(_text_of(elem))
            elem.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        targets[rel.get("Id")] = path
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    out = []
    for sheet in book.iter(_q("sheet")):
        out.append((sheet.get("name"), targets.get(sheet.get(f"{{{REL_NS}}}id"), "")))
    return out


def _cell_value(c, shared: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(INLINE)
        return _text_of(node) if node is not None else None
    v = c[0] if len(c) and c[0].tag == VALUE else c.find(VALUE)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return v.text


def _dimension_width(ref: str | None) -> int | None:
    if not ref:
        return None
    last = ref.split(":")[-1]
    m = _CELL_REF.match(last)
    return column_index(m.group(1)) + 1 if m else None


def sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list]]:
    """(row_index, cells) of one sheet part; rows are padded to the sheet's width.

    An empty sheet yields its header row 0 with no cells.
    """
    width = None
    seen = False
    next_row = 0
    with zf.open(part) as data:
        for _, elem in ET.iterparse(data, events=("end",)):
            tag = elem.tag
            if tag == VALUE or tag == CELL:
                continue
            if tag == DIMENSION:
                width = _dimension_width(elem.get("ref"))
            elif tag == ROW:
                r = elem.get("r")
                row_index = int(r) - 1 if r else next_row
                next_row = row_index + 1
                cells: list = []
                col = 0
                for c in elem.findall(CELL):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = column_index(m.group(1)) if m else col
                    while len(cells) < col:
                        cells.append(None)
                    cells.append(_cell_value(c, shared))
                    col += 1
                if width is None and row_index == 0:
                    width = len(cells)
                if width is not None and len(cells) < width and cells:
                    cells.extend([None] * (width - len(cells)))
                elif width is not None and not cells:
                    cells = [None] * width
                seen = True
                yield row_index, cells
                elem.clear()
    if not seen:
        yield 0, []


#: What broken, cut-off and encrypted archives raise.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, KeyError, ET.ParseError)


def decode_workbook(file_name: str, content: bytes | None) -> Iterator[tuple]:
    """Staged rows of one workbook file, sheet by sheet, as tuples in STAGED_COLUMNS order."""
    if not content:
        yield (file_name, None, None, None, None, EMPTY_FILE)
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets = _sheets(zf)
        shared = _shared_strings(zf)
    except DAMAGED:
        yield (file_name, None, None, None, None, NOT_A_ZIP)
        return
    for index, (name, part) in enumerate(sheets):
        try:
            rows = list(sheet_rows(zf, part, shared)) if part else None
        except (*DAMAGED, ValueError, IndexError):
            rows = None
        if rows is None:
            yield (file_name, name, index, None, None, UNREADABLE_SHEET)
            continue
        for row_index, cells in rows:
            yield (file_name, name, index, row_index, cells, None)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_name, content in zip(pdf["file_name"], pdf["content"]):
            chunk = []
            for row in decode_workbook(file_name, content):
                chunk.append(row)
                if len(chunk) >= CHUNK_ROWS:
                    yield pd.DataFrame(chunk, columns=list(STAGED_COLUMNS))
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=list(STAGED_COLUMNS))


def zero_length_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> list[str]:
    """Names of the empty files under ``folder``, which Spark's file scans skip.

    Lists file metadata only, through the cluster's Hadoop file system.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    files = fs.listFiles(root, True)
    names = []
    while files.hasNext():
        status = files.next()
        if status.getLen() == 0 and fnmatch.fnmatch(name := status.getPath().getName(), pattern):
            names.append(name)
    return sorted(names)


def read_workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Staged rows of every workbook under ``folder`` whose name matches ``pattern``.

    Each file is decoded whole by one task. The scan deals files to tasks by their sizes, so
    small ones share a task and a large one has its own. Empty files, which the scan skips,
    get their marker row from the listing.
    """
    import brokerlens

    ship_package(spark, brokerlens)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", True).load(folder))
    files = listing.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    staged = files.mapInPandas(_decode_batches, STAGED_SCHEMA).select(*STAGED_COLUMNS)
    empty = [(name, None, None, None, None, EMPTY_FILE) for name in zero_length_files(spark, folder, pattern)]
    if empty:
        staged = staged.unionByName(spark.createDataFrame(empty, STAGED_SCHEMA))
    return staged
