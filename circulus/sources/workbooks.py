"""Spreadsheet workbooks (.xlsx) as long cell rows ``(file, sheet, row, col, value)``.

Counting sheets (one per day, the sheet name being the date) arrive as a
folder of workbooks.  The ``binaryFile`` source lists them and packs them into
tasks by size, and each task decodes its files with the standard library: a
workbook is a zip of XML parts (the sheet list, shared strings and one part
per sheet).  Values come back as the text shown in the cell: numbers as
written in the file, shared and inline strings as text, booleans as
``TRUE``/``FALSE``; empty cells are absent.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "file string, sheet string, row int, col string, value string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _text(el) -> str:
    """Text of a string item: plain ``t`` or the runs of rich text."""
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _column_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        t = target[s.get(f"{_REL}id")]
        part = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), part))
    return out


def workbook_cells(content: bytes) -> Iterator[tuple[str, int, str, str]]:
    """``(sheet, row, col, value)`` of every non-empty cell of one workbook."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml"))
                  .iter(f"{_MAIN}si")]
    for name, part in _sheets(book):
        with book.open(part) as stream:
            row_no, col_no = 0, 0
            for event, el in ET.iterparse(stream, events=("start", "end")):
                if el.tag == f"{_MAIN}row":
                    if event == "start":
                        row_no = int(el.get("r")) if el.get("r") else row_no + 1
                        col_no = 0
                    else:
                        el.clear()
                    continue
                if el.tag != f"{_MAIN}c" or event != "end":
                    continue
                ref = _REF.match(el.get("r") or "")
                if ref:
                    col, row_no = ref.group(1), int(ref.group(2))
                    col_no = sum((ord(ch) - 64) * 26 ** i for i, ch in enumerate(reversed(col)))
                else:
                    col_no += 1
                    col = _column_letters(col_no)
                kind = el.get("t", "n")
                v = el.findtext(f"{_MAIN}v")
                if kind == "s" and v is not None:
                    value = shared[int(v)]
                elif kind == "inlineStr":
                    is_ = el.find(f"{_MAIN}is")
                    value = _text(is_) if is_ is not None else None
                elif kind == "b" and v is not None:
                    value = "TRUE" if v == "1" else "FALSE"
                else:
                    value = v
                if value is not None:
                    yield name, row_no, col, value


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cells = list(workbook_cells(bytes(content)))
            if cells:
                out = pd.DataFrame(cells, columns=["sheet", "row", "col", "value"])
                out.insert(0, "file", posixpath.basename(path))
                yield out


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every cell of workbooks that a table holds as ``path`` and ``content``; ``file`` is the last part of the path."""
    return files.select("path", "content").mapInPandas(_decode, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every cell of the workbooks under ``path`` (searched recursively)."""
    return decode_workbooks(spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                            .option("recursiveFileLookup", "true").load(path))
