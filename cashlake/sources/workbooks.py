"""Landed spreadsheet exports (``.xlsx``), read into the columns of the CSV exports.

A workbook is one row of raw bytes (``object_id``, ``content``) and is opened inside a task. Its
first sheet, in the order of the workbook rather than of the file's parts, holds the ledger lines
under the portal's headers. Number cells are written as the portal writes them in CSV files, so
that the same parsers read both: dates as ``dd/MM/yyyy``, amounts as ``1.234,56``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from cashlake.sources.exports import EXPORT_HEADERS, LEDGER_COLUMNS, spread_files

RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
#: What a file that is no readable workbook raises.
BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, ArithmeticError, EOFError,
          NotImplementedError)


def _text(item: ElementTree.Element) -> str:
    """The text of a string item, plain or in formatted runs, without reading aids."""
    text = "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.findall(path))
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _number(value: str, column: str) -> str:
    """A number cell as the portal writes it in the CSV column."""
    number = Decimal(value)
    if column == "data_texto":
        # Day 60 of the 1900 date system is a 29 February that there never was.
        start = datetime(1899, 12, 31 if number < 60 else 30)
        moment = start + timedelta(seconds=round(number * 86_400))
        return moment.strftime("%d/%m/%Y %H:%M:%S" if number % 1 else "%d/%m/%Y")
    if column == "valor_texto":
        return f"{number:,.2f}".translate(str.maketrans(",.", ".,"))
    return f"{number.normalize():f}"


def _column_index(reference: str) -> int:
    """Position from 0 of a cell such as ``AB12``."""
    index = 0
    for letter in reference.rstrip("0123456789"):
        index = 26 * index + ord(letter) - 64
    return index - 1


def _first_sheet(book: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    parts = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    return posixpath.normpath(posixpath.join("/xl", parts[sheet.get(RELATION)])).lstrip("/")


def workbook_lines(content: bytes) -> list[dict[str, str]]:
    """The ledger lines of a workbook's first sheet, as text by ledger column. Empty rows are
    skipped, and empty cells and columns without a known header left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = [_text(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("{*}si")]
        rows = ElementTree.fromstring(book.read(_first_sheet(book))).iterfind("{*}sheetData/{*}row")
        columns: dict[int, str] | None = None
        lines = []
        for row in rows:
            cells, at = {}, -1
            for cell in row.iterfind("{*}c"):
                at = _column_index(cell.get("r")) if cell.get("r") else at + 1
                kind, value = cell.get("t", "n"), cell.findtext("{*}v") or ""
                if kind == "inlineStr":
                    value = _text(cell.find("{*}is"))
                elif kind == "s":
                    value = strings[int(value)]
                elif kind == "n" and value and columns:
                    value = _number(value, columns.get(at, ""))
                if value:
                    cells[at] = value
            if cells and columns is None:
                columns = {k: EXPORT_HEADERS[name] for k, name in cells.items() if name in EXPORT_HEADERS}
            elif cells:
                lines.append({columns[k]: value for k, value in cells.items() if k in columns})
        return lines


def read_workbooks(contents: DataFrame) -> DataFrame:
    """Every ledger line of every workbook: ``object_id``, ``linha`` (from 1 among the file's lines)
    and the ledger columns as text, null where empty. A file that can't be opened has one row
    whose ``linha`` is null, so that it isn't lost from sight."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for object_id, content in zip(*(batch.column(k) for k in range(2))):
                try:
                    lines = [{"linha": k, **line} for k, line in enumerate(workbook_lines(content.as_py() or b""), 1)]
                except BROKEN:
                    lines = [{"linha": None}]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([object_id.as_py()] * len(lines), pa.int64()), pa.array([x["linha"] for x in lines], pa.int64()),
                     *(pa.array([x.get(c) for x in lines], pa.string()) for c in LEDGER_COLUMNS)],
                    ["object_id", "linha", *LEDGER_COLUMNS])

    kinds = ", ".join(f"{c} string" for c in LEDGER_COLUMNS)
    files = contents.select("object_id", "content")
    return spread_files(files, files).mapInArrow(read, f"object_id long, linha long, {kinds}")
