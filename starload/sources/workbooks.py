"""Exchange-rate workbooks (``.xlsx``) decoded on the executors.

Spark has no spreadsheet source, and a workbook is a zip of XML parts, so
each file is read with the ``binaryFile`` source and decoded by a small
per-file function in ``mapInPandas``: one task per workbook, many workbooks
in parallel, nothing sent to the driver. The decoder reads cell values only:
shared strings, inline strings, formula strings and numbers (kept as their
stored text, so a date stored as a day serial arrives as e.g. ``45293``).

A workbook counts days either from 1899-12-30 or, in the 1904 date system,
from 1904-01-01. Each file says which; ``read_rate_workbooks`` restates its
date numbers in the first system, ``read_typed_rate_cells`` returns the flag.

Only the sheet with the requested name is read. Its first row is the header;
the date and rate columns are found after trimming and lower-casing header
names, and a workbook lacking either fails the job naming both.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starload.session import ship_package

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

OUTPUT_SCHEMA = "workbook string, row_no int, Fecha string, TipoCambio_USD_CRC string"
TYPED_SCHEMA = (
    "workbook string, row_no int, date1904 boolean, FechaNumber string, FechaText string, RateNumber string, RateText string"
)
REQUIRED = ("Fecha", "TipoCambio_USD_CRC")
DAYS_TO_1904 = 1462  # from 1899-12-30 to 1904-01-01


class WorkbookHeaderError(ValueError):
    """The sheet lacks a required column."""


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in root.iter(f"{MAIN}si")]


def _sheet_path(z: zipfile.ZipFile, sheet_name: str) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(f"{MAIN}sheet"):
        if s.get("name") == sheet_name:
            rid = s.get(f"{REL}id")
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def uses_1904_dates(content: bytes) -> bool:
    """Whether the workbook counts days from 1904-01-01."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        properties = ET.fromstring(z.read("xl/workbook.xml")).find(f"{MAIN}workbookPr")
    return properties is not None and properties.get("date1904", "0").lower() in ("1", "true", "on")


class Number(str):
    """The stored text of a number cell."""


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find(f"{MAIN}is")
        return None if is_ is None else "".join(t.text or "" for t in is_.iter(f"{MAIN}t"))
    v = c.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return Number(v.text) if kind in (None, "n") else v.text


def sheet_rows(content: bytes, sheet_name: str = "Sheet1") -> list[tuple[int, dict[int, str | None]]]:
    """``(row number, {column index: text})`` for every row of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path = _sheet_path(z, sheet_name)
        if path is None:
            return []
        shared = _shared_strings(z)
        rows = []
        for _, el in ET.iterparse(io.BytesIO(z.read(path)), events=("end",)):
            if el.tag == f"{MAIN}row":
                cells = {}
                for c in el.iter(f"{MAIN}c"):
                    cells[_column_index(c.get("r"))] = _cell_text(c, shared)
                rows.append((int(el.get("r")), cells))
                el.clear()
        return rows


def rate_cells(name: str, content: bytes, sheet_name: str = "Sheet1") -> list[tuple[int, str | None, str | None]]:
    """Row number, date cell and rate cell of every row below the header."""
    rows = sheet_rows(content, sheet_name)
    if not rows:
        raise WorkbookHeaderError(
            f"{name}: no sheet {sheet_name!r} with the columns 'Fecha' and 'TipoCambio_USD_CRC'"
        )
    header = {}
    for idx, text in rows[0][1].items():
        if text is not None:
            header[text.strip().lower()] = idx
    wanted = [header.get(r.lower()) for r in REQUIRED]
    if any(w is None for w in wanted):
        raise WorkbookHeaderError(f"{name}: the sheet must have the columns 'Fecha' and 'TipoCambio_USD_CRC'")
    return [(row_no, cells.get(wanted[0]), cells.get(wanted[1])) for row_no, cells in rows[1:]]


def decode_rate_workbook(name: str, content: bytes, sheet_name: str = "Sheet1") -> list[tuple]:
    """Rows ``(workbook, row_no, Fecha, TipoCambio_USD_CRC)`` of one workbook, all as text."""
    shift = DAYS_TO_1904 if uses_1904_dates(content) else 0

    def in_days(date: str | None) -> str | None:
        if shift and isinstance(date, Number):
            days = Decimal(date) + shift
            return str(int(days)) if days == int(days) else str(days)
        return date

    return [(name, row_no, in_days(date), rate) for row_no, date, rate in rate_cells(name, content, sheet_name)]


def decode_typed_cells(name: str, content: bytes, sheet_name: str = "Sheet1") -> list[tuple]:
    """Rows of ``TYPED_SCHEMA``: each cell as number or as text, as the file stores it."""
    date1904 = uses_1904_dates(content)

    def apart(cell: str | None) -> tuple[str | None, str | None]:
        return (str(cell), None) if isinstance(cell, Number) else (None, cell)

    return [(name, row_no, date1904, *apart(date), *apart(rate)) for row_no, date, rate in rate_cells(name, content, sheet_name)]


def _decode_files(files: DataFrame, decode_file: Callable[[str, bytes, str], list[tuple]], sheet_name: str, schema: str) -> DataFrame:
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                out.extend(decode_file(posixpath.basename(path), bytes(content), sheet_name))
            yield pd.DataFrame(out, columns=names).astype({"row_no": "Int32"})

    return files.mapInPandas(decode, schema)


def _workbook_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    # A binaryFile partition holds at most spark.sql.files.maxPartitionBytes of
    # file content, which bounds what one task decodes at a time.
    ship_package(spark)
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")


def read_rate_workbooks(spark: SparkSession, path: str, sheet_name: str = "Sheet1", pattern: str = "*.xlsx") -> DataFrame:
    """Read every workbook under ``path`` into text rows of the named sheet."""
    return _decode_files(_workbook_files(spark, path, pattern), decode_rate_workbook, sheet_name, OUTPUT_SCHEMA)


def read_typed_rate_cells(spark: SparkSession, path: str, sheet_name: str = "Sheet1", pattern: str = "*.xlsx") -> DataFrame:
    """Read every workbook under ``path`` keeping number and text cells apart, with each file's date system."""
    return _decode_files(_workbook_files(spark, path, pattern), decode_typed_cells, sheet_name, TYPED_SCHEMA)
