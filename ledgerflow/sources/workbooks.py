"""Bank statements uploaded as ``.xlsx`` workbooks, read in bulk into raw cell rows.

A statement workbook's first sheet has 19 preamble rows and a header on row
20; data starts on row 21 with six positional columns (transaction date,
value date, description, reference, debit, credit). Later columns are
ignored. Spark has no Excel source, so files are read with the binary file
source and decoded on the executors: an ``.xlsx`` file is a zip of XML parts,
read with the standard library, one file at a time. A corrupt file, or one
whose sheet has fewer than six columns, yields one error row and no cells.

Files are expected under ``username=<user>/`` folders, as a partitioned
upload area would store them.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import urllib.parse
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_DATA_ROW = 21
CELL_COLUMNS = 6
# Columns whose numeric cells are Excel date serials (transaction and value date).
DATE_COLUMNS = (1, 2)
EXCEL_EPOCH = dt.datetime(1899, 12, 30)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

# The fixed schema of Spark's binary file source (streams must declare it).
BINARY_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

CELL_ROWS = T.StructType(
    [
        T.StructField("username", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
        *[T.StructField(f"c{i}", T.StringType(), True) for i in range(1, CELL_COLUMNS + 1)],
        T.StructField("error", T.StringType(), True),
    ]
)


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheet files use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_unescape(_text_of(si)) for si in root.iter(f"{_MAIN}si")]


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = next(workbook.iter(f"{_MAIN}sheet"))
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _serial_to_text(value: str) -> str:
    serial = float(value)
    moment = EXCEL_EPOCH + dt.timedelta(days=serial)
    if serial == int(serial):
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(cell, column: int, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _unescape(_text_of(inline))
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    raw = value.text
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind in ("str", "e"):
        return _unescape(raw)
    if column in DATE_COLUMNS:
        return _serial_to_text(raw)
    return raw


def read_workbook_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(sheet row, first six cells) for each data row of the first sheet.

    Raises ``ValueError`` for a file that is not a readable workbook or whose
    sheet has fewer than six columns.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        shared = _shared_strings(archive)
        sheet = archive.read(_first_sheet_path(archive))
    except (zipfile.BadZipFile, KeyError, StopIteration, ElementTree.ParseError) as exc:
        raise ValueError(f"unreadable workbook: {exc}") from exc
    widest = row_no = 0
    rows: list[tuple[int, list[str | None]]] = []
    for _, element in ElementTree.iterparse(io.BytesIO(sheet)):
        if element.tag != f"{_MAIN}row":
            continue
        # A row without a stated number follows the one before it.
        row_no = int(element.get("r", row_no + 1))
        cells: list[str | None] = [None] * CELL_COLUMNS
        for position, cell in enumerate(element.iter(f"{_MAIN}c"), start=1):
            ref = _CELL_REF.match(cell.get("r", ""))
            column = _column_index(ref.group(1)) if ref else position
            widest = max(widest, column)
            if column <= CELL_COLUMNS and row_no >= FIRST_DATA_ROW:
                cells[column - 1] = _cell_text(cell, column, shared)
        if row_no >= FIRST_DATA_ROW and any(c is not None for c in cells):
            rows.append((row_no, cells))
        element.clear()
    if widest < CELL_COLUMNS:
        raise ValueError(f"sheet has {widest} columns, fewer than {CELL_COLUMNS}")
    return rows


def owner_and_file(path: str) -> tuple[str | None, str]:
    """The user of a ``username=<user>/`` folder (percent-escapes decoded) and the file name."""
    parts = path.split("/")
    user = None
    for part in parts[:-1]:
        if part.startswith("username="):
            user = urllib.parse.unquote(part[len("username="):])
    return user, parts[-1]


def _cell_rows(user: str | None, name: str, content: bytes) -> pd.DataFrame:
    try:
        rows = [(user, name, row_no, *cells, None) for row_no, cells in read_workbook_rows(bytes(content))]
    except Exception as exc:
        # Damaged files fail in many ways; each costs its own rows, never the job.
        rows = [(user, name, None, *([None] * CELL_COLUMNS), f"{type(exc).__name__}: {exc}")]
    return pd.DataFrame(rows, columns=CELL_ROWS.fieldNames())


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield _cell_rows(*owner_and_file(path), content)


def _decode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for user, name, content in zip(batch["username"], batch["source_file"], batch["content"]):
            yield _cell_rows(user, name, content)


def decode_workbook_files(files: DataFrame) -> DataFrame:
    """Decode ``path, content`` rows (binary file source, batch or stream) into cell rows."""
    # Ship the decoder by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInPandas(_decode_files, schema=CELL_ROWS)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode a table of uploads (``username, source_file, content``) into cell rows.

    An upload sent twice counts once. Its cells are compared, not its content, so
    that whole workbooks are never shuffled.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    uploads = workbooks.select("username", "source_file", "content")
    return uploads.mapInPandas(_decode_rows, schema=CELL_ROWS).distinct()


def statement_lines_from_cells(cells: DataFrame) -> DataFrame:
    """Readable workbook rows in the statement_lines layout (error rows left out)."""
    return cells.where(F.col("error").isNull()).select(
        "username", "source_file", "row_no", *[f"c{i}" for i in range(1, CELL_COLUMNS + 1)]
    )


def scan_statement_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cell rows of every ``.xlsx`` file under ``folder``, plus one error row per unreadable file.

    Columns: username, source_file, row_no, c1..c6 (text as shown in the
    sheet; date serials in the first two columns become ISO dates) and error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return decode_workbook_files(files)
