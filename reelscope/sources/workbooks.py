"""Read a folder of spreadsheet workbooks (.xlsx) into text rows.

Each workbook is one row of Spark's ``binaryFile`` source; a task decodes
it with the standard library (a workbook is a zip of XML parts) and emits
the first sheet's rows, with row one as the header.  The work spreads over
files: many workbooks read in parallel, while one workbook is read by one
task.  Cell values come out as text exactly as stored: shared and inline
strings, numbers as written (date cells keep their serial number), and
booleans as ``TRUE``/``FALSE``.  Missing cells are null.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes spreadsheets use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The first sheet of one workbook as lists of cell texts, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_unescape(_text_of(si)) for si in strings.iter(f"{_MAIN}si")]
        with book.open(_first_sheet_path(book)) as sheet:
            data = None
            for event, row in ET.iterparse(sheet, events=("start", "end")):
                if event == "start":
                    data = row if row.tag == f"{_MAIN}sheetData" else data
                    continue
                if row.tag != f"{_MAIN}row":
                    continue
                cells: dict[int, str | None] = {}
                for cell in row.iter(f"{_MAIN}c"):
                    kind, value = cell.get("t"), cell.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        text = _unescape(_text_of(cell))
                    elif value is None:
                        continue
                    elif kind == "s":
                        text = shared[int(value.text)]
                    elif kind == "b":
                        text = "TRUE" if value.text == "1" else "FALSE"
                    elif kind == "str":
                        text = _unescape(value.text or "")
                    else:
                        text = value.text
                    cells[_column_index(cell.get("r"))] = text
                data.clear()  # else the sheet keeps every row that was read
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            header = next(iter(sheet_rows(content)), [])
            out += [(path, i, name) for i, name in enumerate(header)]
        yield pd.DataFrame(out, columns=["path", "position", "name"])


def workbook_headers(files: DataFrame) -> DataFrame:
    """One row per (workbook, header cell): its position and text."""
    return files.select("path", "content").mapInPandas(
        _headers, "path string, position int, name string")


def read_workbooks(spark: SparkSession, folder: str, columns: list[str] | None = None,
                   chunk_rows: int = 10000) -> DataFrame:
    """Read every ``.xlsx`` file under ``folder``: first sheet, row one as header.

    Output: ``source_file``, ``row_number`` (2 for the first data row) and one
    text column per header name.  Workbooks must share their headers, in any
    column order; pass ``columns`` to skip the header pass.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    if columns is None:
        names = workbook_headers(files).groupBy("name").agg(F.min("position").alias("position"))
        columns = [r["name"] for r in names.orderBy("position", "name").collect()]
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("row_number", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    wanted = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content)
                header = next(rows, [])
                place = {name: i for i, name in enumerate(header) if name is not None}
                missing = [c for c in wanted if c not in place]
                if missing:
                    raise ValueError(f"{path}: missing header(s) {missing}")
                chunk = []
                for number, cells in enumerate(rows, start=2):
                    if not any(v is not None for v in cells):
                        continue
                    chunk.append([path, number] + [cells[place[c]] if place[c] < len(cells) else None
                                                   for c in wanted])
                    if len(chunk) >= chunk_rows:
                        yield pd.DataFrame(chunk, columns=schema.names)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=schema.names)

    return files.select("path", "content").mapInPandas(decode, schema)
