"""Readers and writers: staging CSV, clean CSV and workbooks (all rows made up for the test)."""

from __future__ import annotations

import os
import zipfile

import pytest

from reelscope.sources.csv_files import read_raw_csv, require_well_formed, write_clean_csv, write_staging_csv
from reelscope.sources.workbooks import read_workbooks, sheet_rows

COLUMNS = ("a", "b", "c")


def test_staging_csv_round_trip_keeps_nulls_empties_and_line_breaks(spark, tmp_path):
    rows = [("x", None, ""), ("quote \" and 'tick' inside", "line\r\nbreak", " padded "), ("a,b", "|pipe|", "Zoë")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    folder = str(tmp_path / "staged")
    write_staging_csv(df.repartition(2), folder)
    back = require_well_formed(read_raw_csv(spark, folder, COLUMNS), COLUMNS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_rows_with_the_wrong_field_count_are_rejected(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "part.csv").write_text('"1","2","3"\n"1","2"\n"1","2","3","4"\n', encoding="utf-8")
    with pytest.raises(ValueError):
        require_well_formed(read_raw_csv(spark, str(folder), COLUMNS), COLUMNS)


def test_clean_csv_writes_null_marker_and_header(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("  spaced ", "x")], "title string, note string")
    folder = str(tmp_path / "clean")
    write_clean_csv(df.coalesce(1), folder)
    (part,) = [f for f in os.listdir(folder) if f.endswith(".csv")]
    lines = open(os.path.join(folder, part), encoding="utf-8").read().splitlines()
    assert lines[0] == "title,note"
    assert "a,NULL" in lines and "  spaced ,x" in lines


def _workbook(path, rows):
    cells = []
    for r, values in enumerate(rows, start=1):
        row = "".join(
            f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
            for c, v in enumerate(values) if v is not None)
        cells.append(f'<row r="{r}">{row}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(cells) + "</sheetData></worksheet>")
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml",
                      '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                      '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", sheet)


def test_workbooks_read_first_sheet_with_header(spark, tmp_path):
    _workbook(tmp_path / "one.xlsx", [["title", "dateP"], ["Alpha", "10/01/2020"], [None, "x_x000D_y"]])
    _workbook(tmp_path / "two.xlsx", [["dateP", "title"], ["2020-02-05", "Beta"]])
    assert list(sheet_rows((tmp_path / "one.xlsx").read_bytes()))[2] == [None, "x\ry"]
    rows = read_workbooks(spark, str(tmp_path)).select("title", "dateP").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("Alpha", "10/01/2020"), (None, "x\ry"),
                                                        ("Beta", "2020-02-05")], key=str)
