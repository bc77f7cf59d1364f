"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from reelscope.sources.staging import RAW_TABLES


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        return value.strftime("%Y-%m-%d")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def _sort_key(value):
    if isinstance(value, float):
        return (False, f"{value:.8g}")
    return (value is None, str(value))


def rows_of(frame: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v, digits)
                         if not isinstance(v, (list, tuple)) else v for v in rec))
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _same_value(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=10.0 ** -digits)
    return a == b


def assert_same(result: DataFrame, source_dir: str, sql: str, digits: int = 6) -> None:
    """Assert equal columns and equal rows as multisets.

    Doubles are rounded to ``digits`` places and then compared with a
    relative tolerance of 1e-12, since two engines may sum in different
    orders and differ in the last bits of large values.
    """
    expected = duckdb_result(source_dir, sql)
    actual = result.toPandas()
    assert list(actual.columns) == list(expected.columns)
    got, want = rows_of(actual, digits), rows_of(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same_value(x, y, digits) for x, y in zip(g, w)), f"{g} != {w}"
