"""Laws of the correlation matrices on random data with nulls and ties."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelscope.operators.stats import correlation_matrix, spearman_matrix

COLS = ["a", "b", "c"]
value = st.one_of(st.none(), st.integers(min_value=-3, max_value=3).map(float))
frames = st.lists(st.tuples(value, value, value), min_size=0, max_size=25)


def _cells(matrix):
    return {(r["col_x"], r["col_y"]): (r["n"], r["r"]) for r in matrix.collect()}


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def _pandas_answer(rows, method):
    frame = pd.DataFrame(rows, columns=COLS, dtype=float)
    out = {}
    for x in COLS:
        for y in COLS:
            both = frame[[x, y]].dropna() if x != y else frame[[x]].dropna()
            vx = both[x]
            vy = both[y] if x != y else both[x]
            n = len(both)
            if n < 2 or vx.nunique() < 2 or vy.nunique() < 2:
                out[(x, y)] = (n, None)
                continue
            if method == "spearman":
                rx, ry = vx.rank(), vy.rank()
            else:
                rx, ry = vx, vy
            out[(x, y)] = (n, float(np.corrcoef(rx, ry)[0, 1]))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=frames)
def test_matrices_match_pandas_and_are_symmetric(spark, rows):
    df = spark.createDataFrame([(f"k{i}", *r) for i, r in enumerate(rows)], "key string, a double, b double, c double")
    for method, matrix in (("pearson", correlation_matrix(df, COLS)),
                           ("spearman", spearman_matrix(df, COLS, row_key="key"))):
        got = _cells(matrix)
        want = _pandas_answer(rows, method)
        assert len(got) == 9
        for (x, y), (n, r) in want.items():
            assert got[(x, y)][0] == n, (method, x, y)
            assert _close(got[(x, y)][1], r), (method, x, y, got[(x, y)], r)
            assert got[(x, y)] == got[(y, x)]
        for c in COLS:
            assert got[(c, c)][1] in (None, 1.0)


def test_spearman_ignores_increasing_transforms(spark):
    rng = np.random.default_rng(5)
    base = [(f"k{i}", float(a), float(b), None if i % 7 == 0 else float(c))
            for i, (a, b, c) in enumerate(rng.integers(0, 6, size=(40, 3)))]
    df = spark.createDataFrame(base, "key string, a double, b double, c double")
    moved = df.selectExpr("key", "exp(a) AS a", "b * 10 + 3 AS b", "c * c * c AS c")
    one, two = _cells(spearman_matrix(df, COLS, "key")), _cells(spearman_matrix(moved, COLS, "key"))
    for cell, (n, r) in one.items():
        assert two[cell][0] == n and _close(two[cell][1], r) or math.isclose(two[cell][1], r, rel_tol=1e-12)


def test_constant_and_empty_columns_give_null(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0, None), ("y", 1.0, 3.0, None), ("z", 1.0, 5.0, None)],
                               "key string, a double, b double, c double")
    cells = _cells(correlation_matrix(df, COLS))
    assert cells[("a", "b")] == (3, None)
    assert cells[("c", "c")] == (0, None)
    assert cells[("b", "b")] == (3, 1.0)
    assert _cells(spearman_matrix(df, COLS, "key"))[("a", "b")] == (3, None)


@pytest.mark.parametrize("listwise", [False, True])
def test_listwise_uses_common_rows(spark, listwise):
    df = spark.createDataFrame([("p", 1.0, 2.0, 1.0), ("q", 2.0, None, 3.0), ("r", 3.0, 5.0, 2.0),
                                ("s", 4.0, 4.0, None)], "key string, a double, b double, c double")
    cells = _cells(correlation_matrix(df, COLS, listwise=listwise))
    assert cells[("a", "a")][0] == (2 if listwise else 4)
