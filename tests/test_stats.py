"""Statistics against values worked out independently with NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from reelscope.functions.distributions import correlation_p, t_quantile
from reelscope.operators.stats import (
    correlation_matrix, correlation_tests, fit_ols, ols_diagnostics, partial_correlations,
    spearman_matrix, trend_lines,
)

X = [1, 2, 3, 4, 5, 6, 7, 8]
Y = [2, 1, 4, 3, 7, 8, 6, 11]
Z = [1, 3, 2, 5, 4, 4, 8, 6]


@pytest.fixture(scope="module")
def complete(spark):
    rows = [(f"k{i}", float(x), float(y), float(z)) for i, (x, y, z) in enumerate(zip(X, Y, Z))]
    return spark.createDataFrame(rows, "key string, x double, y double, z double")


@pytest.fixture(scope="module")
def gappy(spark):
    a = [1, 2, 3, 4, 5, 6]
    b = [10, None, 30, 20, 20, 50]
    c = [5, 4, None, 1, 2, None]
    rows = [(f"k{i}", float(x), None if y is None else float(y), None if z is None else float(z))
            for i, (x, y, z) in enumerate(zip(a, b, c))]
    return spark.createDataFrame(rows, "key string, a double, b double, c double")


def _cell(matrix, x, y):
    return {(r["col_x"], r["col_y"]): r for r in matrix.collect()}[(x, y)]


def test_pearson_test(complete):
    (res,) = correlation_tests(complete, [("x", "y")])
    assert res.n == 8
    assert res.r == pytest.approx(0.899902, abs=1e-6)
    assert res.p == pytest.approx(0.002323, abs=1e-6)


def test_pearson_matrix_complete(complete):
    m = correlation_matrix(complete, ["x", "y", "z"])
    assert _cell(m, "x", "z")["r"] == pytest.approx(0.849184, abs=1e-6)
    assert _cell(m, "y", "z")["r"] == pytest.approx(0.546006, abs=1e-6)
    assert _cell(m, "z", "y")["r"] == pytest.approx(0.546006, abs=1e-6)
    assert _cell(m, "x", "x")["r"] == pytest.approx(1.0)


def test_spearman_complete(complete):
    m = spearman_matrix(complete, ["x", "y", "z"], row_key="key")
    assert _cell(m, "x", "y")["r"] == pytest.approx(0.880952, abs=1e-6)
    assert _cell(m, "x", "z")["r"] == pytest.approx(0.874267, abs=1e-6)
    assert _cell(m, "y", "z")["r"] == pytest.approx(0.562884, abs=1e-6)
    assert m.count() == 9


def test_pairwise_listwise_and_spearman_with_nulls(gappy):
    pw = correlation_matrix(gappy, ["a", "b", "c"])
    lw = correlation_matrix(gappy, ["a", "b", "c"], listwise=True)
    sp = spearman_matrix(gappy, ["a", "b", "c"], row_key="key")
    expect = {
        "pw": {("a", "b"): 0.737011, ("a", "c"): -0.9, ("b", "c"): -0.970725},
        "lw": {("a", "b"): 0.970725, ("a", "c"): -0.884615, ("b", "c"): -0.970725},
        "sp": {("a", "b"): 0.666886, ("a", "c"): -0.8, ("b", "c"): -0.866025},
    }
    for name, m in (("pw", pw), ("lw", lw), ("sp", sp)):
        for (x, y), r in expect[name].items():
            assert _cell(m, x, y)["r"] == pytest.approx(r, abs=1e-6), (name, x, y)
            assert _cell(m, y, x)["r"] == pytest.approx(r, abs=1e-6), (name, y, x)


def test_partial_correlation(complete):
    (default,) = partial_correlations(complete, [("x", "y", "z")])
    (textbook,) = partial_correlations(complete, [("x", "y", "z")], dof_offset=3)
    assert default.n == 8
    assert default.r == pytest.approx(0.986014, abs=1e-6)
    assert default.p == pytest.approx(6.7676e-06, rel=1e-3)
    assert textbook.p == pytest.approx(4.4097e-05, rel=1e-3)


def test_ols_against_numpy(complete):
    (fit,) = fit_ols(complete, [("y", ("x", "z"))])
    rows = fit.coefficient_rows()
    coef = [r[2] for r in rows]
    se = [r[3] for r in rows]
    p = [r[5] for r in rows]
    assert coef == pytest.approx([0.437882, 2.152081, -1.181151], abs=1e-6)
    assert se == pytest.approx([0.448743, 0.162676, 0.178522], abs=1e-6)
    assert p == pytest.approx([0.373980, 4.4097e-05, 0.001187], rel=1e-3)
    design = np.column_stack([np.ones(8), X, Z])
    beta, *_ = np.linalg.lstsq(design, np.array(Y, float), rcond=None)
    assert coef == pytest.approx(list(beta), abs=1e-9)
    _, n, k, dof, r2, adj, f, f_p, ll, aic, bic = fit.fit_row()
    assert (n, k, dof) == (8, 2, 5)
    assert r2 == pytest.approx(0.980505, abs=1e-6)
    assert adj == pytest.approx(0.972707, abs=1e-6)
    assert f == pytest.approx(125.735933, abs=1e-5)
    assert ll == pytest.approx(-4.786446, abs=1e-6)
    assert aic == pytest.approx(15.572892, abs=1e-6)
    assert bic == pytest.approx(15.811217, abs=1e-6)
    lo, hi = rows[1][6], rows[1][7]
    q = t_quantile(0.975, 5)
    assert q == pytest.approx(2.570582, abs=1e-6)
    assert (lo, hi) == pytest.approx((2.152081 - q * 0.162676, 2.152081 + q * 0.162676), abs=1e-5)


def test_ols_diagnostics(complete):
    fits = fit_ols(complete, [("y", ("x", "z"))])
    (row,) = ols_diagnostics(complete, fits, order_by="key")
    _, n, skew, kurt, jb, jb_p, omni, omni_p, dw, cond = row
    assert n == 8
    assert skew == pytest.approx(0.039631, abs=1e-5)
    assert kurt == pytest.approx(1.562354, abs=1e-5)
    assert jb == pytest.approx(0.691036, abs=1e-5)
    assert jb_p == pytest.approx(math.exp(-0.691036 / 2), abs=1e-5)
    assert dw == pytest.approx(2.079805, abs=1e-5)
    assert cond == pytest.approx(15.763048, abs=1e-5)
    assert omni is not None and omni_p == pytest.approx(math.exp(-omni / 2))


def test_too_few_rows_and_constant_columns(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "key string, x double, y double, z double")
    (res,) = correlation_tests(one, [("x", "y")])
    assert res.n == 1 and res.r is None and res.p is None
    two = spark.createDataFrame([("a", 1.0, 2.0, 3.0), ("b", 2.0, 5.0, 1.0)], "key string, x double, y double, z double")
    (res,) = correlation_tests(two, [("x", "y")])
    assert res.n == 2 and res.r == pytest.approx(1.0) and res.p == 1.0
    const = spark.createDataFrame([("a", 1.0, 2.0, 3.0), ("b", 1.0, 5.0, 1.0), ("c", 1.0, 4.0, 0.0)],
                                  "key string, x double, y double, z double")
    (res,) = correlation_tests(const, [("x", "y")])
    assert res.n == 3 and res.r is None and res.p is None
    assert fit_ols(two, [("y", ("x", "z"))]) == []
    empty = one.where("x > 5")
    (res,) = correlation_tests(empty, [("x", "y")])
    assert res.n == 0 and res.r is None


def test_collinear_predictors_give_no_fit(spark):
    rows = [(f"k{i}", float(i), float(2 * i + 1), float(i * i % 5)) for i in range(10)]
    df = spark.createDataFrame(rows, "key string, x double, z double, y double")
    assert fit_ols(df, [("y", ("x", "z"))]) == []


def test_trend_line(complete):
    line = trend_lines(complete, "x", ["y"]).orderBy("i").toPandas()
    assert len(line) == 100
    assert line["slope"].iloc[0] == pytest.approx(1.238095, abs=1e-6)
    assert line["intercept"].iloc[0] == pytest.approx(-0.321429, abs=1e-6)
    assert line["x"].iloc[0] == pytest.approx(1.0) and line["x"].iloc[99] == pytest.approx(8.0)


def test_p_value_helper_matches_known_values():
    assert correlation_p(0.899902, 8) == pytest.approx(0.002323, abs=1e-6)
    assert correlation_p(0.5, 2) == 1.0
    frame = pd.Series([correlation_p(r, 30) for r in (-0.3, 0.3)])
    assert frame.iloc[0] == pytest.approx(frame.iloc[1])
