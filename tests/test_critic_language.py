"""Text features against openings, compared with least squares on made-up films, and the window sweep."""

from __future__ import annotations

import numpy as np
import pytest

from reelscope.plans import hypothesis3
from reelscope.plans.critic_language import FEATURES, VARIABLES, language_correlations


def test_equals_correlation_of_residuals(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(30, 5)) + draw.normal(size=(30, 1))
    films = spark.createDataFrame([(f"m/{i}", *map(float, row[1:])) for i, row in enumerate(data)], ["url", *VARIABLES[1:]])
    reviews = spark.createDataFrame(
        [(f"m/{i}", *[float(row[0] + shift) if c == "wc" else 1.0 if c == "tone" else None for c in FEATURES])
         for i, row in enumerate(data) for shift in (-1, 1)] + [("m/0", float("nan"), *[None] * 11)],
        "url string, " + ", ".join(f"{c} double" for c in FEATURES))
    found = {row[:2]: row[2:] for row in language_correlations(films, reviews)}
    controls = np.column_stack([np.ones(30), data[:, 3:]])
    left = data - controls @ np.linalg.lstsq(controls, data, rcond=None)[0]
    for at, outcome in enumerate(VARIABLES[1:3], start=1):
        n, r, p = found["wc", outcome]
        assert n == 30 and r == pytest.approx(np.corrcoef(left[:, 0], left[:, at])[0, 1]) and 0 <= p <= 1
        assert found["tone", outcome] == (30, None, None)
        assert found["clout", outcome] == (0, None, None)
    assert len(found) == 24


def test_sweep_repeats_the_usual_windows(spark, small_dir):
    usual = {r["y"]: (r["n"], r["r"]) for r in hypothesis3.h3_partial_correlations(spark, small_dir).collect()}
    swept = {r["y"]: (r["n"], r["r"]) for r in hypothesis3.window_sensitivity_sweep(spark, small_dir).collect()
             if (r["side"], r["lo"], r["hi"]) in (("critic", 7, 3), ("user", 3, 28))}
    assert {y: n for y, (n, _) in swept.items()} == {y: n for y, (n, _) in usual.items()}
    for y, (_, r) in usual.items():
        assert swept[y][1] == (None if r is None else pytest.approx(r))
