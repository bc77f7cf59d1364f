"""The registered regressions against NumPy, and how often they read their tables."""

from __future__ import annotations

import numpy as np
import pytest

from reelscope.functions.distributions import omnibus
from reelscope.operators.stats import model_rows
from reelscope.plans import hypothesis2, hypothesis3
from reelscope.plans.model import film_tables
from tests.test_plans import _plan

HYPOTHESES = {
    "critic score": (hypothesis2.h2_dataset, hypothesis2.MODELS, hypothesis2.h2_ols_coefficients,
                     hypothesis2.h2_ols_fit_stats, hypothesis2.h2_ols_diagnostics),
    "review windows": (hypothesis3.h3_dataset, hypothesis3.MODELS, hypothesis3.h3_ols_coefficients,
                       hypothesis3.h3_ols_fit_stats, hypothesis3.h3_ols_diagnostics),
}


@pytest.mark.parametrize("name", sorted(HYPOTHESES))
def test_regressions_match_numpy(spark, medium_dir, name):
    dataset, models, coefficients, fit_stats, diagnostics = HYPOTHESES[name]
    films = dataset(spark, medium_dir).toPandas()
    terms = {(r["response"], r["term"]): r for r in coefficients(spark, medium_dir).collect()}
    fits = {r["response"]: r for r in fit_stats(spark, medium_dir).collect()}
    checks = {r["response"]: r for r in diagnostics(spark, medium_dir).collect()}
    assert len(fits) == len(checks) == len(models)
    for response, predictors in models:
        rows = films[["url", response, *predictors]].dropna().sort_values("url")
        x = np.column_stack([np.ones(len(rows)), rows[list(predictors)].to_numpy(float)])
        y = rows[response].to_numpy(float)
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        e = y - x @ beta
        errors = np.sqrt(e @ e / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
        for i, term in enumerate(["const", *predictors]):
            assert terms[response, term]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
            assert terms[response, term]["std_err"] == pytest.approx(errors[i], rel=1e-6)
        centred = y - y.mean()
        assert fits[response]["n"] == len(y)
        assert fits[response]["r2"] == pytest.approx(1 - e @ e / (centred @ centred), abs=1e-9)
        assert checks[response]["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / (e @ e), rel=1e-6)
        assert checks[response]["skew"] == pytest.approx(np.mean(e ** 3) / np.mean(e ** 2) ** 1.5, abs=1e-6)


def test_models_share_one_scan_of_each_table(spark, small_dir):
    films = hypothesis3.review_window_dataset(film_tables(spark, small_dir))
    scans = _plan(films).count("Location: ")
    assert scans and _plan(model_rows(films, hypothesis3.MODELS, keep=["url"])).count("Location: ") == scans


def test_omnibus_matches_the_published_longley_regression():
    """Skewness 0.420 and kurtosis 2.434 of 16 residuals are published with an omnibus value of 0.749."""
    assert omnibus(0.420, 2.434, 16) == pytest.approx(0.749, abs=2e-3)
