"""The hypothesis-2 jobs on a few films worked out by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from reelscope.operators.stats import correlation_matrix, trend_lines
from reelscope.plans import hypothesis2


@pytest.fixture(scope="module")
def tables(spark):
    day = date(2015, 5, 1)
    films = [(i, f"movie/{i}", f"Film {i}", day) for i in range(1, 8)]
    # 5 has no theatres, 6 no readable budget and 7 no scored review.
    distribution = [(1, 100.0, 10), (2, None, 100), (3, 400.0, 1000), (4, 1600.0, 10), (5, 100.0, 0), (6, 100.0, 10), (7, 100.0, 10)]
    performance = [(i, 7.0 if i != 2 else 200.0, None if i == 6 else 1000.0 * i) for i in range(1, 8)]
    scores = [(1, 20), (1, 40), (1, None), (2, 50), (3, 70), (4, 90), (5, 50), (6, 50), (7, None)]
    return {
        "movie": spark.createDataFrame(films, "movie_id long, url string, title string, reldate date"),
        "distribution": spark.createDataFrame(distribution, "movie_id long, opening_weekend_revenue double, theatre_count int"),
        "performance": spark.createDataFrame(performance, "movie_id long, opening_weekend_revenue double, production_budget double"),
        "expert_reviews": spark.createDataFrame(scores, "movie_id long, idvscore int"),
    }


def test_dataset_takes_films_with_scores_and_positive_measures(tables):
    rows = {r["movie_id"]: r for r in hypothesis2.critic_dataset(tables).collect()}
    found = {i: (r["criticscore_mean"], r["theatre_count"], r["opening_weekend_revenue"], r["production_budget"]) for i, r in rows.items()}
    # The second film's opening revenue comes from the sales of its performance row.
    assert found == {1: (30, 10, 100, 1000), 2: (50, 100, 200, 2000), 3: (70, 1000, 400, 3000), 4: (90, 10, 1600, 4000)}
    assert rows[3]["log_theatre_count"] == pytest.approx(math.log(1000))
    assert rows[2]["log_opening_weekend_revenue"] == pytest.approx(math.log(200))
    assert rows[1]["log_production_budget"] == pytest.approx(math.log(1000))


def test_correlations_and_trend_lines(tables):
    dataset = hypothesis2.critic_dataset(tables)
    cells = {(r["col_x"], r["col_y"]): (r["n"], r["r"]) for r in correlation_matrix(dataset, hypothesis2.MATRIX_COLUMNS).collect()}
    # In tens, the logs of theatres are 1, 2, 3, 1 at scores 30, 50, 70, 90: products 10, squares 2,000 and 2.75.
    n, r = cells["criticscore_mean", "log_theatre_count"]
    assert n == 4 and r == pytest.approx(10 / math.sqrt(2000 * 2.75))
    assert cells["criticscore_mean", "criticscore_mean"] == (4, pytest.approx(1.0))
    lines = trend_lines(dataset, hypothesis2.SCORE, hypothesis2.OUTCOMES).collect()
    slope = 10 / 2000 * math.log(10)
    theatres = sorted((r["x"], r["y"]) for r in lines if r["outcome"] == "log_theatre_count")
    assert len(theatres) == 100
    assert theatres[0] == pytest.approx((30, 1.75 * math.log(10) - 30 * slope))
    assert theatres[-1] == pytest.approx((90, 1.75 * math.log(10) + 30 * slope))


def test_residuals_keep_what_budget_does_not_explain(spark, tables):
    names = ["criticscore_mean", "log_theatre_count", "log_opening_weekend_revenue", "log_production_budget"]
    # Budgets 0, 1, 2 explain scores 10, 20, 60 as 5 + 25 b, theatres 1, 1, 1 as 1, and revenue 0, 3, 0 as 1.
    films = spark.createDataFrame([("a", 10.0, 1.0, 0.0, 0.0), ("b", 20.0, 1.0, 3.0, 1.0), ("c", 60.0, 1.0, 0.0, 2.0)], ["url", *names])
    found = {(r["url"], r["outcome"]): (r["resid_x"], r["resid_y"]) for r in hypothesis2.partial_residuals(films).collect()}
    for url, score, revenue in (("a", 5, -1), ("b", -10, 2), ("c", 5, -1)):
        assert found[url, "log_theatre_count"] == pytest.approx((score, 0), abs=1e-9)
        assert found[url, "log_opening_weekend_revenue"] == pytest.approx((score, revenue), abs=1e-9)
    assert hypothesis2.partial_residuals(films.limit(2)).count() == 0
