"""Overlapping audiences, forecasts and bootstrap intervals against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from reelscope.operators import overlap
from reelscope.operators.bootstrap import draws, partial_correlation_intervals
from reelscope.operators.moments import forecasts, grouped_moments
from reelscope.operators.overlap import most_overlapping, shared_counts
from reelscope.plans import hypothesis3


@pytest.mark.parametrize("split_at", [3, 200])
def test_most_overlapping_equals_all_comparisons(spark, split_at):
    draw = random.Random(1)
    # One reviewer saw every film, and one film was seen by every reviewer.
    members = [(f"film {f}", f"r{draw.randrange(30)}") for f in range(25) for _ in range(draw.randrange(1, 9))]
    members += [(f"film {f}", "everywhere") for f in range(20)] + [("film 3", f"r{r}") for r in range(30)] + members[:20] + [("alone", "R1")]
    audience = defaultdict(set)
    for film, reviewer in members:
        audience[film].add(reviewer)
    expected = {}
    for film, own in audience.items():
        others = [(-len(own & o) / len(own | o), other, len(own & o)) for other, o in audience.items() if other != film and own & o]
        expected |= {(film, rank): (other, shared, -less) for rank, (less, other, shared) in enumerate(sorted(others)[:4], 1)}
    rows = most_overlapping(spark.createDataFrame(members, "film string, reviewer string"), "film", "reviewer", 4, split_at).collect()
    assert {(r["film"], r["rank"]): (r["other"], r["shared"], r["overlap"]) for r in rows} == expected


def test_pairs_of_small_groups_are_not_shuffled(spark, capsys, monkeypatch):
    draw = random.Random(2)
    members = spark.createDataFrame([(f"f{f}", f"r{draw.randrange(20)}") for f in range(15) for _ in range(6)], "film string, reviewer string")
    found = most_overlapping(members, "film", "reviewer")
    found.explain()
    # Only the pairs of large groups are summed up across tasks.
    assert len(re.findall(r"hashpartitioning\(left#\d+L, right#\d+L", capsys.readouterr().out)) == 1
    monkeypatch.setattr(overlap, "LARGE_GROUP", 5)
    assert sorted(most_overlapping(members, "film", "reviewer").collect()) == sorted(found.collect())


def test_no_task_gets_all_pairs_of_a_busy_element(spark):
    members = spark.createDataFrame([(g, "busy") for g in range(100)], "film int, reviewer string")
    counts = shared_counts(members, "film", "reviewer", split_at=10)
    assert counts.count() == 100 * 99 / 2
    assert counts.where("shared != 1").count() == 0


def _films(seed, count):
    draw = np.random.default_rng(seed)
    x, z = draw.normal(60, 10, count), draw.normal(17, 1.5, count)
    y = 0.03 * x + 0.6 * z + draw.normal(0, 1, count)
    return draw.integers(2005, 2012, count), x, y, z


def test_forecasts_equal_fits_on_earlier_rows(spark):
    years, x, y, z = _films(2, 160)
    rows = [(int(a), float(b), None if i % 17 == 0 else float(c), float(d)) for i, (a, b, c, d) in enumerate(zip(years, x, y, z))]
    frame = spark.createDataFrame(rows, "year int, x double, y double, z double").repartition(5)
    found = {r[0]: r[1:] for r in forecasts(grouped_moments(frame, [("y", ("x", "z"))], "year")["y"], least_rows=25)}
    complete = np.array([r for r in rows if r[2] is not None])
    expected = {}
    for year in sorted(set(complete[:, 0])):
        before, own = complete[complete[:, 0] < year], complete[complete[:, 0] == year]
        if len(before) >= 25:
            design = lambda part: np.column_stack([np.ones(len(part)), part[:, [1, 3]]])
            fit = np.linalg.lstsq(design(before), before[:, 2], rcond=None)[0]
            errors = own[:, 2] - design(own) @ fit, own[:, 2] - before[:, 2].mean()
            expected[int(year)] = (len(before), len(own), *(math.sqrt((e * e).mean()) for e in errors))
    assert found.keys() == expected.keys() and len(found) > 3
    for year, row in found.items():
        assert row == pytest.approx(expected[year], rel=1e-9)


def test_collinear_predictors_give_no_forecast(spark):
    frame = spark.createDataFrame([(y, float(i), 2.0 * i, float(i % 3)) for y in (1, 2) for i in range(12)], "year int, x double, z double, y double")
    assert forecasts(grouped_moments(frame, [("y", ("x", "z"))], "year")["y"]) == []
    assert forecasts({}) == []


def test_intervals_match_resampling_with_replacement(spark):
    _, x, y, z = _films(3, 80)
    rows = [(i, float(a), float(b), float(c), 1.0) for i, (a, b, c) in enumerate(zip(x, y, z))]
    frame = spark.createDataFrame([*rows, (99, None, 1.0, 2.0, 1.0)], "id long, x double, y double, z double, same double")
    triples = [("x", "y", "z"), ("x", "same", "z")]
    found, constant = partial_correlation_intervals(frame, triples, "id")
    assert constant is None
    assert partial_correlation_intervals(frame.repartition(7), triples, "id")[0] == found
    assert partial_correlation_intervals(frame, triples, "id", seed=2)[0] != found
    assert partial_correlation_intervals(frame.limit(0), triples, "id") == [None, None]
    draw, resampled = np.random.default_rng(4), []
    for _ in range(4_000):
        at = draw.integers(0, 80, 80)
        r = np.corrcoef([x[at], y[at], z[at]])
        resampled.append((r[0, 1] - r[0, 2] * r[1, 2]) / math.sqrt((1 - r[0, 2] ** 2) * (1 - r[1, 2] ** 2)))
    low, high = np.quantile(resampled, [0.025, 0.975])
    assert found == pytest.approx((low, high), abs=0.12 * (high - low))


def test_draws_follow_the_poisson_distribution():
    found = draws(np.arange(2_000, dtype=np.int64), 500, 1)
    shares = [(found == k).mean() for k in range(4)]
    assert shares == pytest.approx([math.exp(-1) / math.factorial(k) for k in range(4)], abs=2e-3)
    assert abs(np.corrcoef(found[:, 0], found[:, 1])[0, 1]) < 0.1


def test_few_films_have_no_interval(spark):
    fields = ", ".join(f"{c} double" for c in ("criticscore_mean", "userscore_mean", *(y for _, y in hypothesis3.PAIRS), hypothesis3.CONTROL))
    films = [(i, *(float((i * k) % 7) for k in range(2, 9))) for i in range(9)]
    rows = hypothesis3.partial_intervals(spark.createDataFrame(films, f"movie_id long, {fields}")).collect()
    assert len(rows) == 4 and all(r["n"] == 9 and r["low"] is None for r in rows)
