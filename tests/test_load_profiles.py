"""Running profiles of loads, against plain counts over all rows so far; the rows are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from reelscope.plans.load_profiles import LoadProfiles

SCHEMA = "load int, `film.url` string, score string"


def test_totals_cover_all_loads_so_far(spark, tmp_path):
    draw = random.Random(3)
    rows = [(load, draw.choice([None, "", *[f"f{i}" for i in range(3000)]]), draw.choice([None, "x", *map(str, range(100))]))
            for load in range(4) for _ in range(2500)] + [(4, None, None)]
    profiles, shown = LoadProfiles(spark, "tests", str(tmp_path)), {}
    score = {"score": F.expr("try_cast(score AS int)")}
    with pytest.raises(ValueError):
        profiles.profile()
    for loads in ([0], [1, 2], [3], [4]):
        profiles.add(spark.createDataFrame([r for r in rows if r[0] in loads], SCHEMA), "load", score)
        now = {(r["load"], r["column_name"]): r for r in profiles.profile().collect()}
        assert all(now[key] == row for key, row in shown.items())
        shown = now
    profiles.add(spark.createDataFrame([], SCHEMA), "load", score)
    with pytest.raises(ValueError):
        profiles.add(spark.createDataFrame(rows[:1], SCHEMA), "load", score)
    assert len(shown) == 10
    for (load, name), row in shown.items():
        at = 1 if name == "film.url" else 2
        own, so_far = [r[at] for r in rows if r[0] == load], [r[at] for r in rows if r[0] <= load]
        known = [v for v in so_far if v is not None]
        assert (row["rows"], row["non_null"]) == (len(own), sum(v is not None for v in own))
        assert (row["total_rows"], row["total_non_null"]) == (len(so_far), len(known))
        assert row["total_distinct"] == pytest.approx(len(set(known)), rel=0.05)
        if at == 1:
            assert row["total_median"] is None
        else:
            scores = sorted(int(v) for v in known if v != "x")
            wanted, slack = math.ceil(len(scores) / 2), 0.01 * len(scores)
            assert scores.index(row["total_median"]) + 1 - slack <= wanted <= len(scores) - scores[::-1].index(row["total_median"]) + slack


def test_a_column_without_numbers_has_no_median(spark, tmp_path):
    profiles = LoadProfiles(spark, "empty", str(tmp_path))
    profiles.add(spark.createDataFrame([(1, "", None), (1, "", None)], SCHEMA), "load", {"score": F.expr("try_cast(score AS int)")})
    found = {r["column_name"]: r for r in profiles.profile().collect()}
    assert found["score"]["total_median"] is None and found["score"]["total_distinct"] == 0 and found["film.url"]["total_distinct"] == 1
