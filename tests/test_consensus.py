"""Critic consensus tests against a brute-force residual correlation."""

from __future__ import annotations

import numpy as np
import pytest

from reelscope.plans import hypothesis3, reviews
from reelscope.plans.model import film_tables


def test_consensus_partials_match_numpy_residuals(spark, small_dir):
    got = {r["y"]: r for r in hypothesis3.critic_consensus_tests(spark, small_dir).collect()}
    tables = film_tables(spark, small_dir)
    spread = reviews.critic_consensus(tables["expert_reviews"], tables["movie"]).select("url", "score_std")
    data = hypothesis3.review_window_dataset(tables).join(spread, on="url", how="left").toPandas()
    for y in ("log_theatre_count", "log_opening_weekend_revenue"):
        rows = data[["score_std", y, "log_production_budget"]].dropna().astype(float)
        n = len(rows)
        assert got[y]["n"] == n
        if n < 3:
            assert got[y]["r"] is None
            continue
        z = np.column_stack([np.ones(n), rows["log_production_budget"]])
        rx = rows["score_std"] - z @ np.linalg.lstsq(z, rows["score_std"], rcond=None)[0]
        ry = rows[y] - z @ np.linalg.lstsq(z, rows[y], rcond=None)[0]
        assert got[y]["r"] == pytest.approx(float(np.corrcoef(rx, ry)[0, 1]), abs=1e-9)


def test_sustaining_audience_partials_match_numpy_residuals(spark, small_dir):
    from pyspark.sql import functions as F

    got = {r["y"]: r for r in hypothesis3.sustaining_audience_tests(spark, small_dir).collect()}
    tables = film_tables(spark, small_dir)
    overlap = reviews.reviewer_overlap(tables["user_reviews"], tables["movie"])
    share = overlap.select("url", F.try_divide(F.col("both_windows"), F.col("release_reviewers")).alias("returning_share"))
    data = hypothesis3.review_window_dataset(tables).join(share, on="url", how="left").toPandas()
    for y in ("log_avg_run_per_theatre", "log_mult_after_opening"):
        rows = data[["returning_share", y, "log_production_budget"]].dropna().astype(float)
        n = len(rows)
        assert got[y]["n"] == n
        if n < 3 or rows["returning_share"].nunique() < 2:
            continue
        z = np.column_stack([np.ones(n), rows["log_production_budget"]])
        rx = rows["returning_share"] - z @ np.linalg.lstsq(z, rows["returning_share"], rcond=None)[0]
        ry = rows[y] - z @ np.linalg.lstsq(z, rows[y], rcond=None)[0]
        assert got[y]["r"] == pytest.approx(float(np.corrcoef(rx, ry)[0, 1]), abs=1e-9)


def test_overlap_joins_each_film_once(spark, capsys):
    from datetime import date, timedelta

    day = date(2020, 3, 1)
    movie = spark.createDataFrame([(1, "m/1", day), (2, "m/2", day)], "movie_id long, url string, reldate date")
    rows = [(1, "a", 0), (1, "a", 9), (1, "b", 3), (1, "b", 4), (1, "c", 28), (1, "d", -7), (1, "e", -8), (2, "a", 29)]
    users = spark.createDataFrame([(m, r, day + timedelta(n)) for m, r, n in rows], "movie_id long, reviewer string, datep date")
    overlap = reviews.reviewer_overlap(users, movie)
    assert [tuple(r) for r in overlap.collect()] == [("m/1", 3, 3, 2)]
    overlap.explain()
    assert "Generate" not in capsys.readouterr().out


def test_opening_competition_partials_match_numpy(spark, small_dir):
    from reelscope.plans import hypothesis1

    got = {r["y"]: r for r in hypothesis1.opening_competition_tests(spark, small_dir).collect()}
    tables = film_tables(spark, small_dir)
    movies = tables["movie"].toPandas()
    week = (movies["reldate"].astype("datetime64[ns]").dt.to_period("W-SUN").dt.start_time)
    movies["other_releases"] = movies.groupby(week)["movie_id"].transform("count") - 1
    frame = hypothesis1.budget_frame(tables["performance"], tables["distribution"]).toPandas()
    data = frame.merge(movies[["movie_id", "other_releases"]], on="movie_id")
    for y in ("theatre_count", "opening_weekend_revenue"):
        rows = data[["production_budget", y, "other_releases"]].dropna().astype(float)
        n = len(rows)
        assert got[y]["n"] == n
        z = np.column_stack([np.ones(n), rows["other_releases"]])
        rx = rows["production_budget"] - z @ np.linalg.lstsq(z, rows["production_budget"], rcond=None)[0]
        ry = rows[y] - z @ np.linalg.lstsq(z, rows[y], rcond=None)[0]
        assert got[y]["r"] == pytest.approx(float(np.corrcoef(rx, ry)[0, 1]), abs=1e-9)


def test_audience_dataset_sends_no_table_through_the_driver(spark, capsys):
    tables = {name: spark.createDataFrame([], schema) for name, schema in {
        "movie": "movie_id long, url string, title string, reldate date",
        "performance": "movie_id long, production_budget double, worldwide_box_office double, opening_weekend_revenue double",
        "distribution": "movie_id long, opening_weekend_revenue double, theatre_count int, avg_run_per_theatre double",
        "user_reviews": "movie_id long, reviewer string, datep date, idvscore int",
        "expert_reviews": "movie_id long, date date, idvscore int"}.items()}
    hypothesis3.audience_dataset(tables).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
