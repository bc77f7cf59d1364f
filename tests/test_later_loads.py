"""Loading later exports into stored tables, and linking sales rows; all rows are made up for the tests."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException, PySparkException

from reelscope.operators.stats import grouped_partial_correlations
from reelscope.plans import film_sql, reviews
from reelscope.plans.model import load_into, load_report
from reelscope.sources import staging


def table(spark, columns, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], staging.text_schema(columns))


def exports(spark, films, sales, users, critics):
    return {
        staging.METADATA: table(spark, staging.METADATA_COLUMNS, [dict(zip(("url", "title", "reldate"), f)) for f in films]),
        staging.SALES: table(spark, staging.SALES_COLUMNS, [dict(zip(("title", "date_normalized", "theatre_count"), s)) for s in sales]),
        staging.USER_REVIEWS: table(spark, staging.USER_REVIEW_COLUMNS, [dict(zip(("url", "reviewer", "dateP", "idvscore"), u)) for u in users]),
        staging.EXPERT_REVIEWS: table(spark, staging.EXPERT_REVIEW_COLUMNS, [
            dict(zip(("url", "reviewer_normalized", "date_normalized", "idvscore"), c)) for c in critics]),
    }


def test_later_load_keeps_ids_and_stored_rows(spark):
    name = uuid.uuid4().hex
    first = load_into(spark, exports(
        spark, [("m/b", "B", "01/02/2020"), ("m/d", "D", "01/03/2020")], [("B", "01/02/2020", "10")],
        [("m/b", "ann", "02/02/2020", "7")], [("m/d", "post", "02/03/2020", "60")]), name)
    later = exports(
        spark, [("m/a", "A", "01/01/2020"), ("m/b", "B again", "05/02/2020")],
        [("D", "01/03/2020", "20"), (None, "01/03/2020", "5")],
        [("m/b", "ann", "02/02/2020", "1"), ("m/b", "abe", "02/02/2020", "3"), ("m/a", "ann", "02/01/2020", "4")],
        [("m/d", "post", "02/03/2020", "10")])
    second = load_into(spark, later, name)
    report = {r["url"]: tuple(r)[0:2] + tuple(r)[3:4] + tuple(r)[5:] for r in load_report(second, first["movie"]).collect()}
    assert report == {
        "m/a": (3, None, "A", False, False, 1, 0),
        "m/b": (1, 1, "B again", True, True, 2, 0),
        "m/d": (2, 2, "D", True, True, 0, 1)}
    scores = {(r["url"], r["reviewer"]): (r["review_id"], r["idvscore"]) for r in second["user_reviews"].collect()}
    assert scores == {("m/b", "ann"): (1, 7), ("m/a", "ann"): (2, 4), ("m/b", "abe"): (3, 3)}
    third = load_into(spark, later, name)
    for kind in second:
        assert sorted(map(str, third[kind].collect())) == sorted(map(str, second[kind].collect()))


def test_partial_correlations_per_group(spark):
    rows = [("g", 1.0, 2.0, 1.0), ("g", 2.0, 1.0, 3.0), ("g", 4.0, 6.0, 2.0), ("g", None, 1.0, 1.0), ("h", None, 1.0, 1.0)]
    found = grouped_partial_correlations(spark.createDataFrame(rows, "g string, x double, y double, z double"), "g", [("x", "y", "z")])
    assert (found["g"][0].n, abs(found["g"][0].r), found["g"][0].p) == (3, 1.0, 0.0)
    assert (found["h"][0].n, found["h"][0].r, found["h"][0].p) == (0, None, None)


def test_sql_with_named_values(spark, small_dir):
    ask = "SELECT count(*) AS n FROM movie WHERE title = :title"
    assert film_sql.query_film_tables(spark, small_dir, ask, {"title": "' OR '1' = '1"}).first()["n"] == 0
    with pytest.raises((AnalysisException, PySparkException)):
        film_sql.query_film_tables(spark, small_dir, ask, {}).collect()
    usual = film_sql.query_film_tables(spark, small_dir, values={"before": 7, "after": 3, "start": 3, "end": 28})
    critics = {r["url"]: (r["criticscore_mean"], r["critics_n"]) for r in usual.collect() if r["critics_n"]}
    assert critics == {r["url"]: (r["criticscore_mean"], r["critics_n"]) for r in reviews.critic_window_scores(spark, small_dir).collect()}
