"""The film loads on a small hand-made scenario (all rows are made up for the test)."""

from __future__ import annotations

import datetime
import decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelscope.operators.quality import ConstraintViolation
from reelscope.plans import loading
from reelscope.plans.reviews import all_time_scores, critic_window, user_window
from reelscope.sources import staging


def _raw(spark, columns, rows):
    full = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, staging.text_schema(columns))


@pytest.fixture(scope="module")
def metadata(spark):
    return _raw(spark, staging.METADATA_COLUMNS, [
        {"url": "m/a", "title": "Alpha", "reldate": "10/01/2020"},
        {"url": "m/a", "title": "Alpha", "reldate": "2020-01-10"},
        {"url": "m/b", "title": "Beta", "reldate": "2020-02-05"},
        {"url": "m/c", "title": "", "reldate": "01/03/2020"},
        {"url": None, "title": "Gamma", "reldate": "01/03/2020"},
        {"url": "m/d", "title": "Delta", "reldate": "TBA"},
    ])


@pytest.fixture(scope="module")
def movie(metadata):
    return loading.load_movie(metadata).cache()


def _days(base, offset):
    day = base + datetime.timedelta(days=offset)
    return day.strftime("%d/%m/%Y")


def test_movie_rows(movie):
    rows = {r["url"]: r for r in movie.collect()}
    assert set(rows) == {"m/a", "m/b"}
    assert rows["m/a"]["reldate"] == datetime.date(2020, 1, 10)
    assert rows["m/b"]["title"] == "Beta"
    assert len({r["movie_id"] for r in rows.values()}) == 2


def test_movie_ids_survive_a_rerun(metadata, movie):
    again = loading.load_movie(metadata.repartition(3))
    assert sorted(again.collect()) == sorted(movie.collect())


def test_conflicting_metadata_fails(spark):
    clash = _raw(spark, staging.METADATA_COLUMNS, [
        {"url": "m/a", "title": "Alpha", "reldate": "10/01/2020"},
        {"url": "m/a", "title": "Alpha II", "reldate": "10/01/2020"},
    ])
    with pytest.raises(ConstraintViolation):
        loading.load_movie(clash)
    shared = _raw(spark, staging.METADATA_COLUMNS, [
        {"url": "m/a", "title": "Alpha", "reldate": "10/01/2020"},
        {"url": "m/z", "title": "Alpha", "reldate": "2020-01-10"},
    ])
    with pytest.raises(ConstraintViolation):
        loading.load_movie(shared)


def test_upsert_keeps_ids_and_adds_films(spark, movie):
    batch = _raw(spark, staging.METADATA_COLUMNS, [
        {"url": "m/a", "title": "Alpha II", "reldate": "10/01/2020"},
        {"url": "m/e", "title": "Epsilon", "reldate": "2021-06-01"},
    ])
    before = {r["url"]: r["movie_id"] for r in movie.collect()}
    after = {r["url"]: r for r in loading.upsert_movies(movie, batch).collect()}
    assert after["m/a"]["title"] == "Alpha II" and after["m/a"]["movie_id"] == before["m/a"]
    assert after["m/b"]["movie_id"] == before["m/b"]
    assert after["m/e"]["movie_id"] not in before.values()
    twice = loading.upsert_movies(loading.upsert_movies(movie, batch), batch)
    assert sorted(twice.collect()) == sorted(after.values())


def test_sales_loads(spark, movie):
    sales = _raw(spark, staging.SALES_COLUMNS, [
        {"title": "Alpha", "date_normalized": "10/01/2020", "production_budget": "$1,000",
         "worldwide_box_office": "$9,000", "opening_weekend": "$3,000", "theatre_count": "2433.0",
         "avg_run_per_theatre": "4.5"},
        {"title": "Beta", "date_normalized": "5/2/2020", "production_budget": "500",
         "worldwide_box_office": "800", "opening_weekend": "NULL", "theatre_count": "10.5",
         "avg_run_per_theatre": ""},
        {"title": "alpha", "date_normalized": "10/01/2020", "production_budget": "1"},
        {"title": "Beta", "date_normalized": None, "production_budget": "7"},
    ])
    perf = {r["url"]: r for r in loading.load_performance(sales, movie).collect()}
    dist = {r["url"]: r for r in loading.load_distribution(sales, movie).collect()}
    assert set(perf) == {"m/a"}
    assert perf["m/a"]["production_budget"] == decimal.Decimal("1000.00")
    assert perf["m/a"]["worldwide_box_office"] / perf["m/a"]["opening_weekend_revenue"] == 3
    assert set(dist) == {"m/a", "m/b"}
    assert dist["m/a"]["theatre_count"] == 2433
    assert dist["m/b"]["opening_weekend_revenue"] is None
    assert dist["m/b"]["theatre_count"] == 11
    assert dist["m/b"]["avg_run_per_theatre"] is None


def test_review_windows(spark, movie):
    release = datetime.date(2020, 1, 10)
    critics = _raw(spark, staging.EXPERT_REVIEW_COLUMNS, [
        {"url": "m/a", "reviewer": f"Critic {i}", "reviewer_normalized": f"critic {i}",
         "date_normalized": _days(release, day), "idvscore": score}
        for i, (score, day) in enumerate([("10", -8), ("60", -7), ("", 0), ("80", 3), ("90", 4)])
    ])
    users = _raw(spark, staging.USER_REVIEW_COLUMNS, [
        {"url": "m/a", "reviewer": f"user{i}", "dateP": _days(release, day), "idvscore": score}
        for i, (score, day) in enumerate([("1", 3), ("6", 4), ("8", 28), ("10", 29)])
    ] + [
        {"url": "m/a", "reviewer": "user1", "dateP": _days(release, 4), "idvscore": "6"},
        {"url": "m/zzz", "reviewer": "user9", "dateP": _days(release, 5), "idvscore": "5"},
    ])
    expert = loading.load_expert_reviews(critics, movie)
    user = loading.load_user_reviews(users, movie)
    assert expert.count() == 5 and user.count() == 4
    (cw,) = critic_window(expert, movie).collect()
    assert (cw["criticscore_mean"], cw["critics_n"]) == (70.0, 2)
    (uw,) = user_window(user, movie).collect()
    assert (uw["userscore_mean"], uw["users_n"]) == (7.0, 2)
    (allc,) = all_time_scores(expert, "m", "n").collect()
    assert (allc["m"], allc["n"]) == (60.0, 4)


def test_review_loads_skip_existing_keys(spark, movie):
    users = _raw(spark, staging.USER_REVIEW_COLUMNS, [
        {"url": "m/a", "reviewer": "u1", "dateP": "11/01/2020", "idvscore": "5"},
        {"url": "m/a", "reviewer": "u1", "dateP": "11/01/2020", "idvscore": "2"},
        {"url": "m/a", "reviewer": "u1 ", "dateP": "11/01/2020", "idvscore": "7.0"},
    ])
    first = loading.load_user_reviews(users.coalesce(1), movie)
    rows = {r["reviewer"]: r for r in first.collect()}
    assert rows["u1"]["idvscore"] == 5 and rows["u1 "]["idvscore"] is None
    more = _raw(spark, staging.USER_REVIEW_COLUMNS, [
        {"url": "m/a", "reviewer": "u1", "dateP": "2020-01-11", "idvscore": "9"},
        {"url": "m/b", "reviewer": "u2", "dateP": "2020-02-06", "idvscore": "4"},
    ])
    second = loading.load_user_reviews(more, movie, existing=first).collect()
    by_key = {(r["url"], r["reviewer"]): r for r in second}
    assert len(second) == 3
    assert by_key[("m/a", "u1")]["idvscore"] == 5
    assert len({r["review_id"] for r in second}) == 3
    assert by_key[("m/b", "u2")]["review_id"] > max(r["review_id"] for r in first.collect())


def test_expert_rows_keep_one_whole_row(spark, movie):
    critics = _raw(spark, staging.EXPERT_REVIEW_COLUMNS, [
        {"url": "m/a", "reviewer": "THE HERALD", "reviewer_normalized": "herald", "date_normalized": "10/01/2020",
         "idvscore": "50"},
        {"url": "m/a", "reviewer": "The Herald", "reviewer_normalized": "herald", "date_normalized": " 10/01/2020 ",
         "idvscore": "70"},
        {"url": "m/a", "reviewer": None, "reviewer_normalized": None, "date_normalized": "10/01/2020",
         "idvscore": "70"},
        {"url": "m/a", "reviewer": "X", "reviewer_normalized": "x", "date_normalized": " ", "idvscore": "70"},
    ])
    (row,) = loading.load_expert_reviews(critics, movie).collect()
    assert (row["reviewer"], row["idvscore"]) == ("THE HERALD", 50)
    assert row.asDict().keys() >= {"expert_review_id", "movie_id", "url", "reviewer_normalized", "date"}


def test_first_review_follows_file_names_not_write_times(spark, tmp_path):
    folder = tmp_path / "userreviews_raw.parquet"
    folder.mkdir()
    for name, scores in (("b b", ["1", "2"]), ("a a", ["3", "4"])):  # made-up reviews of one key
        rows = {"url": ["m/x"] * 2, "idvscore": scores, "reviewer": ["r"] * 2, "dateP": ["01/02/2020", "2020-02-01"]}
        pq.write_table(pa.table(rows), folder / f"{name}.parquet")
    found = loading.first_user_reviews(staging.read_in_order(spark, str(tmp_path), staging.USER_REVIEWS)).collect()
    assert [r["idvscore"] for r in found] == [3]


def test_reviews_are_not_combined_before_their_shuffle(spark, small_dir):
    movie = spark.createDataFrame([(1, "m/x")], "movie_id long, url string")
    linked = loading.linked_user_reviews(staging.read_in_order(spark, small_dir, staging.USER_REVIEWS), movie)
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_min" not in plan.split("REPARTITION_BY_NUM", 1)[1]
