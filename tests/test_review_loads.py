"""Appended tables and loads that can be withdrawn; all reviews are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import random
import uuid

import pytest

from reelscope.plans import loading, model
from reelscope.plans.review_loads import ReviewLoads
from reelscope.sources import staging
from reelscope.sources.appended import AppendedTable
from tests.test_later_loads import exports

SCHEMA = staging.text_schema(staging.USER_REVIEW_COLUMNS)


def test_parts_count_once_a_reader_names_them(spark, tmp_path):
    table = AppendedTable.create(spark, f"{tmp_path}/it's here", ["url"], buckets=3)
    first, rows = table.append(spark.range(10).selectExpr("'u' || id % 4 AS url", "id"))
    second, _ = table.append(spark.range(5).selectExpr("'v' AS url", "id"))
    again = AppendedTable(spark, table.location, ["url"])
    assert rows == 10 and again.read([first]).count() == 10 and again.read([first, second]).count() == 15 and again.read([]).count() == 0
    spark.sql(f"DROP TABLE {table.name}")  # as in a new session
    assert again.read([second]).distinct().count() == 5


def test_new_reviews_meet_stored_keys_where_they_lie(spark, tmp_path):
    movie = spark.sql("SELECT 1L AS movie_id, 'm/a' AS url")
    reviews = spark.createDataFrame([("m/a", str(i % 10), f"r{i}", "01/02/2020") for i in range(50)], SCHEMA)
    table = AppendedTable.create(spark, str(tmp_path), loading.USER_REVIEW_KEY, buckets=4)
    part, _ = table.append(loading.new_user_reviews(reviews, movie))
    stored = table.read([part])
    linked = loading.linked_user_reviews(reviews, movie)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined, plan = linked.join(stored.select(*loading.USER_REVIEW_KEY), on=list(loading.USER_REVIEW_KEY), how="left_anti"), io.StringIO()
        with contextlib.redirect_stdout(plan):
            joined.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.getvalue().splitlines()
    scan = next(i for i, line in enumerate(lines) if table.name in line)
    depth = lines[scan].index("FileScan")
    above = []
    for line in reversed(lines[:scan]):  # the operators on the way up to the join
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            above.append(line)
            depth = at
    assert any("Join" in line for line in above)
    assert not any("Exchange" in line for line in above[:next(i for i, line in enumerate(above) if "Join" in line)])
    assert joined.count() == 0


def test_later_load_writes_only_new_reviews(spark, tmp_path):
    films, name = [("m/b", "B", "01/02/2020")], uuid.uuid4().hex
    users = [("m/b", f"r{i}", "02/02/2020", "7") for i in range(20)]
    model.load_into(spark, exports(spark, films, [], users, []), name, str(tmp_path))
    tables = model.load_into(spark, exports(spark, films, [], [*users, ("m/b", "new", "02/02/2020", "1")], []), name, str(tmp_path))
    assert tables["user_reviews"].count() == 21
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/tables/user_reviews")
    assert rows.count() == 21


def test_withdrawn_load_leaves_no_trace(spark, tmp_path):
    draw = random.Random(1)
    movie = spark.sql("SELECT * FROM VALUES (1L, 'm/a'), (2L, 'm/b') AS t(movie_id, url)")
    rows = {load: [(draw.choice(["m/a", "m/b", "m/none"]), str(score), f"r{draw.randrange(12)}", f"0{draw.randrange(1, 4)}/02/2020")
                   for _ in range(30)] for score, load in enumerate("abcd")}

    def expected(loads):
        kept = {}
        for load in loads:
            for url, score, reviewer, day in rows[load]:
                if url != "m/none":
                    kept.setdefault((url, reviewer, int(day[1])), (int(score), load))
        return kept

    def found():
        reviews = loads.reviews().collect()
        assert len({r["review_id"] for r in reviews}) == len(reviews)
        return {(r["url"], r["reviewer"], r["datep"].day): (r["idvscore"], r["load"]) for r in reviews}, {
            (r["url"], r["reviewer"], r["datep"]): r["review_id"] for r in reviews}

    loads = ReviewLoads(spark, "tests", str(tmp_path))
    with pytest.raises(ValueError):
        loads.reviews()
    for load, own in rows.items():
        loads.load(load, spark.createDataFrame(own, SCHEMA).coalesce(1), movie)
    before, ids = found()
    assert before == expected("abcd")
    loads.withdraw("a")
    loads.withdraw("a")
    loads.withdraw("unknown")
    after, kept_ids = found()
    assert after == expected("bcd")
    stayed = {(url, reviewer, day) for (url, reviewer, day), (_, load) in before.items() if load != "a"}
    assert all(kept_ids[key] == ids[key] for key in ids if (key[0], key[1], key[2].day) in stayed)
    loads.withdraw("b")
    assert found()[0] == expected("cd")
