"""Maintenance operators on small hand-made rows (all values are made up for the test)."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import functions as F

from reelscope.plans.maintenance import cascade_key_update, natural_key_model, repair_reviews, restricted_delete
from reelscope.sources import staging


def test_restricted_delete_blocks_referenced_parents(spark):
    parent = spark.createDataFrame([(1, "m/a"), (2, "m/b"), (3, "m/c")], "movie_id long, url string")
    children = {
        "facts": spark.createDataFrame([(1,), (1,)], "movie_id long"),
        "reviews": spark.createDataFrame([(3,), (9,)], "movie_id long"),
    }
    report = {r["url"]: (r["referencing_rows"], r["deleted"])
              for r in restricted_delete(parent, parent, children, "movie_id").collect()}
    assert report == {"m/a": (2, False), "m/b": (0, True), "m/c": (1, False)}


def test_cascade_key_update_replaces_mapped_keys_only(spark):
    child = spark.createDataFrame([(1, "x"), (2, "y"), (5, "z")], "movie_id long, v string")
    key_map = spark.createDataFrame([(1, 10), (2, 20)], "old_movie_id long, new_movie_id long")
    got = sorted(tuple(r) for r in cascade_key_update(child, key_map, "movie_id").collect())
    assert got == [(5, "z"), (10, "x"), (20, "y")]


def test_repair_keeps_every_row_and_fills_scores(spark):
    wide = spark.createDataFrame([
        ("m/a", 89.195, "Critic", "Mar 5 2019", "good"),
        ("m/a", 89.195, "Critic", "Mar 5 2019", "good"),
        ("m/b", None, None, "Mar 5, 2019", None),
        ("m/c", 12.344999, "X", "mar 5 2019", "  text "),
    ], "url string, idvscore float, reviewer string, dateP string, rev string")
    rows = repair_reviews(wide).collect()
    assert len(rows) == 4 and len({r["id"] for r in rows}) == 4
    by_url = {}
    for r in rows:
        by_url.setdefault(r["url"], []).append(r)
    assert by_url["m/a"][0]["idvscore"] == decimal.Decimal("89.20")
    assert by_url["m/a"][0]["datep"] == datetime.date(2019, 3, 5)
    assert by_url["m/b"][0]["idvscore"] == decimal.Decimal("0.00") and by_url["m/b"][0]["datep"] is None
    assert by_url["m/c"][0]["datep"] is None and by_url["m/c"][0]["rev"] == "  text "


def _raw(spark, columns, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], staging.text_schema(columns))


def test_natural_key_model_keeps_films_and_links_by_natural_keys(spark, capsys):
    raw = {
        staging.METADATA: _raw(spark, staging.METADATA_COLUMNS, [
            {"url": "m/a", "title": "Alpha", "reldate": "10/01/2020"},
            {"url": "m/a", "title": "Alpha", "reldate": "10/01/2020"},
            {"url": "m/b", "title": "Beta", "reldate": "2020-02-05"},
        ]),
        staging.SALES: _raw(spark, staging.SALES_COLUMNS, [
            {"title": "Alpha", "date_normalized": "10/01/2020", "production_budget": "$5"},
            {"title": "Gamma", "date_normalized": "10/01/2020", "production_budget": "$7"},
        ]),
        staging.USER_REVIEWS: _raw(spark, staging.USER_REVIEW_COLUMNS, [
            {"url": "m/a", "reviewer": "u", "dateP": "11/01/2020", "idvscore": "4"},
            {"url": "m/z", "reviewer": "u", "dateP": "11/01/2020", "idvscore": "4"},
        ]),
        staging.EXPERT_REVIEWS: _raw(spark, staging.EXPERT_REVIEW_COLUMNS, [
            {"url": "m/b", "reviewer": "H", "reviewer_normalized": "h", "date_normalized": "2020-02-05",
             "idvscore": "70"},
        ]),
    }
    tables = natural_key_model(raw)
    for name in ("reviews", "expert_reviews"):  # one review per key is chosen before films are looked up, not within each film
        tables[name].explain()
        assert "LeftSemi" not in capsys.readouterr().out
    assert tables["metaclean"].count() == 3
    assert [r["title"] for r in tables["movies"].collect()] == ["Alpha"]
    assert [r["url"] for r in tables["reviews"].collect()] == ["m/a"]
    assert tables["expert_reviews"].where(F.col("url") == "m/b").count() == 1
