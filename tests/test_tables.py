"""Snapshot operators, the adaptive run-per-theatre measure and catalog registration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.tables import alter_columns, conform_to, delete_where, update_where
from reelscope.plans.measures import run_per_theatre
from reelscope.sources.catalog import drop_table, register_tables


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([(1, None, "Mar 5 2019"), (2, 70.0, "x"), (3, 12.5, None)],
                                 "id int, score double, dateP string")


def test_update_where_leaves_null_condition_rows(scores):
    out = update_where(scores, F.col("score") > 50, {"score": F.lit(100.0)})
    assert {r["id"]: r["score"] for r in out.collect()} == {1: None, 2: 100.0, 3: 12.5}


def test_delete_where_keeps_rows_with_null_condition(scores):
    assert sorted(r["id"] for r in delete_where(scores, F.col("score") > 50).collect()) == [1, 3]


def test_alter_columns(scores):
    out = alter_columns(scores, drop=["missing", "dateP"], rename={"score": "idvscore"},
                        retype={"idvscore": F.coalesce(F.col("idvscore"), F.lit(0.0)).cast("decimal(5,2)")})
    assert out.columns == ["id", "idvscore"]
    assert str(out.schema["idvscore"].dataType) == "DecimalType(5,2)"


def test_conform_to_casts_and_fills(spark, scores):
    target = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("score", T.StringType()),
                           T.StructField("note", T.StringType())])
    out = conform_to(scores, target)
    assert out.columns == ["id", "score", "note"] and out.where("note is not null").count() == 0
    with pytest.raises(ValueError):
        conform_to(scores.drop("id"), target)


def test_run_per_theatre_prefers_stored_and_derives_otherwise(spark):
    stored = spark.createDataFrame([(4.5, 10, 100.0)], "avg_run_per_theatre double, theatre_count int, _dist_opening double")
    col, label = run_per_theatre(stored)
    assert label == "stored" and stored.select(col).first()[0] == 4.5
    derived = stored.drop("avg_run_per_theatre")
    col, label = run_per_theatre(derived)
    assert label == "coalesced" and derived.select(col).first()[0] == 10.0
    zero = spark.createDataFrame([(0, 100.0)], "theatre_count int, _dist_opening double")
    assert zero.select(run_per_theatre(zero)[0]).first()[0] is None
    with pytest.raises(ValueError):
        run_per_theatre(spark.createDataFrame([(1.0,)], "_dist_opening double"))


def test_register_tables_exposes_snapshots_to_sql(spark, tmp_path):
    path = str(tmp_path / "movie")
    spark.createDataFrame([(1, "m/a")], "movie_id long, url string").write.parquet(path)
    (name,) = register_tables(spark, "film_test", {"movie": (path, 1)})
    assert spark.sql(f"SELECT url FROM {name}").first()[0] == "m/a"
    drop_table(spark, name)
