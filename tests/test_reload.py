"""The film model follows its exports when files are replaced."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from reelscope.functions.parsing import parse_score
from reelscope.plans import model
from reelscope.sources import staging


def test_replaced_export_is_loaded(spark, small_dir, tmp_path):
    for name in (staging.METADATA, staging.SALES, staging.USER_REVIEWS, staging.EXPERT_REVIEWS):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = {r["table_name"]: r["rows"] for r in model.load_model(spark, str(tmp_path)).collect()}
    first = model.build_model(spark, str(tmp_path))
    assert model.build_model(spark, str(tmp_path)) == first

    fewer = spark.read.parquet(f"{small_dir}/{staging.USER_REVIEWS}.parquet").limit(100).toPandas()
    fewer.to_parquet(tmp_path / f"{staging.USER_REVIEWS}.parquet", index=False)
    after = {r["table_name"]: r["rows"] for r in model.load_model(spark, str(tmp_path)).collect()}
    assert after["user_reviews"] <= 100 < before["user_reviews"]
    assert model.user_reviews_table(spark, str(tmp_path)).count() == after["user_reviews"]
    assert after["movie"] == before["movie"]


def test_score_followed_by_line_feed_is_unreadable(spark):
    rows = spark.createDataFrame([("7",), ("7\n",)], "score string")
    assert [r[0] for r in rows.select(parse_score(F.col("score"))).collect()] == [7, None]
