"""The review stream over files that arrive late, with old times or with repeats (rows are made up for the test)."""

from __future__ import annotations

import os
import time

import pytest

from reelscope.sources import staging
from reelscope.streaming import reviews
from reelscope.streaming.reviews import loaded_table, run_until_drained, start_user_review_load, stream_reader

SCHEMA = ", ".join(f"{c} string" for c in staging.USER_REVIEW_COLUMNS)


def _deliver(spark, folder, name, rows, age_s):
    """Put one file with the given age into the stream's folder."""
    staged = folder.parent / f"staged-{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(staged))
    part = next(staged.glob("part-*.parquet"))
    arrived = time.time() - age_s
    os.utime(part, (arrived, arrived))
    part.rename(folder / f"{name}.parquet")


def test_late_files_and_repeats(spark, tmp_path):
    movie = spark.createDataFrame([(1, "m/a"), (2, "m/b")], "movie_id long, url string")
    incoming, target = tmp_path / "incoming", str(tmp_path / "out")
    incoming.mkdir()

    def drain():
        stream = stream_reader(spark, str(incoming), spark.createDataFrame([], SCHEMA).schema)
        run_until_drained(start_user_review_load(stream, movie, target, str(tmp_path / "checkpoint")))
        return {(r["url"], r["reviewer"]): r for r in loaded_table(spark, target).collect()}

    _deliver(spark, incoming, "later", [("m/a", "5", "u1", "10/01/2020"), ("m/a", "7", "u1", "10/01/2020"),
                                        ("m/b", "3", "u2", "11/01/2020"), ("m/z", "1", "u3", "11/01/2020")], 60)
    loaded = drain()
    assert {k: r["idvscore"] for k, r in loaded.items()} == {("m/a", "u1"): 5, ("m/b", "u2"): 3}

    _deliver(spark, incoming, "earlier", [("m/a", "9", "u1", "2020-01-10"), ("m/b", "8", "u4", "11/01/2020")], 3600)
    again = drain()
    assert {k: r["idvscore"] for k, r in again.items()} == {("m/a", "u1"): 5, ("m/b", "u2"): 3, ("m/b", "u4"): 8}
    assert all(again[k]["review_id"] == loaded[k]["review_id"] for k in loaded)
    assert len({r["review_id"] for r in again.values()}) == 3


@pytest.mark.parametrize("kind", ["user", "critic"])
def test_micro_batches_do_not_broadcast_the_film_table(spark, capsys, kind):
    movie = spark.createDataFrame([(1, "m/1", "One", None)], "movie_id long, url string, title string, reldate date")
    rows = spark.createDataFrame([], "url string, reviewer string, reviewer_normalized string, dateP string, date_normalized string, idvscore string")
    linked = reviews.review_rows(rows, movie, kind)
    linked.explain()
    reviews._window_increment(linked, movie, kind).explain()
    assert "Broadcast" not in capsys.readouterr().out
