"""The snapshot store: write-once folders, step log, commit log."""

from __future__ import annotations

import uuid

from reelscope.sources.store import SnapshotStore


def test_publish_and_read_back_newest(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:6]}"))
    assert store.published("k") is None and store.finished_steps("k") == {}
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first, rows = store.write_step("k", "run-a", "t", df)
    assert rows == 2 and store.finished_steps("k") == {"t": (first, 2)}
    store.publish("k", "run-a", {"t": (first, 2)})
    second = store.write_table("t", df.union(df))
    store.publish("k", "run-b", {"t": (second, 4)})
    assert store.published("k") == {"t": (second, 4)}
    assert store.published_before("k", "run-b") == {"t": (first, 2)}
    assert store.published("other") is None
