"""Keep the film table current from a stream of metadata rows.

Every micro-batch is upserted by url into the newest film snapshot: titles
and release dates take the arriving values, known urls keep their ids and
new urls get fresh ones.  The result is written as a new snapshot and
published through the commit log, so a failed batch leaves the previous
snapshot current.  A batch that gives one url two (title, release date), or
one (title, release date) to two urls, fails the stream without applying.
Replaying a batch after a failure upserts the same rows again, which
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelscope.plans import loading
from reelscope.sources.store import SnapshotStore

SNAPSHOT = "movie"


def current_movies(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest published film snapshot under ``root``, if any."""
    found = SnapshotStore(spark, root).published(SNAPSHOT)
    return spark.read.parquet(found[SNAPSHOT][0]) if found else None


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, label: str) -> None:
    """Upsert one batch of raw metadata rows and publish the next snapshot."""
    store = SnapshotStore(spark, root)
    current = current_movies(spark, root)
    if current is None:
        nxt = loading.load_movie(batch)
    else:
        nxt = loading.upsert_movies(current, batch)
    path = store.write_table(SNAPSHOT, nxt)
    store.publish(SNAPSHOT, label, {SNAPSHOT: (path, spark.read.parquet(path).count())})


def start_movie_upserts(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Upsert arriving metadata rows into the film snapshots under ``root``."""
    spark = stream.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(spark, root, batch, f"{epoch_id:012d}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()
