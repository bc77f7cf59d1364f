"""Continuous loads of review exports and of their release-window scores.

Arriving rows follow the batch load rules: qualification and typing, a
stream-static join to the film table, and one row per natural key, the
first to arrive.  Arrival order is the file's modification time, its path
and the row number, the order in which the file source delivers files.

Every micro-batch joins the film table by a shuffle: sent to every task, the
table would pass through the driver once per micro-batch.

De-duplication is a streaming aggregation in Spark's state store: per key
it keeps the earliest arrival (with that row's values) and the latest
arrival.  Each micro-batch emits the keys it touched; a key is new when its
earliest arrival lies after the high-water mark of everything delivered
before this batch.  The mark is saved per epoch, so a batch that runs again
after a failure sees the same mark and picks the same rows.

Each micro-batch is written to its own epoch folder with overwrite, so a
replayed batch replaces its own output instead of adding rows twice.  Ids
are the epoch number in the high bits and the row's position in key order
within the epoch in the low bits: distinct, and the same on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.operators.ordering import assign_ids
from reelscope.plans import loading
from reelscope.sources.staging import ARRIVAL
from reelscope.sources.store import SnapshotStore

EPOCH_SHIFT = 32


def first_arrivals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Streaming aggregation: per key the first row's values, and the micro-batches that first and last had it."""
    values = [c for c in rows.columns if c not in keys and c not in ARRIVAL]
    first = F.min(F.struct(*ARRIVAL, *values)).alias("_first")
    timed = rows.withColumn("_now", F.current_timestamp())
    return timed.groupBy(*keys).agg(first, F.min("_now").alias("_since"), F.max("_now").alias("_last"))


def new_rows(batch: DataFrame, keys: list[str]) -> DataFrame:
    """The first rows of the keys that no earlier micro-batch had.

    All rows of a micro-batch have the same current time, which a replay
    keeps, so a key is new exactly if its earliest and latest time are equal,
    whatever the times of the files it came in.
    """
    return batch.where("_since = _last").select(*keys, "_first.*").drop(*ARRIVAL)


REVIEW_KEYS = {"user": ["url", "reviewer", "datep"], "critic": ["url", "reviewer_normalized", "date"]}


def review_rows(stream: DataFrame, movie: DataFrame, kind: str) -> DataFrame:
    """Qualifying, typed review rows of ``kind`` linked to their films."""
    films = movie.select("movie_id", "url").hint("merge")
    candidates = loading.user_review_candidates if kind == "user" else loading.expert_review_candidates
    return candidates(stream).join(films, on="url", how="inner")


def _start(stream: DataFrame, movie: DataFrame, kind: str, checkpoint: str, handle) -> StreamingQuery:
    """Hand the new keys of every micro-batch to ``handle``, with the batch number and the key columns."""
    keys = REVIEW_KEYS[kind]

    def write(batch: DataFrame, epoch_id: int) -> None:
        handle(new_rows(batch, keys), epoch_id, keys)

    return (first_arrivals(review_rows(stream, movie, kind), keys).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(write).start())


def _epoch_writer(target: str, id_col: str, columns: tuple[str, ...]):
    def write(rows: DataFrame, epoch_id: int, keys: list[str]) -> None:
        start = (epoch_id + 1) << EPOCH_SHIFT
        numbered = assign_ids(rows, keys, id_col, start=start).select(*columns)
        numbered.write.mode("overwrite").parquet(f"{target}/epoch={epoch_id}")
    return write


def start_user_review_load(stream: DataFrame, movie: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append newly seen user review keys from ``stream`` to the table at ``target``."""
    return _start(stream, movie, "user", checkpoint,
                  _epoch_writer(target, "review_id", loading.USER_REVIEW_COLUMNS))


def start_expert_review_load(stream: DataFrame, movie: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append newly seen critic review keys from ``stream`` to the table at ``target``."""
    return _start(stream, movie, "critic", checkpoint,
                  _epoch_writer(target, "expert_review_id", loading.EXPERT_REVIEW_COLUMNS))


def _window_increment(batch: DataFrame, movie: DataFrame, kind: str) -> DataFrame:
    """Per-film score sums and counts of one batch of new reviews inside the window."""
    films = movie.select("movie_id", "reldate").hint("merge")
    if kind == "user":
        day, lo, hi, include_lo = "datep", 3, 28, False
    else:
        day, lo, hi, include_lo = "date", -7, 3, True
    dated = batch.where(F.col("idvscore").isNotNull()).join(films, on="movie_id", how="inner")
    start = F.date_add("reldate", lo)
    lower = (F.col(day) >= start) if include_lo else (F.col(day) > start)
    inside = dated.where(lower & (F.col(day) <= F.date_add("reldate", hi)))
    return inside.groupBy("movie_id", "url").agg(F.sum("idvscore").alias("_sum"), F.count(F.lit(1)).alias("_n"))


def start_window_scores(stream: DataFrame, movie: DataFrame, kind: str, root: str, checkpoint: str) -> StreamingQuery:
    """Keep per-film window means current while reviews of ``kind`` arrive.

    ``kind`` is ``"user"`` (after day 3 up to day 28) or ``"critic"`` (7 days
    before to 3 days after release).  Reviews are de-duplicated as in the
    loads, so a repeated key never counts twice, whenever it arrives.  Each
    micro-batch adds its window sums and counts to the snapshot of the
    previous epoch and publishes the result as a new snapshot; a replayed
    epoch starts again from the same earlier snapshot.
    """
    spark = stream.sparkSession
    store = SnapshotStore(spark, root)
    name = f"{kind}_window_scores"

    def write(rows: DataFrame, epoch_id: int, keys: list[str]) -> None:
        label = f"{epoch_id:012d}"
        increment = _window_increment(rows, movie, kind)
        base = store.published_before(name, label)
        if base is not None:
            previous = spark.read.parquet(base[name][0])
            increment = (previous.unionByName(increment).groupBy("movie_id", "url")
                         .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
        path = f"{root}/tables/{name}/epoch={epoch_id}"
        increment.write.mode("overwrite").parquet(path)
        store.publish(name, label, {name: (path, spark.read.parquet(path).count())})

    return _start(stream, movie, kind, checkpoint, write)


def window_result(snapshot: DataFrame, kind: str) -> DataFrame:
    """The published window sums as means and counts."""
    mean, count = ("userscore_mean", "users_n") if kind == "user" else ("criticscore_mean", "critics_n")
    return snapshot.select("movie_id", "url", (F.col("_sum") / F.col("_n")).alias(mean),
                           F.col("_n").cast("int").alias(count))


def latest_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest snapshot a window-score stream published, if any."""
    found = SnapshotStore(spark, root).published(name)
    return spark.read.parquet(found[name][0]) if found else None


def run_until_drained(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def loaded_table(spark: SparkSession, target: str) -> DataFrame:
    """All epochs written by a review load."""
    return spark.read.parquet(target).drop("epoch")


def stream_reader(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A file stream over Parquet files arriving in ``folder``, oldest first.

    Each row carries its arrival order: the file's modification time and
    path (as one sortable text) and its row number in the file.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    arrived = F.format_string("%020d|%s", F.unix_micros(F.col("_metadata.file_modification_time")),
                              F.col("_metadata.file_path"))
    return stream.select("*", arrived.alias(ARRIVAL[0]), F.col("_metadata.row_index").alias(ARRIVAL[1]))
