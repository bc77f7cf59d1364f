"""Films, their reviews and window scores, kept current together while all of them stream in.

Reviews may come before their film, and a film's title or release date may
change later.  A review without a film waits in a table of its own and is
stored as soon as the film arrives.  Stored reviews are also summed up per
film and day, so a micro-batch only works out the scores of films that got
reviews or whose details changed, from daily sums instead of reviews.

The stored and waiting reviews also tell which keys are known.  A stream
keeps no state of its own for that, which would hold every key in memory.

Every micro-batch is one turn: it writes its own folders and then publishes
films, scores and the streams' progress in one log entry.  A batch that runs
again after a stop finds itself in that entry, or starts over.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.plans import loading
from reelscope.sources.store import SnapshotStore

NAME = "film_reviews"
FILMS, KINDS = "films", ("critic", "user")
MOVIES = "movie_id long, url string, title string, reldate date"
REVIEWS = "movie_id long, kind string, url string, reviewer string, reviewer_normalized string, date date, idvscore int"
DAILY = "movie_id long, kind string, date date, reviews long, score_sum long, scored long"
SCORES = (f"{MOVIES}, critic_reviews long, criticscore_mean double, critics_n int, "
          "user_reviews long, userscore_mean double, users_n int")
#: Turns after which the daily sums are written anew as one table.
TURNS_PER_TABLE = 100


def film_scores(films: DataFrame, daily: DataFrame) -> DataFrame:
    """Per film, its reviews and the mean and number of scores in its release windows.

    Critics count from 7 days before to 3 days after release, users after day
    3 up to day 28.  Films without reviews have counts of 0 and null means.
    """
    day = F.datediff("date", "reldate")
    inside = {"critic": day.between(-7, 3), "user": (day > 3) & (day <= 28)}
    columns = []
    for kind, total, mean, count in (("critic", "critic_reviews", "criticscore_mean", "critics_n"), ("user", "user_reviews", "userscore_mean", "users_n")):
        own = F.col("kind") == kind
        scored = F.coalesce(F.sum(F.when(own & inside[kind], F.col("scored"))), F.lit(0))
        columns += [F.coalesce(F.sum(F.when(own, F.col("reviews"))), F.lit(0)).alias(total),
                    F.try_divide(F.sum(F.when(own & inside[kind], F.col("score_sum"))), scored).alias(mean), scored.cast("int").alias(count)]
    return films.join(daily, "movie_id", "left").groupBy(*loading.MOVIE_COLUMNS).agg(*columns)


class FilmReviews:
    """The tables under ``root``.

    All streams that feed them must be started from one object, which takes
    their micro-batches in turn, and keep their checkpoints for as long as
    ``root`` is used.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.store = spark, root.rstrip("/"), SnapshotStore(spark, root)
        self._lock = threading.Lock()

    def _version(self) -> dict[str, tuple[str, int]]:
        """Folders of the current tables, the last turn, and the last micro-batch of each stream."""
        found = self.store.published(NAME)
        if found is None:
            found = {name: (self.store.write_table(name, self.spark.createDataFrame([], schema)), 0)
                     for name, schema in (("movie", MOVIES), ("scores", SCORES))}
            found |= {name: (f"{self.root}/{name}/{uuid.uuid4().hex}", 0) for name in ("reviews", "daily")}
            found |= {"turn": ("", 0)} | {stream: ("", -1) for stream in (FILMS, *KINDS)}
        return found

    def _parts(self, version: dict, name: str, schema: str, until: int) -> DataFrame:
        """The rows that the turns up to ``until`` wrote."""
        if until == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version[name][0]).where(F.col("turn") <= until)

    def _reviews(self, version: dict, until: int) -> DataFrame:
        return self._parts(version, "reviews", f"{REVIEWS}, turn int, state string", until)

    def add_films(self, metadata: DataFrame, batch: int) -> None:
        """Upsert film metadata, and store the reviews that waited for new films."""
        with self._lock:
            version = self._version()
            if batch <= version[FILMS][1]:
                return
            before = self.spark.read.parquet(version["movie"][0])
            path = self.store.write_table("movie", loading.upsert_movies(before, metadata))
            movie = self.spark.read.parquet(path)
            new = movie.join(before, "url", "left_anti").select("url", "movie_id")
            waiting = self._reviews(version, version["turn"][1]).where("state = 'waiting'").drop("movie_id", "turn", "state")
            changed = movie.join(before, list(loading.MOVIE_COLUMNS), "left_anti").select("movie_id")
            self._finish(version | {"movie": (path, 0), FILMS: ("", batch)}, waiting.join(new, "url"), changed)

    def add_reviews(self, kind: str, reviews: DataFrame, batch: int) -> None:
        """Store the reviews whose keys are new; those without a film wait for it.  No key may repeat among ``reviews``."""
        with self._lock:
            version = self._version()
            if batch <= version[kind][1]:
                return
            if kind == "user":
                reviews = reviews.withColumnRenamed("datep", "date").withColumn("reviewer_normalized", F.lit(None).cast("string"))
            if version["turn"][1]:
                keys = ["url", "reviewer" if kind == "user" else "reviewer_normalized", "date"]
                known = self._reviews(version, version["turn"][1]).where(F.col("kind") == kind).select(*keys)
                reviews = reviews.join(known, keys, "left_anti")
            films = self.spark.read.parquet(version["movie"][0]).select("url", "movie_id")
            self._finish(version | {kind: ("", batch)}, reviews.withColumn("kind", F.lit(kind)).join(films, "url", "left"), None)

    def _finish(self, version: dict, reviews: DataFrame, changed: DataFrame | None) -> None:
        """Write the reviews of a turn, work out the scores that they or changed films touch, and publish."""
        turn = version["turn"][1] + 1
        state = F.when(F.col("movie_id").isNull(), "waiting").otherwise("stored")
        columns = self.spark.createDataFrame([], REVIEWS).columns
        reviews.select(*columns, state.alias("state")).write.mode("overwrite").partitionBy("state").parquet(f"{version['reviews'][0]}/turn={turn}")
        stored = self._reviews(version, turn).where((F.col("turn") == turn) & (F.col("state") == "stored"))
        sums = stored.groupBy("movie_id", "kind", "date").agg(
            F.count("*").alias("reviews"), F.sum("idvscore").alias("score_sum"), F.count("idvscore").alias("scored"))
        sums.write.mode("overwrite").parquet(f"{version['daily'][0]}/turn={turn}")
        daily = self._parts(version, "daily", f"{DAILY}, turn int", turn)
        touched = daily.where(F.col("turn") == turn).select("movie_id")
        touched = (touched if changed is None else touched.union(changed)).distinct()
        films = self.spark.read.parquet(version["movie"][0]).join(touched, "movie_id", "left_semi")
        scores = film_scores(films, daily.join(touched, "movie_id", "left_semi"))
        others = self.spark.read.parquet(version["scores"][0]).join(touched, "movie_id", "left_anti")
        version = version | {"turn": ("", turn), "scores": (self.store.write_table("scores", others.unionByName(scores)), 0)}
        if turn % TURNS_PER_TABLE == 0:
            folder = f"{self.root}/daily/{uuid.uuid4().hex}"
            daily.groupBy("movie_id", "kind", "date").agg(
                *[F.sum(c).alias(c) for c in ("reviews", "score_sum", "scored")]).write.parquet(f"{folder}/turn={turn}")
            version["daily"] = (folder, 0)
        self.store.publish(NAME, f"{turn:012d}", version)

    def start_films(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take film metadata from a stream."""
        return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.add_films).start()

    def start_reviews(self, stream: DataFrame, kind: str, checkpoint: str) -> StreamingQuery:
        """Take ``"user"`` or ``"critic"`` reviews from a stream; of rows sharing a key the first to arrive counts."""
        first = loading.first_user_reviews if kind == "user" else loading.first_expert_reviews
        return (stream.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, number: self.add_reviews(kind, first(batch), number)).start())

    def scores(self) -> DataFrame:
        """One row per film with its details, numbers of reviews and window scores."""
        return self.spark.read.parquet(self._version()["scores"][0])

    def waiting(self) -> DataFrame:
        """The reviews whose film has not arrived."""
        version = self._version()
        films = self.spark.read.parquet(version["movie"][0])
        return self._reviews(version, version["turn"][1]).where("state = 'waiting'").drop("movie_id", "turn", "state").join(
            films, "url", "left_anti")
