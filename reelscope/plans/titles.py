"""Films meant by titles with typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import shared_folder, shuffle_partitions

#: Characters that may be inserted, deleted or replaced.
MOST_ERRORS = 2


def _plain(title: str) -> Column:
    return F.lower(F.trim(title))


def _shortened(text: Column) -> Column:
    """The texts left of a text when up to :data:`MOST_ERRORS` of its characters are taken out, each once."""
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    left = last = F.array(text)
    for _ in range(MOST_ERRORS):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        left = F.array_union(left, last)
    return left


def similar_titles(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs of ``wanted`` and ``known`` titles that are worth comparing, each once.

    Two titles with few differences become equal when as many characters are
    taken out of each, so titles are paired that share such a rest; a long
    word that many titles have in common does not pair them.  Rests are
    compared by their hashes, and numbers stand for the titles until pairs
    are found, which keeps the shuffled rows small.
    """
    shared_folder(wanted.sparkSession)
    parts = shuffle_partitions(wanted.sparkSession)

    def numbered(titles: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        kept = titles.select(name).repartition(parts, name).withColumn(f"{name}_id", F.monotonically_increasing_id()).checkpoint()
        rests = F.explode(F.transform(_shortened(F.col(name)), lambda rest: F.xxhash64(rest)))
        return kept, kept.select(f"{name}_id", rests.alias("rest"))

    (wanted, probes), (known, held) = numbered(wanted, "wanted"), numbered(known, "known")
    # A title has some hundred rests, so neither side is small enough to send to every task.
    pairs = probes.join(held.hint("merge"), on="rest").select("wanted_id", "known_id").distinct()
    return pairs.join(wanted, on="wanted_id").join(known, on="known_id").select("wanted", "known")


def near_titles(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``wanted``, ``known`` and ``distance`` for all pairs of titles with at most :data:`MOST_ERRORS` differences.

    Both frames have distinct titles in a column of their name.
    """
    return similar_titles(wanted, known).withColumn(
        "distance", F.levenshtein("wanted", "known", MOST_ERRORS)).where(F.col("distance") >= 0)


def match_titles(rows: DataFrame, movie: DataFrame, title: str, date: str) -> DataFrame:
    """``rows`` with the ``film_url`` that each one's title most likely means, and the ``distance`` of the titles.

    Titles are compared without case and surrounding spaces.  Of equally near
    titles' films, the one released nearest to ``date`` counts.  Both are null
    if no title is near enough, and where the date is missing or leaves
    several films.  ``rows`` has distinct pairs of title and date.
    """
    wanted = rows.select(_plain(title).alias("wanted")).where("wanted IS NOT NULL").distinct()
    films = movie.select(_plain("title").alias("known"), "url", "reldate")
    near = near_titles(wanted, films.select("known").distinct())
    nearest = near.withColumn("least", F.min("distance").over(Window.partitionBy("wanted"))).where("distance = least").drop("least")
    candidates = rows.select(F.col(title).alias("_title"), F.col(date).alias("_date"), _plain(title).alias("wanted")).join(
        nearest, on="wanted").join(films, on="known")
    by_gap = candidates.groupBy("_title", "_date", "distance", F.abs(F.datediff("reldate", "_date")).alias("gap")).agg(
        F.count(F.lit(1)).alias("films"), F.min("url").alias("url"))
    best = by_gap.groupBy("_title", "_date", "distance").agg(F.min(F.struct("gap", "films", "url")).alias("best"))
    found = best.where("best.films = 1").select("_title", "_date", F.col("best.url").alias("film_url"), "distance")
    same = F.col(title).eqNullSafe(F.col("_title")) & F.col(date).eqNullSafe(F.col("_date"))
    return rows.join(found, same, "left").drop("_title", "_date")
