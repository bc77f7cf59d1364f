"""Review aggregates per film: release windows, all-time means, timelines.

Reviews are the largest tables and a few blockbusters hold a large share of
them.  Films are joined by a shuffle, because a film table sent to every task
passes through the driver.  The window aggregates first collapse reviews to one row per (film,
day) with map-side partial aggregation and then join the much smaller result
to the film table, so a hot film costs one partial row per task, not a
skewed join partition.  The other aggregates group by film, critic or
(film, reviewer), and their partial aggregates likewise combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.overlap import most_overlapping
from reelscope.plans.model import film_tables


def daily_scores(reviews: DataFrame, date_col: str) -> DataFrame:
    """Per (film, day): sum and count of non-null scores."""
    scored = reviews.where(F.col("idvscore").isNotNull())
    return scored.groupBy("movie_id", F.col(date_col).alias("day")).agg(
        F.sum("idvscore").alias("_sum"), F.count(F.lit(1)).alias("_n"))


def window_scores(reviews: DataFrame, movie: DataFrame, date_col: str, lo: int, hi: int,
                  *, include_lo: bool, mean_col: str, count_col: str) -> DataFrame:
    """Mean and count of scores dated from ``reldate + lo`` to ``reldate + hi``.

    ``hi`` is always included; ``lo`` only when ``include_lo``.  Films without
    a scored review in the window get no row.
    """
    films = movie.select("movie_id", "url", "reldate").hint("merge")
    daily = daily_scores(reviews, date_col).join(films, on="movie_id", how="inner")
    start = F.date_add(F.col("reldate"), lo)
    lower = (F.col("day") >= start) if include_lo else (F.col("day") > start)
    inside = daily.where(lower & (F.col("day") <= F.date_add(F.col("reldate"), hi)))
    return inside.groupBy("movie_id", "url").agg(
        (F.sum("_sum") / F.sum("_n")).alias(mean_col), F.sum("_n").cast("int").alias(count_col))


def critic_window(expert_reviews: DataFrame, movie: DataFrame, before: int = 7, after: int = 3) -> DataFrame:
    """Critic mean and count from ``before`` days before to ``after`` days after release, both included."""
    return window_scores(expert_reviews, movie, "date", -before, after, include_lo=True,
                         mean_col="criticscore_mean", count_col="critics_n")


def user_window(user_reviews: DataFrame, movie: DataFrame, start: int = 3, end: int = 28) -> DataFrame:
    """User mean and count after day ``start`` up to and including day ``end``."""
    return window_scores(user_reviews, movie, "datep", start, end, include_lo=False,
                         mean_col="userscore_mean", count_col="users_n")


def all_time_scores(reviews: DataFrame, mean_col: str, count_col: str) -> DataFrame:
    """Per film: mean and count of non-null scores over all dates."""
    return (reviews.where(F.col("idvscore").isNotNull()).groupBy("movie_id")
            .agg(F.avg("idvscore").alias(mean_col), F.count(F.lit(1)).alias(count_col)))


# --------------------------------------------------------------------------- jobs

def critic_window_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, mean and count of critic scores from 7 days before to 3 days after release."""
    t = film_tables(spark, source_dir)
    return critic_window(t["expert_reviews"], t["movie"])


def user_window_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, mean and count of user scores after day 3 up to day 28 from release."""
    t = film_tables(spark, source_dir)
    return user_window(t["user_reviews"], t["movie"])


def critic_user_score_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, release-window critic mean on a ten-point scale minus the sustaining-window user mean."""
    t = film_tables(spark, source_dir)
    critics = critic_window(t["expert_reviews"], t["movie"])
    users = user_window(t["user_reviews"], t["movie"])
    both = critics.join(users.drop("url"), on="movie_id", how="inner")
    critic10 = F.col("criticscore_mean") / 10.0
    return both.select("url", critic10.alias("critic_mean_10"), "userscore_mean",
                       (critic10 - F.col("userscore_mean")).alias("gap"), "critics_n", "users_n")


def movie_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, all-time mean and count of critic scores and of user scores."""
    t = film_tables(spark, source_dir)
    critics = all_time_scores(t["expert_reviews"], "critic_mean", "critic_n")
    users = all_time_scores(t["user_reviews"], "user_mean", "user_n")
    films = t["movie"].select("movie_id", "url")
    out = films.join(critics, on="movie_id", how="left").join(users, on="movie_id", how="left")
    return out.select("url", "critic_mean", F.coalesce("critic_n", F.lit(0)).cast("long").alias("critic_n"),
                      "user_mean", F.coalesce("user_n", F.lit(0)).cast("long").alias("user_n"))


def review_timeline_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, review kind and day relative to release: reviews, scored reviews and mean score."""
    t = film_tables(spark, source_dir)
    films = t["movie"].select("movie_id", "url", "reldate")

    def per_day(reviews: DataFrame, date_col: str, kind: str) -> DataFrame:
        daily = reviews.groupBy("movie_id", F.col(date_col).alias("day")).agg(
            F.count(F.lit(1)).alias("reviews"), F.count("idvscore").alias("scored"),
            F.sum("idvscore").alias("_sum"))
        return daily.withColumn("kind", F.lit(kind))

    both = per_day(t["expert_reviews"], "date", "critic").unionByName(per_day(t["user_reviews"], "datep", "user"))
    joined = both.join(films, on="movie_id", how="inner")
    return joined.select("url", "kind", F.datediff("day", "reldate").alias("day_offset"), "reviews", "scored",
                         F.when(F.col("scored") > 0, F.col("_sum") / F.col("scored")).alias("mean_score"))


def reviewer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised critic: reviews, films, scored reviews, mean score, first and last date."""
    reviews = film_tables(spark, source_dir)["expert_reviews"]
    return reviews.groupBy("reviewer_normalized").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("movie_id").alias("films"),
        F.count("idvscore").alias("scored"), F.avg("idvscore").alias("mean_score"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def critic_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised critic, the mean distance of their scores from each film's mean critic score."""
    reviews = film_tables(spark, source_dir)["expert_reviews"].where(F.col("idvscore").isNotNull())
    film_mean = reviews.groupBy("movie_id").agg(F.avg("idvscore").alias("film_mean"))
    scored = reviews.join(film_mean, on="movie_id", how="inner")
    return scored.groupBy("reviewer_normalized").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("films"),
        F.avg(F.col("idvscore") - F.col("film_mean")).alias("bias"))


def approx_distinct_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, exact review count and an approximate distinct reviewer count (HyperLogLog++, 2% error)."""
    t = film_tables(spark, source_dir)
    per_film = t["user_reviews"].groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("reviewer", rsd=0.02).alias("_distinct"))
    return (per_film.join(t["movie"].select("movie_id", "url"), on="movie_id", how="inner")
            .select("url", "reviews", F.least("_distinct", "reviews").cast("long").alias("distinct_reviewers")))


def approx_user_score_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, exact score count and approximate quartiles of user scores."""
    t = film_tables(spark, source_dir)
    scored = t["user_reviews"].where(F.col("idvscore").isNotNull())
    per_film = scored.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("idvscore", [0.25, 0.5, 0.75], 10000).alias("_q"))
    return (per_film.join(t["movie"].select("movie_id", "url"), on="movie_id", how="inner")
            .select("url", "n", F.col("_q")[0].cast("int").alias("q25"),
                    F.col("_q")[1].cast("int").alias("q50"), F.col("_q")[2].cast("int").alias("q75")))


def reviewer_overlap(user_reviews: DataFrame, movie: DataFrame, release: tuple[int, int] = (7, 3),
                     sustaining: tuple[int, int] = (3, 28)) -> DataFrame:
    """Per film, user reviewers active around release, in the sustaining weeks, and in both.

    The release window runs from ``release[0]`` days before to ``release[1]``
    days after release, both included; the sustaining window from after day
    ``sustaining[0]`` to day ``sustaining[1]``.  Reviews are grouped by url and
    reviewer, not by the id that joins them to their film, so Spark deals a
    much reviewed film's reviewers over all tasks and may split its part of
    the join.
    """
    dated = user_reviews.select("movie_id", "reviewer", "datep").join(
        movie.select("movie_id", "url", "reldate").hint("merge"), on="movie_id", how="inner")
    offset = F.datediff("datep", "reldate")
    in_release = (offset >= -release[0]) & (offset <= release[1])
    in_sustaining = (offset > sustaining[0]) & (offset <= sustaining[1])
    per_reviewer = dated.where(in_release | in_sustaining).groupBy("url", "reviewer").agg(
        F.max(in_release.cast("int")).alias("_r"), F.max(in_sustaining.cast("int")).alias("_s"))
    per_film = per_reviewer.groupBy("url").agg(
        F.sum("_r").cast("long").alias("release_reviewers"),
        F.sum("_s").cast("long").alias("sustaining_reviewers"),
        F.sum(F.col("_r") * F.col("_s")).cast("long").alias("both_windows"))
    return per_film.where((F.col("release_reviewers") > 0) | (F.col("sustaining_reviewers") > 0))


def reviewer_overlap_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, user reviewers in the release window, in the sustaining window, and in both."""
    t = film_tables(spark, source_dir)
    return reviewer_overlap(t["user_reviews"], t["movie"])


def critic_consensus(expert_reviews: DataFrame, movie: DataFrame, before: int = 7, after: int = 3) -> DataFrame:
    """Per film, how much critics agree in the release window.

    Over scored critic reviews from ``before`` days before to ``after`` days
    after release: count, mean, sample standard deviation (null below two
    scores) and the share of scores of 60 or more.  The moments combine
    map-side, so a heavily reviewed film needs no extra step.
    """
    films = movie.select("movie_id", "url", "reldate").hint("merge")
    scored = expert_reviews.where(F.col("idvscore").isNotNull()).select("movie_id", "date", "idvscore")
    dated = scored.join(films, on="movie_id", how="inner")
    inside = dated.where((F.col("date") >= F.date_sub("reldate", before)) & (F.col("date") <= F.date_add("reldate", after)))
    return inside.groupBy("url").agg(
        F.count(F.lit(1)).alias("critics_n"), F.avg("idvscore").alias("mean_score"),
        F.stddev_samp("idvscore").alias("score_std"),
        F.avg((F.col("idvscore") >= 60).cast("double")).alias("share_at_least_60"))


def critic_consensus_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, count, mean, spread and share of high critic scores in the release window."""
    t = film_tables(spark, source_dir)
    return critic_consensus(t["expert_reviews"], t["movie"])


def film_genres(metadata: DataFrame, movie: DataFrame) -> DataFrame:
    """One row per (film, genre): the metadata genre lists split on commas, trimmed, de-duplicated."""
    items = (metadata.where(F.col("url").isNotNull() & F.col("genre").isNotNull())
             .select("url", F.explode(F.split("genre", ",")).alias("_g"))
             .select("url", F.trim("_g").alias("genre")).where(F.col("genre") != "").distinct())
    return items.join(movie.select("movie_id", "url"), on="url", how="inner")


def genre_window_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre: films, and the mean over films of the release-window critic and user means.

    Whether the opening-versus-run pattern differs by genre.  A film counts
    once in every genre it lists.
    """
    from reelscope.sources import staging

    t = film_tables(spark, source_dir)
    genres = film_genres(staging.read_table(spark, source_dir, staging.METADATA), t["movie"])
    critics = critic_window(t["expert_reviews"], t["movie"]).select("movie_id", "criticscore_mean")
    users = user_window(t["user_reviews"], t["movie"]).select("movie_id", "userscore_mean")
    scored = genres.join(critics, on="movie_id", how="left").join(users, on="movie_id", how="left")
    return scored.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"), F.count("criticscore_mean").alias("films_with_critic_mean"),
        F.avg("criticscore_mean").alias("mean_critic_score"), F.count("userscore_mean").alias("films_with_user_mean"),
        F.avg("userscore_mean").alias("mean_user_score"))


def comparable_films_by_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each film, the ten others whose user reviewers overlap most with its own: comparable titles for a release."""
    reviews = film_tables(spark, source_dir)["user_reviews"].select("url", "reviewer")
    return most_overlapping(reviews, "url", "reviewer").withColumnRenamed("other", "other_url").select(
        "url", "rank", "other_url", "shared", "overlap")
