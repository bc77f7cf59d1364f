"""Hypothesis 1: does a film's budget go with its reach at release?

Production budget is correlated with theatre count, opening revenue and the
average run per theatre, for films that have both sales tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.stats import (
    correlation_matrix, correlation_tests, spearman_matrix, with_rounded_r,
)
from reelscope.plans.measures import run_per_theatre
from reelscope.plans.model import film_tables

VARIABLES = ("production_budget", "theatre_count", "opening_weekend_revenue", "avg_run_per_theatre")
TESTS = (("h1a", "theatre_count"), ("h1b", "opening_weekend_revenue"), ("h1c", "avg_run_per_theatre"))

_TEST_SCHEMA = T.StructType([
    T.StructField("test", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("r", T.DoubleType()), T.StructField("p", T.DoubleType()),
])


def budget_frame(performance: DataFrame, distribution: DataFrame) -> DataFrame:
    """Films in both sales tables with the four variables.

    Opening revenue is the distribution value, else the performance value;
    run per theatre is the stored distribution value, or, for a distribution
    table without it, opening revenue per theatre.
    """
    perf = performance.select("movie_id", "production_budget",
                              F.col("opening_weekend_revenue").alias("_perf_opening"))
    dist = distribution.withColumnRenamed("opening_weekend_revenue", "_dist_opening").drop("url")
    both = perf.join(dist, on="movie_id", how="inner")
    run, _ = run_per_theatre(both)
    return both.select("movie_id", "production_budget", "theatre_count",
                       F.coalesce("_dist_opening", "_perf_opening").alias("opening_weekend_revenue"),
                       run.alias("avg_run_per_theatre"))


def matrix_rows(frame: DataFrame) -> DataFrame:
    """Rows with a budget and at least one outcome present."""
    return frame.where(F.col("production_budget").isNotNull()).dropna(how="all", subset=list(VARIABLES[1:]))


def budget_tests(performance: DataFrame, distribution: DataFrame) -> DataFrame:
    """Pearson r and p of budget against each outcome, each over its own complete pairs."""
    frame = budget_frame(performance, distribution)
    results = correlation_tests(frame, [("production_budget", outcome) for _, outcome in TESTS])
    rows = [(name, outcome, res.n, res.r, res.p) for (name, outcome), res in zip(TESTS, results)]
    return frame.sparkSession.createDataFrame(rows, _TEST_SCHEMA)


def h1_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget against theatre count, opening revenue and run per theatre: n, r and p per test."""
    t = film_tables(spark, source_dir)
    return budget_tests(t["performance"], t["distribution"])


def h1_pearson_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of the four budget variables, pairwise deletion, with r rounded to 3 places."""
    t = film_tables(spark, source_dir)
    rows = matrix_rows(budget_frame(t["performance"], t["distribution"]))
    return with_rounded_r(correlation_matrix(rows, VARIABLES))


def h1_spearman_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spearman matrix of the four budget variables, ranking each pair over its own complete rows."""
    t = film_tables(spark, source_dir)
    rows = matrix_rows(budget_frame(t["performance"], t["distribution"]))
    return with_rounded_r(spearman_matrix(rows, VARIABLES, row_key="movie_id"))


def release_calendar(movie: DataFrame, performance: DataFrame, distribution: DataFrame) -> DataFrame:
    """Per release week (Monday), films released and their opening revenue.

    Opening revenue is the distribution value, else the performance value;
    ``total_opening`` and ``mean_opening`` cover the films that have one.
    A control for how crowded a film's release week was.
    """
    perf = performance.select("movie_id", F.col("opening_weekend_revenue").alias("_perf_opening"))
    dist = distribution.select("movie_id", F.col("opening_weekend_revenue").alias("_dist_opening"))
    films = (movie.select("movie_id", "reldate").join(dist, on="movie_id", how="left")
             .join(perf, on="movie_id", how="left"))
    opening = F.coalesce("_dist_opening", "_perf_opening")
    week = F.date_trunc("week", F.col("reldate")).cast("date")
    return films.groupBy(week.alias("release_week")).agg(
        F.count(F.lit(1)).alias("films"), F.count(opening).alias("films_with_opening"),
        F.sum(opening).alias("total_opening"), F.avg(opening.cast("double")).alias("mean_opening"))


def release_calendar_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films released per week and their opening revenue."""
    t = film_tables(spark, source_dir)
    return release_calendar(t["movie"], t["performance"], t["distribution"])


COMPETITION_PAIRS = (("production_budget", "theatre_count"), ("production_budget", "opening_weekend_revenue"))


def opening_competition_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget against theatres and opening revenue, controlling for release-week crowding.

    The control is the number of other films released in the same week
    (weeks start on Monday), counted per week in one aggregation.  Variables
    are as in the budget tests; p uses n - 2 degrees.
    """
    from reelscope.plans.hypothesis2 import partial_rows

    t = film_tables(spark, source_dir)
    week = F.date_trunc("week", F.col("reldate")).cast("date")
    weeks = t["movie"].groupBy(week.alias("_week")).agg(F.count(F.lit(1)).alias("_films"))
    crowding = (t["movie"].select("movie_id", week.alias("_week")).join(weeks, on="_week", how="inner")
                .select("movie_id", (F.col("_films") - 1).cast("double").alias("other_releases")))
    data = budget_frame(t["performance"], t["distribution"]).join(crowding, on="movie_id", how="inner")
    return partial_rows(data, COMPETITION_PAIRS, "other_releases")
