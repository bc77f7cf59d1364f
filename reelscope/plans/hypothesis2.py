"""Hypothesis 2: do critic scores go with a wider, stronger opening?

Per film, the all-time mean critic score is related to the logs of theatre
count and opening revenue, controlling for the log of the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.stats import (
    OLS_COEFFICIENT_SCHEMA, OLS_DIAGNOSTIC_SCHEMA, OLS_FIT_SCHEMA, correlation_matrix,
    fit_ols, ols_diagnostics, partial_correlations, residual, simple_fits, trend_lines,
)
from reelscope.plans.model import film_tables
from reelscope.plans.reviews import all_time_scores

SCORE = "criticscore_mean"
CONTROL = "log_production_budget"
OUTCOMES = ("log_theatre_count", "log_opening_weekend_revenue")
MATRIX_COLUMNS = (SCORE, "log_theatre_count", "log_opening_weekend_revenue", CONTROL)
MODELS = tuple((outcome, (SCORE, CONTROL)) for outcome in OUTCOMES)

PARTIAL_SCHEMA = T.StructType([
    T.StructField("x", T.StringType()), T.StructField("y", T.StringType()), T.StructField("z", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("r", T.DoubleType()), T.StructField("p", T.DoubleType()),
])


def critic_dataset(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per film with positive theatres, opening revenue and budget and a critic mean.

    Opening revenue is the distribution value, else the performance value.
    """
    critics = all_time_scores(tables["expert_reviews"], SCORE, "_critics_n").drop("_critics_n")
    dist = tables["distribution"].select("movie_id", "theatre_count",
                                         F.col("opening_weekend_revenue").alias("_dist_opening"))
    perf = tables["performance"].select("movie_id", "production_budget",
                                        F.col("opening_weekend_revenue").alias("_perf_opening"))
    films = tables["movie"].select("movie_id", "url", "title", "reldate")
    joined = (films.join(dist, on="movie_id", how="inner").join(perf, on="movie_id", how="inner")
              .join(critics, on="movie_id", how="inner"))
    opening = F.coalesce("_dist_opening", "_perf_opening")
    kept = joined.where((F.col("theatre_count") > 0) & (opening > 0) & (F.col("production_budget") > 0))
    return kept.select(
        "movie_id", "url", "title", "reldate", "theatre_count",
        opening.alias("opening_weekend_revenue"), "production_budget", F.col(SCORE).cast("double").alias(SCORE),
        F.log(F.col("theatre_count").cast("double")).alias("log_theatre_count"),
        F.log(opening.cast("double")).alias("log_opening_weekend_revenue"),
        F.log(F.col("production_budget").cast("double")).alias("log_production_budget"))


def partial_rows(dataset: DataFrame, pairs, control: str) -> DataFrame:
    """Partial correlations of (x, y) pairs given ``control``, as rows."""
    results = partial_correlations(dataset, [(x, y, control) for x, y in pairs])
    rows = [(x, y, control, res.n, res.r, res.p) for (x, y), res in zip(pairs, results)]
    return dataset.sparkSession.createDataFrame(rows, PARTIAL_SCHEMA)


def ols_coefficient_frame(dataset: DataFrame, models, fits=None) -> DataFrame:
    """Coefficients, standard errors, t tests and 95% intervals of several models."""
    fits = fit_ols(dataset, models) if fits is None else fits
    return dataset.sparkSession.createDataFrame(
        [r for f in fits for r in f.coefficient_rows()], OLS_COEFFICIENT_SCHEMA)


def ols_fit_frame(dataset: DataFrame, models, fits=None) -> DataFrame:
    """Fit statistics of several models."""
    fits = fit_ols(dataset, models) if fits is None else fits
    return dataset.sparkSession.createDataFrame([f.fit_row() for f in fits], OLS_FIT_SCHEMA)


def ols_diagnostic_frame(dataset: DataFrame, models, order_by: str = "url", fits=None) -> DataFrame:
    """Residual diagnostics of several models; Durbin-Watson follows ``order_by``."""
    fits = fit_ols(dataset, models) if fits is None else fits
    return dataset.sparkSession.createDataFrame(ols_diagnostics(dataset, fits, order_by), OLS_DIAGNOSTIC_SCHEMA)


def h2_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film: all-time critic mean with positive theatres, opening revenue and budget, and their logs.

    Running it reports the number of films as the observed metric ``rows``
    of ``h2_dataset``, without another pass over the data.
    """
    return critic_dataset(film_tables(spark, source_dir)).observe("h2_dataset", F.count(F.lit(1)).alias("rows"))


def h2_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of critic score and the three logs, pairwise deletion."""
    return correlation_matrix(critic_dataset(film_tables(spark, source_dir)), MATRIX_COLUMNS)


def h2_trend_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of each log outcome on critic score at 100 even steps."""
    return trend_lines(critic_dataset(film_tables(spark, source_dir)), SCORE, OUTCOMES)


def partial_residuals(dataset: DataFrame) -> DataFrame:
    """Per film and outcome: residuals of critic score and of the outcome after log budget.

    The fits are one aggregation; their coefficients are applied to every row.
    """
    n = dataset.count()
    if n < 3:
        return dataset.sparkSession.createDataFrame(
            [], "url string, outcome string, resid_x double, resid_y double")
    fits = simple_fits(dataset, [SCORE, *OUTCOMES], CONTROL)
    parts = [dataset.select("url", F.lit(o).alias("outcome"),
                            residual(SCORE, CONTROL, fits[SCORE]).alias("resid_x"),
                            residual(o, CONTROL, fits[o]).alias("resid_y")) for o in OUTCOMES]
    return parts[0].unionByName(parts[1])


def h2_partial_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film and outcome: residuals of critic score and of the outcome after log budget."""
    return partial_residuals(critic_dataset(film_tables(spark, source_dir)))


def h2_partial_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critic score with each log outcome, controlling for log budget; p with n - 2 degrees."""
    return partial_rows(critic_dataset(film_tables(spark, source_dir)), [(SCORE, o) for o in OUTCOMES], CONTROL)


def h2_ols_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each log outcome on critic score and log budget: coefficients, errors, tests, intervals."""
    return ols_coefficient_frame(critic_dataset(film_tables(spark, source_dir)), MODELS)


def h2_ols_fit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit statistics of the two hypothesis-2 regressions."""
    return ols_fit_frame(critic_dataset(film_tables(spark, source_dir)), MODELS)


def h2_ols_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residual diagnostics of the two hypothesis-2 regressions, Durbin-Watson in url order."""
    return ols_diagnostic_frame(critic_dataset(film_tables(spark, source_dir)), MODELS)
