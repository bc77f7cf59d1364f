"""Hypothesis 3: critics drive the opening, users sustain the run.

Critic scores dated around release are related to the opening (theatres,
opening revenue); user scores from the following weeks are related to the
run (run per theatre, gross after the opening weekend), each controlling for
the log of the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.bootstrap import partial_correlation_intervals
from reelscope.operators.moments import forecasts, grouped_moments
from reelscope.operators.profile import describe, preview
from reelscope.operators.stats import correlation_matrix, grouped_partial_correlations, partial_correlations
from reelscope.plans.hypothesis2 import (
    PARTIAL_SCHEMA, ols_coefficient_frame, ols_diagnostic_frame, ols_fit_frame, partial_rows,
)
from reelscope.plans.loading import qualifying_metadata
from reelscope.plans.model import film_tables
from reelscope.plans.reviews import (
    critic_consensus, critic_window, daily_scores, film_genres, reviewer_overlap, user_window,
)
from reelscope.sources import staging

CONTROL = "log_production_budget"
OPENING_BLOCK = ("criticscore_mean", "log_theatre_count", "log_opening_weekend_revenue", CONTROL)
SUSTAINING_BLOCK = ("userscore_mean", "log_avg_run_per_theatre", "log_mult_after_opening", CONTROL)
PAIRS = (("criticscore_mean", "log_theatre_count"), ("criticscore_mean", "log_opening_weekend_revenue"),
         ("userscore_mean", "log_avg_run_per_theatre"), ("userscore_mean", "log_mult_after_opening"))
MODELS = tuple((y, (x, CONTROL)) for x, y in PAIRS)

DATASET_COLUMNS = (
    "movie_id", "url", "title", "reldate", "theatre_count", "opening_weekend_revenue", "production_budget",
    "worldwide_box_office", "avg_run_per_theatre", "criticscore_mean", "critics_n", "userscore_mean",
    "users_n", "mult_after_opening", "log_theatre_count", "log_opening_weekend_revenue",
    "log_production_budget", "log_avg_run_per_theatre", "log_mult_after_opening",
)


def measures(tables: dict[str, DataFrame]) -> DataFrame:
    """Films with five positive opening and run measures, before review scores.

    These tables grow with the films, so they are joined by a shuffle: sent to
    every task, each of them would pass through the driver.
    """
    dist = tables["distribution"].where(
        F.col("theatre_count").isNotNull() & F.col("opening_weekend_revenue").isNotNull()
    ).select("movie_id", "theatre_count", "opening_weekend_revenue", "avg_run_per_theatre")
    perf = tables["performance"].where(
        F.col("production_budget").isNotNull() & F.col("worldwide_box_office").isNotNull()
        & F.col("opening_weekend_revenue").isNotNull()
    ).select("movie_id", "production_budget", "worldwide_box_office")
    films = tables["movie"].select("movie_id", "url", "title", "reldate")
    joined = films.join(dist.hint("merge"), on="movie_id", how="inner").join(
        perf.hint("merge"), on="movie_id", how="inner")
    positive = [F.col(c) > 0 for c in ("theatre_count", "opening_weekend_revenue", "production_budget",
                                       "avg_run_per_theatre", "worldwide_box_office")]
    cond = positive[0]
    for c in positive[1:]:
        cond = cond & c
    return joined.where(cond)


def with_logs(films: DataFrame) -> DataFrame:
    """Add the multiple of the opening revenue that a film grossed, and the logs of all measures."""
    mult = F.col("worldwide_box_office").cast("double") / F.col("opening_weekend_revenue").cast("double")
    logged = ("theatre_count", "opening_weekend_revenue", "production_budget", "avg_run_per_theatre")
    return films.select("*", mult.alias("mult_after_opening"),
                        *[F.log(F.col(c).cast("double")).alias(f"log_{c}") for c in logged],
                        F.log(mult).alias("log_mult_after_opening"))


def review_window_dataset(tables: dict[str, DataFrame], critic: tuple[int, int] = (7, 3),
                          user: tuple[int, int] = (3, 28)) -> DataFrame:
    """The hypothesis-3 dataset with the given critic and user windows.

    Review means are left-joined, so they are null for films without scored
    reviews in the window.
    """
    base = with_logs(measures(tables))
    critics = critic_window(tables["expert_reviews"], tables["movie"], *critic).drop("url")
    users = user_window(tables["user_reviews"], tables["movie"], *user).drop("url")
    return base.join(critics.hint("merge"), on="movie_id", how="left").join(
        users.hint("merge"), on="movie_id", how="left").select(*DATASET_COLUMNS)


def h3_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film: opening and run measures, release-window critic and sustaining-window user scores.

    Running it reports the number of films as the observed metric ``rows``
    of ``h3_dataset``, without another pass over the data.
    """
    return review_window_dataset(film_tables(spark, source_dir)).observe("h3_dataset", F.count(F.lit(1)).alias("rows"))


def block_matrices(dataset: DataFrame) -> DataFrame:
    """Listwise Pearson matrices of the opening and sustaining blocks."""
    opening = correlation_matrix(dataset, OPENING_BLOCK, listwise=True).select(F.lit("opening").alias("block"), "*")
    sustaining = correlation_matrix(dataset, SUSTAINING_BLOCK, listwise=True).select(
        F.lit("sustaining").alias("block"), "*")
    return opening.unionByName(sustaining)


def h3_correlation_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening-block and sustaining-block Pearson matrices over each block's complete rows."""
    return block_matrices(review_window_dataset(film_tables(spark, source_dir)))


def rank_correlates(dataset: DataFrame) -> DataFrame:
    """Opening-block variables ranked by absolute correlation with critic score.

    Ties go to the variable name; a null correlation ranks last.  The three
    cells are gathered into one array, sorted and numbered, all in one row.
    """
    matrix = correlation_matrix(dataset, OPENING_BLOCK, listwise=True)
    others = matrix.where((F.col("col_x") == "criticscore_mean") & (F.col("col_y") != "criticscore_mean"))
    cells = others.agg(F.collect_list(F.struct(F.col("col_y").alias("variable"), F.abs("r").alias("abs_r")))
                       .alias("cells"))

    def order(left, right):
        by_name = (F.when(left["variable"] < right["variable"], -1)
                   .when(left["variable"] > right["variable"], 1).otherwise(0))
        la, ra = left["abs_r"], right["abs_r"]
        return (F.when(la.isNull() & ra.isNull(), by_name).when(la.isNull(), 1).when(ra.isNull(), -1)
                .when(la > ra, -1).when(la < ra, 1).otherwise(by_name))

    ranked = cells.select(F.posexplode(F.array_sort("cells", order)).alias("pos", "cell"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "cell.variable", "cell.abs_r")


def h3_rank_correlates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening-block variables ranked by absolute correlation with critic score."""
    return rank_correlates(review_window_dataset(film_tables(spark, source_dir)))


def h3_partial_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget-adjusted partial correlations of the two scores with their outcomes."""
    return partial_rows(review_window_dataset(film_tables(spark, source_dir)), PAIRS, CONTROL)


def genre_partial_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The budget-adjusted partial correlations within each genre.

    Does the opening-versus-run pattern hold inside genres?  A film counts
    once in each genre that its metadata rows list.
    """
    tables = film_tables(spark, source_dir)
    metadata = qualifying_metadata(staging.read_table(spark, source_dir, staging.METADATA))
    films = film_genres(metadata, tables["movie"]).select("movie_id", "genre").join(
        review_window_dataset(tables), on="movie_id", how="inner")
    found = grouped_partial_correlations(films, "genre", [(x, y, CONTROL) for x, y in PAIRS])
    rows = [(genre, x, y, CONTROL, res.n, res.r, res.p)
            for genre, results in found.items() for (x, y), res in zip(PAIRS, results)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("genre", T.StringType()), *PARTIAL_SCHEMA.fields]))


def h3_ols_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four hypothesis-3 regressions: coefficients, errors, tests and intervals."""
    return ols_coefficient_frame(review_window_dataset(film_tables(spark, source_dir)), MODELS)


def h3_ols_fit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit statistics of the four hypothesis-3 regressions."""
    return ols_fit_frame(review_window_dataset(film_tables(spark, source_dir)), MODELS)


def h3_ols_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residual diagnostics of the four hypothesis-3 regressions, Durbin-Watson in url order."""
    return ols_diagnostic_frame(review_window_dataset(film_tables(spark, source_dir)), MODELS)


FORECAST_SCHEMA = T.StructType([
    T.StructField("response", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("baseline_rmse", T.DoubleType()),
])


def yearly_forecasts(dataset: DataFrame) -> DataFrame:
    """How well the regressions, fitted on the films of earlier years, predict each year's films.

    One aggregation gives the moments of each year; those of all earlier
    years are their sum, so no film is read again for a later fit.
    """
    found = grouped_moments(dataset.withColumn("year", F.year("reldate")), MODELS, "year")
    rows = [(response, *row) for response, years in found.items() for row in forecasts(years)]
    return dataset.sparkSession.createDataFrame(rows, FORECAST_SCHEMA)


def forecast_by_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do the regressions predict films that they have not seen?  Errors by release year, on the log scale."""
    return yearly_forecasts(review_window_dataset(film_tables(spark, source_dir)))


INTERVAL_SCHEMA = T.StructType([*PARTIAL_SCHEMA.fields[:-1], T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())])


def partial_intervals(dataset: DataFrame, least_rows: int = 10) -> DataFrame:
    """The budget-adjusted partial correlations with 95% bootstrap intervals, which assume no distribution.

    With fewer than ``least_rows`` complete films there is no interval.
    """
    triples = [(x, y, CONTROL) for x, y in PAIRS]
    data = dataset.select("movie_id", *dict.fromkeys(c for t in triples for c in t)).checkpoint()
    found = zip(triples, partial_correlations(data, triples), partial_correlation_intervals(data, triples, "movie_id"), strict=True)
    rows = [(*triple, full.n, full.r, *(interval if interval and full.n >= least_rows and full.r is not None else (None, None)))
            for triple, full, interval in found]
    return dataset.sparkSession.createDataFrame(rows, INTERVAL_SCHEMA)


def h3_bootstrap_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget-adjusted partial correlations of hypothesis 3 with bootstrap confidence intervals."""
    return partial_intervals(review_window_dataset(film_tables(spark, source_dir)))


def sample_counts(d: DataFrame) -> DataFrame:
    """Dataset rows and how many have a critic window mean, a user window mean, or both."""
    critic, user = F.col("criticscore_mean").isNotNull(), F.col("userscore_mean").isNotNull()
    return d.agg(F.count(F.lit(1)).alias("rows"), F.count_if(critic).alias("with_critic_mean"),
                 F.count_if(user).alias("with_user_mean"), F.count_if(critic & user).alias("with_both"))


def h3_sample_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dataset rows and how many have a critic window mean, a user window mean, or both."""
    return sample_counts(review_window_dataset(film_tables(spark, source_dir)))


SWEEP_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()), T.StructField("y", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("r", T.DoubleType()), T.StructField("p", T.DoubleType()),
])
CRITIC_GRID = [(lo, hi) for lo in (0, 3, 7, 14) for hi in (0, 3, 7)]
USER_GRID = [(lo, hi) for lo in (0, 3, 7) for hi in (14, 28, 56)]


def _window_sums(reviews: DataFrame, movie: DataFrame, date_col: str, grid, prefix: str,
                 include_lo: bool) -> DataFrame:
    """Per film, score sums and counts for every window of ``grid`` in one pass."""
    daily = daily_scores(reviews, date_col).join(movie.select("movie_id", "reldate"), on="movie_id")
    offset = F.datediff("day", "reldate")
    aggs = []
    for lo, hi in grid:
        lower = (offset >= -lo) if include_lo else (offset > lo)
        inside = lower & (offset <= hi)
        aggs += [F.sum(F.when(inside, F.col("_sum"))).alias(f"{prefix}_{lo}_{hi}_sum"),
                 F.sum(F.when(inside, F.col("_n"))).alias(f"{prefix}_{lo}_{hi}_n")]
    wide = daily.groupBy("movie_id").agg(*aggs)
    return wide.select("movie_id", *[
        (F.col(f"{prefix}_{lo}_{hi}_sum") / F.col(f"{prefix}_{lo}_{hi}_n")).alias(f"{prefix}_{lo}_{hi}")
        for lo, hi in grid])


def window_sweep(tables: dict[str, DataFrame]) -> DataFrame:
    """Partial correlations of hypothesis 3 over a grid of review windows.

    Critic windows run from ``lo`` days before to ``hi`` days after release,
    user windows from after day ``lo`` to day ``hi``.  All window means are
    computed in one aggregation per review table and all correlations in one
    more, rather than rebuilding the dataset per window.
    """
    base = with_logs(measures(tables))
    critics = _window_sums(tables["expert_reviews"], tables["movie"], "date", CRITIC_GRID, "c", True)
    users = _window_sums(tables["user_reviews"], tables["movie"], "datep", USER_GRID, "u", False)
    data = base.join(critics, on="movie_id", how="left").join(users, on="movie_id", how="left")
    keys, triples = [], []
    for side, grid, prefix, outcomes in (("critic", CRITIC_GRID, "c", PAIRS[:2]), ("user", USER_GRID, "u", PAIRS[2:])):
        for lo, hi in grid:
            for _, y in outcomes:
                keys.append((side, lo, hi, y))
                triples.append((f"{prefix}_{lo}_{hi}", y, CONTROL))
    results = partial_correlations(data, triples)
    rows = [(*key, res.n, res.r, res.p) for key, res in zip(keys, results)]
    return data.sparkSession.createDataFrame(rows, SWEEP_SCHEMA)


def window_sensitivity_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hypothesis-3 partial correlations for each critic and user window of a grid."""
    return window_sweep(film_tables(spark, source_dir))


NUMERIC_PROFILE = DATASET_COLUMNS[4:]
TEXT_PROFILE = ("url", "title", "reldate")


def describe_h3_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-by-column profile of the hypothesis-3 dataset (all columns but the id)."""
    return describe(review_window_dataset(film_tables(spark, source_dir)), [c for c in NUMERIC_PROFILE if c not in TEXT_PROFILE],
                    TEXT_PROFILE)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten rows of the hypothesis-3 dataset, the first by url."""
    return preview(review_window_dataset(film_tables(spark, source_dir)), ["url"], 10)


CONSENSUS_PAIRS = (("score_std", "log_theatre_count"), ("score_std", "log_opening_weekend_revenue"))


def critic_consensus_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does critics' agreement matter beyond their mean score?

    Over the hypothesis-3 films, the spread of release-window critic scores
    (sample standard deviation) is correlated with log theatres and log
    opening revenue, controlling for log budget, with p from n - 2 degrees.
    """
    tables = film_tables(spark, source_dir)
    spread = critic_consensus(tables["expert_reviews"], tables["movie"]).select("url", "score_std")
    data = review_window_dataset(tables).join(spread.hint("merge"), on="url", how="left")
    return partial_rows(data, CONSENSUS_PAIRS, CONTROL)


AUDIENCE_PAIRS = (("returning_share", "log_avg_run_per_theatre"), ("returning_share", "log_mult_after_opening"))


def audience_dataset(tables: dict[str, DataFrame]) -> DataFrame:
    """The hypothesis-3 films with the share of release-window user reviewers who review again in the sustaining window."""
    overlap = reviewer_overlap(tables["user_reviews"], tables["movie"])
    share = overlap.select("url", F.when(F.col("release_reviewers") > 0,
                                         F.col("both_windows") / F.col("release_reviewers")).alias("returning_share"))
    return review_window_dataset(tables).join(share.hint("merge"), on="url", how="left")


def sustaining_audience_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do films whose early user reviewers come back run longer?

    Over the hypothesis-3 films, the share of release-window user reviewers
    who review again in the sustaining window is correlated with log run per
    theatre and log multiplier after the opening, controlling for log
    budget, with p from n - 2 degrees.
    """
    return partial_rows(audience_dataset(film_tables(spark, source_dir)), AUDIENCE_PAIRS, CONTROL)
