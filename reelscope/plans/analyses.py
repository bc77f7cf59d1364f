"""Run every hypothesis result over the loaded film tables and publish each.

The two datasets are written first and every derived result is computed
from the written tables, so the joins behind a dataset run once; results
that do not depend on each other run as concurrent Spark jobs.  Each
result goes to a fresh folder; once every result is written, one append to
the commit log makes them all current together, so a reader never sees a
half-written or half-replaced set of results.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelscope.operators.stats import (
    correlation_matrix, fit_ols, spearman_matrix, trend_lines, with_rounded_r,
)
from reelscope.plans import hypothesis1 as h1
from reelscope.plans import hypothesis2 as h2
from reelscope.plans import hypothesis3 as h3
from reelscope.plans.model import film_tables
from reelscope.session import shared_folder
from reelscope.sources.store import SnapshotStore

_REPORT = T.StructType([T.StructField("result", T.StringType()), T.StructField("rows", T.LongType())])


def analyses_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/film_analyses"


def published_result(spark: SparkSession, name: str) -> DataFrame | None:
    """The current version of one published result, if any."""
    found = SnapshotStore(spark, analyses_root(spark)).published(f"result:{name}")
    return spark.read.parquet(found[name][0]) if found else None


RESULTS = (
    "h1_tests", "h1_pearson_matrix", "h1_spearman_matrix", "h2_dataset", "h2_correlation_matrix",
    "h2_trend_lines", "h2_partial_residuals", "h2_partial_correlations", "h2_ols_coefficients",
    "h2_ols_fit_stats", "h2_ols_diagnostics", "h3_dataset", "h3_correlation_matrices", "h3_rank_correlates",
    "h3_partial_correlations", "h3_ols_coefficients", "h3_ols_fit_stats", "h3_ols_diagnostics",
    "h3_sample_counts",
)


def run_all_analyses(spark: SparkSession, source_dir: str, workers: int = 4) -> DataFrame:
    """Compute all hypothesis-1, -2 and -3 results, publish each as a table, report row counts.

    Results that do not depend on each other are computed as concurrent
    Spark jobs (``workers`` at a time): first the hypothesis-1 results and
    the two datasets, then everything derived from the written datasets.
    """
    store = SnapshotStore(spark, analyses_root(spark))
    run_id = uuid.uuid4().hex
    written: dict[str, tuple[str, int]] = {}

    def publish(name: str, make) -> tuple[str, DataFrame]:
        path = store.write_table(name, make())
        table = spark.read.parquet(path)
        written[name] = (path, table.count())
        return name, table

    t = film_tables(spark, source_dir)
    budget = h1.budget_frame(t["performance"], t["distribution"])
    matrix_rows = h1.matrix_rows(budget)
    first = {
        "h1_tests": lambda: h1.budget_tests(t["performance"], t["distribution"]),
        "h1_pearson_matrix": lambda: with_rounded_r(correlation_matrix(matrix_rows, h1.VARIABLES)),
        "h1_spearman_matrix": lambda: with_rounded_r(spearman_matrix(matrix_rows, h1.VARIABLES, row_key="movie_id")),
        "h2_dataset": lambda: h2.critic_dataset(t),
        "h3_dataset": lambda: h3.review_window_dataset(t),
    }
    with ThreadPoolExecutor(max_workers=workers) as pool:
        done = dict(pool.map(lambda item: publish(*item), first.items()))
        d2, d3 = done["h2_dataset"], done["h3_dataset"]
        fits2, fits3 = pool.map(lambda job: fit_ols(*job), [(d2, h2.MODELS), (d3, h3.MODELS)])
        second = {
            "h2_correlation_matrix": lambda: correlation_matrix(d2, h2.MATRIX_COLUMNS),
            "h2_trend_lines": lambda: trend_lines(d2, h2.SCORE, h2.OUTCOMES),
            "h2_partial_residuals": lambda: h2.partial_residuals(d2),
            "h2_partial_correlations": lambda: h2.partial_rows(d2, [(h2.SCORE, o) for o in h2.OUTCOMES], h2.CONTROL),
            "h2_ols_coefficients": lambda: h2.ols_coefficient_frame(d2, h2.MODELS, fits=fits2),
            "h2_ols_fit_stats": lambda: h2.ols_fit_frame(d2, h2.MODELS, fits=fits2),
            "h2_ols_diagnostics": lambda: h2.ols_diagnostic_frame(d2, h2.MODELS, fits=fits2),
            "h3_correlation_matrices": lambda: h3.block_matrices(d3),
            "h3_rank_correlates": lambda: h3.rank_correlates(d3),
            "h3_partial_correlations": lambda: h2.partial_rows(d3, h3.PAIRS, h3.CONTROL),
            "h3_ols_coefficients": lambda: h2.ols_coefficient_frame(d3, h3.MODELS, fits=fits3),
            "h3_ols_fit_stats": lambda: h2.ols_fit_frame(d3, h3.MODELS, fits=fits3),
            "h3_ols_diagnostics": lambda: h2.ols_diagnostic_frame(d3, h3.MODELS, fits=fits3),
            "h3_sample_counts": lambda: h3.sample_counts(d3),
        }
        list(pool.map(lambda item: publish(*item), second.items()))
    store.publish_many({f"result:{name}": {name: written[name]} for name in RESULTS}, run_id)
    return spark.createDataFrame([(name, written[name][1]) for name in RESULTS], _REPORT)
