"""Does the way critics write go with a film's opening, beyond their score and the budget?"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.distributions import correlation_p
from reelscope.operators.stats import as_double
from reelscope.plans.hypothesis2 import CONTROL, OUTCOMES, SCORE, critic_dataset
from reelscope.plans.model import film_tables
from reelscope.sources import staging

FEATURES = ("wc", "analytic", "clout", "authentic", "tone", "wps", "sixltr", "dic", "posemo", "negemo", "affect", "otherp")
VARIABLES = ("value", *OUTCOMES, SCORE, CONTROL)


def language_correlations(films: DataFrame, reviews: DataFrame) -> list[tuple]:
    """Feature, outcome, films, r and p of each text feature with each opening outcome.

    A film's value is the mean of the feature over its reviews.  r correlates
    what is left of both sides after a fit on critic score and log budget;
    it follows from the covariances, which one aggregation gives for all
    features.  r and p are null below five films, with collinear controls or
    with nothing left of one side.
    """
    means = reviews.groupBy("url").agg(*[F.avg(as_double(c)).alias(c) for c in FEATURES])
    long = films.select("url", *VARIABLES[1:]).join(means, on="url", how="inner").select(
        *VARIABLES[1:], F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])).alias("f")
    ).select("f.*", *VARIABLES[1:]).where(F.col("value").isNotNull())
    size = range(len(VARIABLES))
    moments = {row["feature"]: row for row in long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.covar_pop(VARIABLES[i], VARIABLES[j]).alias(f"c{i}{j}") for i in size for j in size if i <= j]).collect()}
    rows = []
    for feature in FEATURES:
        row = moments.get(feature)
        n = row["n"] if row else 0
        cov = np.array([[row[f"c{min(i, j)}{max(i, j)}"] for j in size] for i in size]) if n >= 5 else None
        for at, outcome in enumerate(OUTCOMES, start=1):
            r = None if cov is None else _left_over_correlation(cov, at)
            rows.append((feature, outcome, n, r, None if r is None else correlation_p(r, n)))
    return rows


def _left_over_correlation(cov: np.ndarray, outcome: int) -> float | None:
    """Correlation of the first variable and an outcome, given the last two variables."""
    controls, sides = cov[-2:, -2:], [0, outcome]
    spread = controls[0, 0] * controls[1, 1]
    if spread <= 0 or spread - controls[0, 1] ** 2 <= 1e-12 * spread:
        return None
    across = cov[np.ix_(sides, [-2, -1])]
    left = cov[np.ix_(sides, sides)] - across @ np.linalg.solve(controls, across.T)
    if any(left[i, i] <= 1e-12 * cov[side, side] for i, side in enumerate(sides)):
        return None
    return float(np.clip(left[0, 1] / np.sqrt(left[0, 0] * left[1, 1]), -1, 1))


def critic_language_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each text feature of critic reviews against theatres and opening revenue, given critic score and budget."""
    films = critic_dataset(film_tables(spark, source_dir))
    reviews = staging.read_table(spark, source_dir, staging.WIDE_EXPERT_REVIEWS)
    return spark.createDataFrame(language_correlations(films, reviews), "feature string, outcome string, n long, r double, p double")
