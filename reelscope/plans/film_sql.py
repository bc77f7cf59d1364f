"""Analysts' SQL over the loaded film tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans.model import film_tables

#: Critic and user means of windows chosen at run time, beside the theatre count.
WINDOW_SCORES_SQL = """
WITH critics AS (
    SELECT r.movie_id, avg(r.idvscore) AS criticscore_mean, CAST(count(*) AS INT) AS critics_n
    FROM expert_reviews r JOIN movie m ON m.movie_id = r.movie_id
    WHERE r.idvscore IS NOT NULL AND datediff(r.date, m.reldate) BETWEEN -:before AND :after
    GROUP BY r.movie_id
), users AS (
    SELECT r.movie_id, avg(r.idvscore) AS userscore_mean, CAST(count(*) AS INT) AS users_n
    FROM user_reviews r JOIN movie m ON m.movie_id = r.movie_id
    WHERE r.idvscore IS NOT NULL AND datediff(r.datep, m.reldate) > :start AND datediff(r.datep, m.reldate) <= :end
    GROUP BY r.movie_id
)
SELECT m.url, criticscore_mean, critics_n, userscore_mean, users_n, d.theatre_count
FROM critics FULL JOIN users USING (movie_id)
JOIN movie m USING (movie_id)
LEFT JOIN distribution d USING (movie_id)
"""


def query_film_tables(spark: SparkSession, source_dir: str, sql: str = WINDOW_SCORES_SQL,
                      values: Mapping[str, Any] | None = None) -> DataFrame:
    """The rows of an SQL query over the film tables, with a value for each ``:name`` in it.

    The query may read ``movie``, ``performance``, ``distribution``,
    ``user_reviews`` and ``expert_reviews``, which become temporary views of
    the session.  Values are never read as SQL, and a name without a value
    stops the job.  By default it gives review scores from 14 days before
    release to the day itself, and from after day 7 to day 56.
    """
    if values is None:
        values = {"before": 14, "after": 0, "start": 7, "end": 56} if sql == WINDOW_SCORES_SQL else {}
    for name, table in film_tables(spark, source_dir).items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(values))
