"""Read film tables or query results from a relational database in parallel.

Spark splits the read into ``partitions`` range queries on a numeric or
date column, so each executor fetches one slice.  The bounds only shape the
slices; rows outside them are still read, by the first and last slice.
Credentials are the caller's, passed as connection properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str]) -> tuple[object, object]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              partitions: int = 8, properties: dict[str, str] | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``partition_column`` the read runs as ``partitions`` parallel range
    queries between the column's minimum and maximum; without it, one query.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = column_bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                           numPartitions=partitions, properties=props)
