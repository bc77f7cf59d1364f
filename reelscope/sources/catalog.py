"""Expose published table snapshots in the session catalog for SQL users.

The snapshot store keeps tables as write-once folders; registering them as
external Parquet tables lets analysts query the current version by name,
for example ``spark.sql("SELECT * FROM film.movie")``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the catalog if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog table ``name`` at the Parquet folder ``path``.

    An earlier registration of the name is replaced; the folders themselves
    are never touched.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.sql(f"CREATE TABLE {_quoted(name)} USING parquet LOCATION '{path}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry if present (the external folder stays)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")


def register_tables(spark: SparkSession, database: str, tables: dict[str, tuple[str, int]]) -> list[str]:
    """Register ``{table: (path, rows)}`` under ``database``; return the names."""
    ensure_database(spark, database)
    names = []
    for table, (path, _) in tables.items():
        register_table(spark, f"{database}.{table}", path)
        names.append(f"{database}.{table}")
    return names
