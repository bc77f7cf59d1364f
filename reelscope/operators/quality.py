"""Key, not-null and reference checks for tables without engine constraints.

Parquet tables have no primary or foreign keys, so every constraint the
model relies on is checked here as an aggregation that returns violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a table breaks a declared key or reference."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts.

    Null keys never collide, as in SQL unique constraints.
    """
    keys = list(keys)
    present = df.where(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)) == F.lit(False))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the number of nulls in each listed column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = list(keys)
    present = child
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.join(parent.select(*keys).distinct(), on=keys, how="left_anti")


def violation_counts(checks: dict[str, DataFrame | Column]) -> DataFrame:
    """Count the rows of several violation frames in one job.

    Returns one row per check, with ``check`` and ``violations``.
    """
    frames = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
              for name, df in checks.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def require_no_violations(checks: dict[str, DataFrame]) -> None:
    """Raise :class:`ConstraintViolation` if any check has rows."""
    failed = [(r["check"], r["violations"]) for r in violation_counts(checks).collect()
              if r["violations"]]
    if failed:
        detail = ", ".join(f"{name}: {n}" for name, n in failed)
        raise ConstraintViolation(f"constraint check failed ({detail})")


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)
