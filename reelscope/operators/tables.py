"""Row and column changes of a table snapshot, as DataFrame transformations.

Parquet tables are not updated in place; these return the next snapshot,
which the caller writes to a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; other rows (false or null) are untouched."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, value).otherwise(F.col(c)) for c, value in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def alter_columns(df: DataFrame, *, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None,
                  retype: Mapping[str, Column] | None = None) -> DataFrame:
    """Drop columns that exist, rename, then replace columns by expressions."""
    out = df.drop(*[c for c in drop if c in df.columns])
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if retype:
        out = out.withColumns(dict(retype))
    return out


def conform_to(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``rows`` to a target table's columns and types, ready to append.

    Columns are matched by name; a missing nullable column becomes null and
    a value that does not cast fails the job, as an insert would.
    """
    have = set(rows.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.nullable:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} is required by the target table")
    return rows.select(*cols)
