"""Whole-table clean-up of spreadsheet and CSV exports.

The cleaner's steps: normalised headers, rows and then
columns that are entirely empty removed (both judged before any scrubbing),
every text cell scrubbed, and runs of dots removed from titles.  Rows are
never shuffled: the only extra pass is one aggregation that finds the empty
columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.text import clean_header, scrub_text, strip_dot_runs


class HeaderClash(ValueError):
    """Two source headers normalise to the same column name."""


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_header`; raise on a clash."""
    names = [clean_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise HeaderClash(f"headers {seen[name]!r} and {original!r} both become {name!r}")
        seen[name] = original
    return df.toDF(*names)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows where every cell is missing."""
    return df.dropna(how="all")


def empty_columns(df: DataFrame) -> list[str]:
    """Columns with no non-null value, found in one aggregation."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"_{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns where every cell is missing."""
    empty = empty_columns(df)
    return df.drop(*empty) if empty else df


def scrub_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`scrub_text` to every string column; other types pass through."""
    return df.select(*[
        scrub_text(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in exclude else F.col(f.name)
        for f in df.schema.fields])


def clean_table(df: DataFrame, title_column: str = "title") -> DataFrame:
    """The whole cleaner: headers, empty rows and columns, text scrub, title fix."""
    named = clean_names(df)
    kept = drop_empty_columns(drop_empty_rows(named))
    scrubbed = scrub_strings(kept)
    if title_column in scrubbed.columns:
        scrubbed = scrubbed.withColumn(title_column, strip_dot_runs(F.col(title_column)))
    return scrubbed
