"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def with_results(docs: DataFrame, result: Column, fields: Sequence[str]) -> DataFrame:
    """``docs`` with the fields of a struct column added.

    A column of ``docs`` that has the name of a field is replaced by it.
    """
    replaced = {f.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in replaced]
    held = unused_name(docs, "result")
    return docs.select(*map(column, kept), result.alias(held)).select(
        *map(column, kept), *(F.col(held)[f].alias(f) for f in fields))


def share_below(key: Column, share: float) -> Column:
    """Whether a row falls in a repeatable pseudo-random share of all rows, chosen by a unique key."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000_007)) < int(share * 1_000_000_007)
