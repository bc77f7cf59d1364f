"""Order-dependent operators that stay distributed.

A global ``row_number()`` without a partition moves every row into one task.
These helpers instead range-partition the rows, number them inside each
partition, and add per-partition offsets taken from a table with one row per
partition, so the work is spread over all tasks at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import shared_folder, shuffle_partitions


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def prefix_sums(df: DataFrame, order_by: Sequence[str], *, group_by: Sequence[str] = (),
                weight: str | None = None, out: str = "before",
                combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (or the row count) over the rows of the
    same group that come strictly earlier in ``order_by`` order.

    Rows are range-partitioned on the group and order columns, sorted and
    written to the shared checkpoint folder with their position, so all passes
    below see the same partitions even if executors are lost.  A row count
    follows from the positions alone; only weights need a running sum, and
    with it another shuffle.  The offsets table has one row per
    (partition, group), so it is broadcast with a known bound; ``group_by``
    is meant for a few groups (matrix pairs, profiled columns, models).  ``order_by``
    should order the rows of a group totally; tied rows get the same partial
    sums only when they fall in one partition.

    ``combine`` may merge rows that are equal in ``order_by`` before they are
    counted, by grouping on these columns.  The range partitions already hold
    such rows together, so this takes no further shuffle.
    """
    shared_folder(df.sparkSession)
    groups, order = _names(group_by), _names(order_by)
    by = [F.col(c).asc_nulls_last() for c in groups + order]
    weighted = df.withColumn("_w", F.col(weight).cast("long")) if weight else df
    dealt = weighted.repartitionByRange(shuffle_partitions(df.sparkSession), *by)
    dealt = combine(dealt) if combine else dealt
    ranged = (dealt.sortWithinPartitions(*by)
              .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
              .checkpoint(eager=True))
    if weight:
        inside = Window.partitionBy("_part", *groups).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    else:
        local = ranged.withColumn("_local", F.col("_at"))
    totals = ranged.groupBy("_part", *groups).agg(
        (F.sum("_w") if weight else F.count(F.lit(1))).alias("_total"), (F.lit(0) if weight else F.min("_at")).alias("_first"))
    # totals has one row per (partition, group), so this window is small even without groups.
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *groups, (F.coalesce(F.sum("_total").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    joined = local.join(F.broadcast(offsets), on=["_part", *groups], how="inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).select(*[c for c in dealt.columns if c != "_w"], out)


def assign_ids(df: DataFrame, order_by: Sequence[str], id_col: str, *,
               start: int | Column = 1, combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order_by`` order.

    The numbering depends only on the data, not on partitioning, so a rerun
    on the same rows gives the same ids.  ``order_by`` must be unique, if
    need be after ``combine`` (see :func:`prefix_sums`).
    """
    ranked = prefix_sums(df, order_by, out="_before", combine=combine)
    start_col = start if isinstance(start, Column) else F.lit(start)
    ids = (start_col.cast("long") + F.col("_before")).alias(id_col)
    return ranked.select(ids, *[c for c in ranked.columns if c not in (id_col, "_before")])


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first in ``order_by`` order.

    The order defaults to all other columns ascending with nulls last, so the
    choice is deterministic.  Runs as an aggregation of one struct per key,
    which combines map-side before the shuffle, so a hot key costs one
    partial row per task rather than all of its rows in one task.
    """
    keys = _names(keys)
    others = [c for c in df.columns if c not in keys]
    order = _names(order_by) if order_by is not None else others
    optional = {f.name for f in df.schema.fields if f.nullable}
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_null{i}")] if c in optional else []
        fields.append(F.col(c).alias(f"_val_{c}"))
    fields += [F.col(c).alias(f"_val_{c}") for c in others if c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._val_{c}").alias(c) for c in others]).select(*df.columns)
