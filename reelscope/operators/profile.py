"""Column profiles: counts, moments, exact quartiles, most frequent values.

Exact quartiles need order statistics.  Rather than an aggregate that keeps
every value of a column in one buffer, distinct values get the runs of
positions they cover from :func:`reelscope.operators.ordering.prefix_sums`,
and only the few positions a quartile needs are looked up.  The lookup
table has at most two rows per quantile and group; Spark broadcasts it when
its measured size allows, which it does for a profile's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.ordering import prefix_sums

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(long: DataFrame, group: str, value: str, qs: Sequence[float] = QUARTILES) -> DataFrame:
    """Quantiles per group by linear interpolation between order statistics.

    The quantile q sits at position (n - 1) q of the sorted non-null values,
    as in pandas and ``quantile_cont``.  Values are first counted per distinct
    value (combined map-side, so a value repeated by a third of the rows is
    one row per task); each distinct value then covers a run of positions,
    and the few positions a quantile needs are looked up in those runs.
    Returns ``(group, q, quantile)``.
    """
    counts = (long.select(group, value).where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    runs = prefix_sums(counts, [value], group_by=[group], weight="_n", out="_first")
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("_total"))
    targets = sizes.select(group, F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), ((F.col("_total") - 1) * q).alias("_h")) for q in qs])).alias("_t")
    ).select(group, "_t.q", "_t._h")
    bounds = targets.select(group, "q", "_h", F.floor("_h").cast("long").alias("_lo"),
                            F.ceil("_h").cast("long").alias("_hi"))
    wanted = (bounds.select(group, F.col("_lo").alias("_pos"))
              .unionByName(bounds.select(group, F.col("_hi").alias("_pos"))).distinct())
    covering = (F.col("_pos") >= F.col("_first")) & (F.col("_pos") < F.col("_first") + F.col("_n"))
    at = (runs.join(wanted, on=group, how="inner").where(covering)
          .select(group, "_pos", F.col(value).alias("_v")))
    lo = at.select(group, F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = at.select(group, F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    joined = bounds.join(lo, on=[group, "_lo"]).join(hi, on=[group, "_hi"])
    frac = F.col("_h") - F.col("_lo")
    return joined.select(group, "q", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"))


def describe(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """One row per column, in the layout of a data-frame ``describe``.

    Numeric columns get count, mean, sample standard deviation, min,
    interpolated quartiles and max.  Other columns get count, distinct values
    and the most frequent value as text with its count; ties go to the
    smallest value.
    """
    long_num = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric
    ])).alias("_c")).select("_c.*")
    stats = long_num.groupBy("column_name").agg(
        F.count("value").alias("value_count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(long_num, "column_name", "value").groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
          for q, name in zip(QUARTILES, ("q25", "q50", "q75"))])
    numeric_rows = stats.join(quartiles, on="column_name", how="left").select(
        "column_name", F.col("value_count").cast("long"), "mean",
        F.when(F.col("value_count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max",
        F.lit(None).cast("long").alias("unique_values"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("freq"))

    long_txt = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in categorical
    ])).alias("_c")).select("_c.*").where(F.col("value").isNotNull())
    per_value = long_txt.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("value_count"), F.count(F.lit(1)).alias("unique_values"), F.max("n").alias("freq"))
    top = (per_value.join(per_column.select("column_name", F.col("freq").alias("n")), on=["column_name", "n"])
           .groupBy("column_name").agg(F.min("value").alias("top")))
    text_rows = per_column.join(top, on="column_name").select(
        "column_name", F.col("value_count").cast("long"), *[F.lit(None).cast("double").alias(c) for c in
                                                           ("mean", "std", "min", "q25", "q50", "q75", "max")],
        F.col("unique_values").cast("long"), "top", F.col("freq").cast("long"))
    return numeric_rows.unionByName(text_rows)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k, planned without a full sort)."""
    return df.orderBy(*order_by).limit(n)
