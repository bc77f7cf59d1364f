"""A running profile of an export whose loads arrive one after another.

Each load is read once, to count its values and to fold them into sketches
that can be merged.  The merged sketches are kept beside the profile, so a
later load needs one small row per column of everything before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.plans.model import model_root
from reelscope.sources.store import SnapshotStore, fingerprint

#: Sizes of the sketches: the standard error of distinct counts is 0.8%, that of a median's rank about 0.2%.
DISTINCT_BITS, MEDIAN_ITEMS = 14, 1600
PROFILE, STATE = "profile", "state"
PROFILE_COLUMNS = ("load", "column_name", "rows", "non_null", "total_rows", "total_non_null", "total_distinct", "total_median")


def summarise_loads(rows: DataFrame, load: str, medians: dict[str, Column]) -> DataFrame:
    """Per load and other column of ``rows``: ``rows``, ``non_null`` and sketches of its values as text and of its numbers.

    One pass over the rows, combined in the map tasks.  ``medians`` gives, for
    the columns that have a median, their values as whole numbers.
    """
    columns = [c for c in rows.columns if c != load]
    aggregates = [F.count("*").alias("_rows")]
    for i, name in enumerate(columns):
        value = F.col(f"`{name}`")
        # The sketch passes over empty texts, so every text gets a first character.
        aggregates += [F.count(value).alias(f"_n{i}"), F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), DISTINCT_BITS).alias(f"_d{i}")]
        if name in medians:
            aggregates.append(F.kll_sketch_agg_bigint(medians[name].cast("long"), MEDIAN_ITEMS).alias(f"_m{i}"))
    per_column = [F.struct(
        F.lit(name).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("non_null"), F.col(f"_d{i}").alias("distinct"),
        (F.col(f"_m{i}") if name in medians else F.lit(None).cast("binary")).alias("numbers")) for i, name in enumerate(columns)]
    return rows.groupBy(F.col(load).alias("load")).agg(*aggregates).select("load", F.explode(F.array(*per_column)).alias("c")).select("load", "c.*")


class LoadProfiles:
    """The profile kept under ``name``.  One load at a time may be added per name."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark, self.store, self.key = spark, SnapshotStore(spark, root or model_root(spark)), fingerprint("load profiles", name)

    def _current(self, table: str) -> DataFrame | None:
        found = self.store.published(self.key)
        return self.spark.read.parquet(found[table][0]) if found else None

    def add(self, rows: DataFrame, load: str, medians: dict[str, Column] | None = None) -> None:
        """Profile the loads in ``rows``, which the column ``load`` numbers in their order.

        They must come after those added before.  Rows added earlier are
        neither read again nor changed in the profile.
        """
        new = summarise_loads(rows, load, medians or {}).checkpoint()
        state = self._current(STATE)
        first, last = new.agg(F.min("load"), F.max("load")).first()
        if first is None:
            return
        if state is not None:
            before = state.agg(F.max("load")).first()[0]
            if first <= before:
                raise ValueError(f"load {first} does not come after load {before}")
        so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        every = new.withColumn("new", F.lit(True)) if state is None else new.withColumn("new", F.lit(True)).unionByName(
            state.withColumn("new", F.lit(False)))
        merged = every.select(
            "load", "column_name", "new", "rows", "non_null", F.sum("rows").over(so_far).alias("total_rows"),
            F.sum("non_null").over(so_far).alias("total_non_null"), F.hll_union_agg("distinct").over(so_far).alias("distinct"),
            F.kll_merge_agg_bigint("numbers").over(so_far).alias("numbers")).where("new").checkpoint()
        some = F.kll_sketch_get_n_bigint("numbers") > 0
        profile = merged.withColumn("total_distinct", F.hll_sketch_estimate("distinct")).withColumn(
            "total_median", F.when(some, F.kll_sketch_get_quantile_bigint("numbers", F.lit(0.5))).cast("int")).select(*PROFILE_COLUMNS)
        earlier = self._current(PROFILE)
        carried = merged.where(F.col("load") == last).select(
            "load", "column_name", F.col("total_rows").alias("rows"), F.col("total_non_null").alias("non_null"), "distinct", "numbers")
        tables = {PROFILE: profile if earlier is None else earlier.unionByName(profile), STATE: carried}
        self.store.publish(self.key, self.store.new_run(), {
            name: (self.store.write_table(f"load_{name}", table.coalesce(1)), 0) for name, table in tables.items()})

    def profile(self) -> DataFrame:
        """One row per load and column: the load's own counts, and totals of it and all loads before it."""
        found = self._current(PROFILE)
        if found is None:
            raise ValueError("nothing has been loaded yet")
        return found
