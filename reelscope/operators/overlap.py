"""Groups that share many of their elements, such as films with much the same audience."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.ordering import assign_ids
from reelscope.session import shuffle_partitions

#: Pairs that one task counts, and members from which a group's pairs are counted by many tasks.
TASK_PAIRS, LARGE_GROUP = 4_000_000, 100_000


def _met(members: DataFrame, split_at: int) -> DataFrame:
    """``left`` and ``others``: a group, and groups that share one element with it, itself included.

    ``members`` has distinct rows of ``group`` and ``element``.  An element of
    more than ``split_at`` groups is split into cells, each of which holds the
    pairs between two parts of its groups, so no task gets all pairs of an
    element.
    """
    busy = members.groupBy("element").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") > split_at).select(
        "element", F.ceil(F.col("groups") / split_at).cast("int").alias("parts"))
    placed = members.join(busy, on="element", how="left").select(
        "group", "element", F.coalesce("parts", F.lit(1)).alias("parts")).withColumn(
        "part", F.pmod(F.xxhash64("group"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = placed.select("element", F.col("group").alias("left"), F.col("part").alias("row"), every.alias("column"))
    right = placed.groupBy("element", "part", "parts").agg(F.collect_list("group").alias("others")).select(
        "element", "others", F.col("part").alias("column"), every.alias("row"))
    return left.join(right, on=["element", "row", "column"]).select("left", "others")


def shared_counts(members: DataFrame, group: str, element: str, split_at: int = 200) -> DataFrame:
    """``left``, ``right`` and ``shared``: how many elements two groups have in common, for ``left`` < ``right``.

    ``members`` has distinct rows of a group and an element.  Pairs are formed
    where an element lies, for a busy element in many tasks.
    """
    rows = members.select(F.col(group).alias("group"), F.col(element).alias("element"))
    return _counts(_met(rows, split_at)).where(F.col("left") < F.col("right"))


def _counts(met: DataFrame) -> DataFrame:
    pairs = met.select("left", F.explode("others").alias("right")).where(F.col("left") != F.col("right"))
    return pairs.groupBy("left", "right").agg(F.count(F.lit(1)).alias("shared"))


def most_overlapping(members: DataFrame, group: str, element: str, most: int = 10, split_at: int = 200) -> DataFrame:
    """For each group, the ``most`` others with the largest share of common elements.

    Returns ``group``, ``rank``, ``other``, ``shared`` and ``overlap``, the
    elements in both divided by those in at least one.  Equal overlaps are
    ranked by ``other``.  Groups that share nothing with any other are left
    out; repeated rows of ``members`` count once.

    Groups stand as numbers in the order of their names, with their size in
    the low 32 bits.  What is shuffled are lists of the groups of an element,
    not pairs: the pairs of a group are formed, counted and ranked in one task,
    those of a large group counted in many.
    """
    distinct = members.select(F.col(group).alias("name"), F.col(element).alias("element")).distinct().checkpoint()
    sizes = distinct.groupBy("name").agg(F.count(F.lit(1)).alias("size"))
    numbers = assign_ids(sizes.where(F.col("name").isNotNull()), ["name"], "number").select(
        "name", F.shiftleft("number", 32).bitwiseOR(F.col("size")).alias("group")).checkpoint()
    rows = distinct.join(numbers.hint("merge"), on="name").select("group", "element")
    pairs = rows.groupBy("element").agg(F.count(F.lit(1)).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    tasks = max(shuffle_partitions(members.sparkSession), math.ceil((pairs or 0) / TASK_PAIRS))

    def size(code: str):
        return F.col(code).bitwiseAND(F.lit(2 ** 32 - 1))

    def ranked(counts: DataFrame) -> DataFrame:
        overlap = F.col("shared") / (size("left") + size("right") - F.col("shared"))
        order = Window.partitionBy("left").orderBy(F.desc("overlap"), F.asc("right"))
        return counts.withColumn("overlap", overlap).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    met, large = _met(rows, split_at), size("left") >= LARGE_GROUP
    best = ranked(_counts(met.where(~large).repartition(tasks, "left"))).unionByName(ranked(_counts(met.where(large))))
    named = best.join(numbers.select(F.col("group").alias("left"), F.col("name").alias(group)).hint("merge"), on="left").join(
        numbers.select(F.col("group").alias("right"), F.col("name").alias("other")).hint("merge"), on="right")
    return named.select(group, "rank", "other", "shared", "overlap")
