"""Connected components of very large graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node it is connected with through the given links."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        least = least[least]
        if np.array_equal(least, before):
            return least


def _pairs(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter.  Two steps alternate until nothing
    changes: every node hands its larger neighbours, then its smaller ones,
    over to the smallest node it knows.  The number of rounds grows with the
    logarithm of a component's size.  Each step is saved in the checkpoint
    folder, so lost executors cost one step, and joins only meet tables read
    from there, so that Spark can split a node with very many links.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least")).checkpoint()
        larger = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct().checkpoint()
        least = larger.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
        moved = F.when(F.col("low") == F.col("least"), _pairs(F.col("high"), F.col("low"))).otherwise(
            _pairs(F.col("low"), F.col("least")))
        edges = larger.join(least, "high").select(moved.alias("pair")).select("pair.*").distinct().checkpoint()
