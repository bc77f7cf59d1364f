"""Ranking of the opening-block variables (rows made up for the test)."""

from __future__ import annotations

from reelscope.plans.hypothesis3 import rank_correlates


def test_null_correlation_ranks_last_and_ties_go_by_name(spark):
    rows = [(float(i), float(i), float(-i), 5.0) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "criticscore_mean double, log_theatre_count double, "
                                     "log_opening_weekend_revenue double, log_production_budget double")
    got = [tuple(r) for r in rank_correlates(df).orderBy("rank").collect()]
    assert got == [(1, "log_opening_weekend_revenue", 1.0), (2, "log_theatre_count", 1.0),
                   (3, "log_production_budget", None)]
