"""Distributed ordering helpers against brute-force answers."""

from __future__ import annotations

import random

from reelscope.operators.ordering import assign_ids, first_per_key, prefix_sums
from reelscope.operators.profile import exact_quantiles

import numpy as np
from pyspark.sql import functions as F


def test_prefix_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.randint(0, 30), rng.randint(1, 5)) for _ in range(300)]
    rows = list({(g, v): (g, v, w) for g, v, w in rows}.values())
    df = spark.createDataFrame(rows, "g string, v int, w int").repartition(5)
    got = {(r["g"], r["v"]): r["before"] for r in prefix_sums(df, ["v"], group_by=["g"], weight="w").collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(w for g2, v2, w in rows if g2 == g and v2 < v)


def test_assign_ids_ignore_partitioning(spark):
    keys = [(f"k{i:04d}", i % 7) for i in range(500)]
    one = spark.createDataFrame(keys, "k string, x int").coalesce(1)
    many = spark.createDataFrame(list(reversed(keys)), "k string, x int").repartition(9)
    a = {r["k"]: r["id"] for r in assign_ids(one, ["k"], "id").collect()}
    b = {r["k"]: r["id"] for r in assign_ids(many, ["k"], "id").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))
    assert a["k0000"] == 1 and a["k0499"] == 500


def test_assign_ids_with_start_and_repeated_rows(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    ids = sorted(r["id"] for r in assign_ids(df, ["k"], "id", start=10).collect())
    assert ids == [10, 11, 12, 13]


def test_numbering_deals_out_the_rows_once(spark, capsys):
    assign_ids(spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int"), ["k"], "id").explain()
    # The counts per partition are summed up by partition, the sorted rows stay where they are.
    assert capsys.readouterr().out.count("hashpartitioning(_part") == 1


def test_row_counts_before_each_row_of_a_group(spark):
    rows = [(g, v) for g in "abc" for v in range(40)]
    got = prefix_sums(spark.createDataFrame(rows, "g string, v int").repartition(5), ["v"], group_by=["g"])
    assert sorted(tuple(r) for r in got.collect()) == [(g, v, v) for g, v in rows]


def test_first_per_key_takes_smallest_with_nulls_last(spark):
    df = spark.createDataFrame([("a", None, "z"), ("a", 2, "y"), ("a", 2, "b"), ("b", None, None),
                                ("b", None, "q")], "k string, v int, w string")
    got = {r["k"]: (r["v"], r["w"]) for r in first_per_key(df, ["k"]).collect()}
    assert got == {"a": (2, "b"), "b": (None, "q")}


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(3)
    values = {g: [rng.uniform(-5, 5) for _ in range(rng.randint(1, 40))] for g in "pqr"}
    values["s"] = [1.0, 2.0, 3.0, 4.0]
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("p", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "v").collect()}
    for g, vs in values.items():
        for q in (0.25, 0.5, 0.75):
            assert abs(got[(g, q)] - float(np.quantile(vs, q))) < 1e-9
    assert got[("s", 0.25)] == 1.75


def test_rows_of_a_key_are_combined_before_they_are_numbered(spark):
    rows = spark.createDataFrame([(k % 20, k) for k in range(100)], "k int, v int").repartition(5)
    shuffles = []

    def largest(dealt):
        found = dealt.groupBy("k").agg(F.max("v").alias("v"))
        shuffles.append(found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange rangepartitioning"))
        shuffles.append(found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning"))
        return found
    numbered = assign_ids(rows, ["k"], "id", combine=largest).collect()
    assert sorted(tuple(r) for r in numbered) == [(k + 1, k, 80 + k) for k in range(20)]
    assert shuffles == [1, 0]
