"""The approximate review reports stay within their error bounds."""

from __future__ import annotations

import math

from reelscope.plans import reviews
from reelscope.plans.model import film_tables


def _reviews(spark, source_dir):
    return film_tables(spark, source_dir)["user_reviews"].select("url", "reviewer", "idvscore").toPandas()


def test_distinct_reviewers_are_close_and_never_above_the_reviews(spark, medium_dir):
    exact = _reviews(spark, medium_dir).groupby("url", dropna=False)["reviewer"].agg(["size", "nunique"])
    rows = reviews.approx_distinct_reviewers(spark, medium_dir).collect()
    assert {r["url"]: r["reviews"] for r in rows} == exact["size"].to_dict()
    assert all(r["distinct_reviewers"] <= r["reviews"] for r in rows)
    close = [abs(r["distinct_reviewers"] - exact["nunique"][r["url"]]) <= 0.05 * exact["nunique"][r["url"]] for r in rows]
    assert sum(close) >= 0.95 * len(rows)


def test_quartiles_are_scores_near_the_exact_ranks(spark, medium_dir):
    scores = _reviews(spark, medium_dir).dropna(subset=["idvscore"]).groupby("url")["idvscore"].apply(sorted).to_dict()
    rows = {r["url"]: r for r in reviews.approx_user_score_quartiles(spark, medium_dir).collect()}
    assert rows.keys() == scores.keys()
    for url, ordered in scores.items():
        n = len(ordered)
        assert rows[url]["n"] == n
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            rank, slack = math.ceil(q * n), 0.01 * n
            near = ordered[max(0, math.ceil(rank - slack) - 1):math.floor(rank + slack)]
            assert rows[url][name] in near, (url, name)
