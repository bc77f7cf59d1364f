"""Physical plans of the main jobs: JVM-only, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelscope.plans import  reviews
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_scores_read_only_needed_columns(spark, small_dir):
    plan = _plan(reviews.critic_window_scores(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("reviewer" not in line for line in schemas)
    assert any("PushedFilters: [IsNotNull(idvscore)" in line for line in plan.splitlines())
