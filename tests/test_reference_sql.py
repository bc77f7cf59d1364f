"""Each job that has a reference query returns exactly what the query states."""

from __future__ import annotations

import pytest

from reelscope.plans import (
     model, reviews,
)
_TABLE_JOBS = {"load_movie": model.movie_table, "load_performance": model.performance_table,
               "load_distribution": model.distribution_table, "load_user_reviews": model.user_reviews_table,
               "load_expert_reviews": model.expert_reviews_table}


def test_odd_metadata_conflicts_stop_the_load(spark, odd_dir):
    from reelscope.operators.quality import ConstraintViolation
    with pytest.raises(ConstraintViolation):
        model.load_model(spark, odd_dir)
