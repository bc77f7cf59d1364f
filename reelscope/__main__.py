"""Run one job from the command line and print or save its result.

    python -m reelscope load_model /data/exports
    python -m reelscope h3_partial_correlations /data/exports --show 20
    python -m reelscope run_all_analyses /data/exports --checkpoint-dir /shared/checkpoints
    python -m reelscope critic_window_scores /data/exports --output /shared/out/critic_windows

Every job takes a folder of exports (one Parquet table per export) and
writes its own tables under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from reelscope.plans import (
    analyses, audits, critic_language, exports, film_sql, hypothesis1, hypothesis2, hypothesis3, maintenance, model, reviews,
)
from reelscope.session import build_session

_MODULES = (model, exports, audits, critic_language, film_sql, maintenance, reviews, hypothesis1, hypothesis2, hypothesis3, analyses)
_TABLES = {"load_movie": model.movie_table, "load_performance": model.performance_table,
           "load_distribution": model.distribution_table, "load_user_reviews": model.user_reviews_table,
           "load_expert_reviews": model.expert_reviews_table}


def jobs() -> dict[str, object]:
    """Every job of the plans: public functions of (spark, source_dir) returning a DataFrame."""
    found = dict(_TABLES)
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            required = [p for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in required] == ["spark", "source_dir"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m reelscope", description="Run one film-data job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding the exports, one Parquet table each")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and tables, if the session has none")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="also write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"reelscope {args.job}", args.shuffle_partitions)
    if args.checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
