"""Build, check and publish the five film tables as one version.

``movie`` is written first so its ids are fixed; the four fact tables are
then built against the written film table.  Before publishing, every key,
not-null column and reference is checked on the written data.  Publishing
is one append to the commit log, so readers see all five tables or none.

A stopped run can simply be started again: tables whose write finished are
reused, unfinished folders are ignored, and because ids follow key order a
rebuilt table gets the same ids.  A run on inputs that already have a
published version changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.quality import (
    check_not_null, duplicate_keys, orphans, require_no_violations,
)
from reelscope.plans import loading
from reelscope.session import shared_folder
from reelscope.sources import staging
from reelscope.sources.appended import AppendedTable
from reelscope.sources.store import SnapshotStore, fingerprint

MODEL_TABLES = ("movie", "performance", "distribution", "user_reviews", "expert_reviews")


def _logic_version() -> str:
    """Digest of the code that decides the loaded rows, so a published model
    is reused only by the code that built it."""
    from reelscope.functions import parsing, text
    from reelscope.operators import ordering
    modules = (loading, parsing, text, ordering, staging)
    sources = [Path(m.__file__).read_text(encoding="utf-8") for m in modules]
    return fingerprint(*sources, Path(__file__).read_text(encoding="utf-8"))


LOGIC_VERSION = _logic_version()


def model_root(spark: SparkSession) -> str:
    """Folder of the film model's snapshots and logs."""
    return f"{shared_folder(spark)}/film_model"


def model_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every constraint of the film model as a frame of violating rows."""
    movie = tables["movie"]
    checks = {
        "movie: movie_id unique": duplicate_keys(movie, ["movie_id"]),
        "movie: url unique": duplicate_keys(movie, ["url"]),
        "movie: (title, reldate) unique": duplicate_keys(movie, ["title", "reldate"]),
        "movie: not null": check_not_null(movie, loading.MOVIE_COLUMNS),
        "user_reviews: review_id unique": duplicate_keys(tables["user_reviews"], ["review_id"]),
        "user_reviews: key unique": duplicate_keys(tables["user_reviews"], ["movie_id", "reviewer", "datep"]),
        "user_reviews: not null": check_not_null(tables["user_reviews"],
                                                 ["review_id", "movie_id", "reviewer", "datep"]),
        "expert_reviews: expert_review_id unique": duplicate_keys(tables["expert_reviews"], ["expert_review_id"]),
        "expert_reviews: key unique": duplicate_keys(tables["expert_reviews"],
                                                     ["movie_id", "reviewer_normalized", "date"]),
        "expert_reviews: not null": check_not_null(
            tables["expert_reviews"], ["expert_review_id", "movie_id", "reviewer_normalized", "date"]),
        "performance: movie_id unique": duplicate_keys(tables["performance"], ["movie_id"]),
        "distribution: movie_id unique": duplicate_keys(tables["distribution"], ["movie_id"]),
    }
    for fact in ("performance", "distribution", "user_reviews", "expert_reviews"):
        checks[f"{fact}: movie_id not null"] = check_not_null(tables[fact], ["movie_id"])
        checks[f"{fact}: movie_id references movie"] = orphans(tables[fact], movie, ["movie_id"])
    return checks


def _builders(raw: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None):
    """How to make each table from the exports and, if there are any, the stored tables."""
    stored = stored or {}
    return {
        "movie": lambda t: (loading.upsert_movies(stored["movie"], raw[staging.METADATA]) if stored
                            else loading.load_movie(raw[staging.METADATA])),
        "performance": lambda t: loading.add_sales(
            stored.get("performance"), loading.load_performance(raw[staging.SALES], t["movie"])),
        "distribution": lambda t: loading.add_sales(
            stored.get("distribution"), loading.load_distribution(raw[staging.SALES], t["movie"])),
        "user_reviews": lambda t: loading.load_user_reviews(
            raw[staging.USER_REVIEWS], t["movie"], stored.get("user_reviews")),
        "expert_reviews": lambda t: loading.load_expert_reviews(
            raw[staging.EXPERT_REVIEWS], t["movie"], stored.get("expert_reviews")),
    }


def build_model(spark: SparkSession, source_dir: str, root: str | None = None,
                *, stop_after: str | None = None) -> dict[str, tuple[str, int]]:
    """Load, check and publish the film model; return ``{table: (path, rows)}``.

    Reuses a published version for the same inputs, and finished tables of an
    interrupted run.  ``stop_after`` ends the run right after writing the
    named table (and the tables before it), without publishing, as an
    interrupted run would.  After ``movie`` the four fact tables are built
    and written as concurrent Spark jobs.
    """
    root = root or model_root(spark)
    store = SnapshotStore(spark, root)
    raw = staging.read_sources(spark, source_dir)
    run_key = fingerprint(LOGIC_VERSION, *staging.source_state(spark, source_dir))
    published = store.published(run_key)
    if published is not None:
        return published
    finished = store.finished_steps(run_key)
    run_id = store.new_run()
    builders = _builders(raw)
    tables: dict[str, DataFrame] = {}

    def write(name: str) -> tuple[str, tuple[str, int]]:
        if name in finished:
            return name, finished[name]
        return name, store.write_step(run_key, run_id, name, builders[name](tables))

    written = dict([write("movie")])
    tables["movie"] = spark.read.parquet(written["movie"][0])
    if stop_after == "movie":
        return written
    facts = [name for name in builders if name != "movie"]
    if stop_after in facts:
        facts = facts[:facts.index(stop_after) + 1]
    # The fact tables depend only on movie, so they are written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(facts)) as pool:
        written.update(pool.map(write, facts))
    if stop_after is not None:
        return written
    for name in facts:
        tables[name] = spark.read.parquet(written[name][0])
    require_no_violations(model_checks(tables))
    store.publish(run_key, run_id, written)
    return written


REVIEW_TABLES = {
    "user_reviews": (staging.USER_REVIEWS, loading.new_user_reviews, loading.USER_REVIEW_KEY),
    "expert_reviews": (staging.EXPERT_REVIEWS, loading.new_expert_reviews, loading.EXPERT_REVIEW_KEY),
}


def load_into(spark: SparkSession, exports: dict[str, DataFrame], name: str,
              root: str | None = None) -> dict[str, DataFrame]:
    """Load exports into the film tables kept under ``name``; return the tables.

    ``exports`` holds the four staging exports by name.  The first load makes
    the tables.  A later one updates and adds films by url, and adds sales of
    films that had none and reviews whose key is not stored; every stored id,
    sales row and review stays.  Of the reviews, only new ones are written:
    each load adds a part to their tables.  Readers get all five new tables
    or, if a check fails, the earlier ones.  One load at a time may run per
    name.
    """
    store = SnapshotStore(spark, root or model_root(spark))
    key = fingerprint("tables by name", name)
    version = store.published(key) or {}
    stored = {table: spark.read.parquet(path) for table, (path, _) in version.items() if "/" not in table}
    run_id = store.new_run()
    written, tables = {}, {}
    for table, build in _builders(exports, stored).items():
        if table not in REVIEW_TABLES:
            written[table] = store.write_step(key, run_id, table, build(tables))
            tables[table] = spark.read.parquet(written[table][0])
    for table, (export, added, keys) in REVIEW_TABLES.items():
        parts = {part: place for part, place in version.items() if part.startswith(f"{table}/")}
        kept = (AppendedTable(spark, next(iter(parts.values()))[0], keys) if parts
                else AppendedTable.create(spark, f"{store.root}/tables/{table}", keys))
        earlier = kept.read([part.partition("/")[2] for part in parts]) if parts else None
        part, rows = kept.append(added(exports[export], tables["movie"], earlier))
        written |= parts | {f"{table}/{part}": (kept.location, rows)}
        tables[table] = kept.read([p.partition("/")[2] for p in written if p.startswith(f"{table}/")])
    require_no_violations(model_checks(tables))
    store.publish(key, run_id, written)
    return tables


def load_report(tables: dict[str, DataFrame], earlier: DataFrame) -> DataFrame:
    """Per film: its id now and in the ``earlier`` film table, and what the other tables hold of it."""
    report = tables["movie"].join(
        earlier.select("url", F.col("movie_id").alias("earlier_movie_id")), on="url", how="left")
    for table in MODEL_TABLES[1:]:
        rows = tables[table].groupBy("movie_id").agg(F.count(F.lit(1)).alias(f"_{table}"))
        report = report.join(rows, on="movie_id", how="left")
    return report.select(
        "movie_id", "earlier_movie_id", "url", "title", "reldate",
        F.col("_performance").isNotNull().alias("has_performance"),
        F.col("_distribution").isNotNull().alias("has_distribution"),
        *[F.coalesce(f"_{table}", F.lit(0)).cast("long").alias(table) for table in ("user_reviews", "expert_reviews")])


def film_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published film tables for a source folder, loading them if they or the exports have changed."""
    return {name: spark.read.parquet(path) for name, (path, _) in build_model(spark, source_dir).items()}


_COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                               T.StructField("rows", T.LongType(), False)])


def _row_counts(spark: SparkSession, written: dict[str, tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(name, int(written[name][1])) for name in MODEL_TABLES], _COUNTS_SCHEMA)


def load_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four staging exports into the five film tables.

    Returns one row per table with its row count.
    """
    return _row_counts(spark, build_model(spark, source_dir))


def reload_model_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the film model after runs that stopped part-way.

    Two interrupted attempts are made first, in a model folder of their own:
    one stops after writing ``movie`` and one after ``user_reviews``.  The
    final run resumes from them and publishes; a further run changes nothing.
    Returns the row counts of the published tables.
    """
    root = f"{model_root(spark)}-resume-{SnapshotStore(spark, model_root(spark)).new_run()[:8]}"
    build_model(spark, source_dir, root, stop_after="movie")
    build_model(spark, source_dir, root, stop_after="user_reviews")
    written = build_model(spark, source_dir, root)
    again = build_model(spark, source_dir, root)
    if again != written:
        raise RuntimeError("a rerun on unchanged input changed the published tables")
    return _row_counts(spark, written)


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return film_tables(spark, source_dir)[name]
    job.__name__ = f"{name}_table"
    job.__doc__ = f"The published ``{name}`` table for a source folder, loading it if needed."
    return job


movie_table = _table("movie")
performance_table = _table("performance")
distribution_table = _table("distribution")
user_reviews_table = _table("user_reviews")
expert_reviews_table = _table("expert_reviews")
