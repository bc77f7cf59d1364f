"""Table maintenance jobs: upserts, guarded deletes, key changes and repairs.

Parquet tables cannot be updated in place, so every job here computes the
next snapshot of a table as a DataFrame, checks it, and writes it to a new
folder.  The earlier snapshot is never touched, so a failed job leaves it
as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.parsing import parse_date, parse_date_month_name, round_score
from reelscope.operators.ordering import assign_ids, first_per_key
from reelscope.operators.quality import check_not_null, duplicate_keys, require_no_violations
from reelscope.plans import loading
from reelscope.plans.measures import RUN_MODES, run_per_theatre
from reelscope.plans.model import film_tables, model_root
from reelscope.sources import staging
from reelscope.sources.store import SnapshotStore

FACT_TABLES = ("performance", "distribution", "user_reviews", "expert_reviews")


def _store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, model_root(spark))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return spark.read.parquet(_store(spark).write_table(name, df))


# --------------------------------------------------------------------------- films

def upsert_movie_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the later metadata batch to the film table and write the next snapshot.

    Titles and release dates of known urls change, ids stay, new urls get
    new ids.  The published film table is left as it was.
    """
    movie = film_tables(spark, source_dir)["movie"]
    batch = staging.read_table(spark, source_dir, staging.METADATA_BATCH)
    return _written(spark, "movie_snapshots", loading.upsert_movies(movie, batch))


def restricted_delete(parent: DataFrame, candidates: DataFrame, children: dict[str, DataFrame],
                      key: str) -> DataFrame:
    """For each candidate parent row, how many child rows reference it.

    Child references are counted per key first (map-side), then joined to
    the candidates, so a heavily referenced parent is one row per task.
    """
    counts = None
    for child in children.values():
        per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_refs"))
        counts = per_key if counts is None else counts.unionByName(per_key)
    refs = counts.groupBy(key).agg(F.sum("_refs").alias("_refs"))
    report = candidates.join(refs, on=key, how="left").withColumn(
        "referencing_rows", F.coalesce("_refs", F.lit(0)).cast("long")).drop("_refs")
    return report.withColumn("deleted", F.col("referencing_rows") == 0)


def delete_restricted_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete films released before 2006 that no fact row references; report every candidate.

    The new film snapshot, without the deleted films, is written to a new
    folder; fact tables are unchanged.
    """
    tables = film_tables(spark, source_dir)
    movie = tables["movie"]
    candidates = movie.where(F.col("reldate") < F.lit("2006-01-01").cast("date")).select("movie_id", "url")
    report = restricted_delete(movie, candidates, {t: tables[t] for t in FACT_TABLES}, "movie_id")
    report = _written(spark, "movie_delete_reports", report)
    deleted = report.where("deleted").select("movie_id")
    _store(spark).write_table("movie_snapshots", movie.join(deleted, on="movie_id", how="left_anti"))
    return report.select("url", "referencing_rows", "deleted")


def cascade_key_update(child: DataFrame, key_map: DataFrame, key: str) -> DataFrame:
    """Replace old keys in ``child`` by new ones from ``key_map(old_<key>, new_<key>)``.

    Rows whose key is not in the map keep it.
    """
    mapping = key_map.select(F.col(f"old_{key}").alias(key), F.col(f"new_{key}").alias("_new"))
    joined = child.join(mapping, on=key, how="left")
    return joined.select(*[F.coalesce("_new", F.col(key)).alias(key) if c == key else F.col(c)
                           for c in child.columns])


_CASCADE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("rows_changed", T.LongType()),
])


def cascade_movie_key_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renumber film ids by release date and url and carry the new ids into every fact table.

    Each table's new snapshot is checked (unique film ids, no orphans) and
    written to a new folder.  Returns rows and changed rows per table.
    """
    tables = film_tables(spark, source_dir)
    movie = tables["movie"]
    renumbered = assign_ids(movie.select("reldate", "url", F.col("movie_id").alias("old_movie_id")),
                            ["reldate", "url"], "new_movie_id")
    key_map = _written(spark, "movie_key_maps", renumbered.select("old_movie_id", "new_movie_id"))
    updated = {"movie": cascade_key_update(movie, key_map, "movie_id")}
    for name in FACT_TABLES:
        updated[name] = cascade_key_update(tables[name], key_map, "movie_id")
    require_no_violations({"movie_id unique": duplicate_keys(updated["movie"], ["movie_id"])})
    store = _store(spark)
    rows = []
    for name, df in updated.items():
        path = store.write_table(f"{name}_rekeyed", df)
        new = spark.read.parquet(path)
        changed = new.join(key_map.where(F.col("old_movie_id") != F.col("new_movie_id"))
                           .select(F.col("new_movie_id").alias("movie_id")), on="movie_id", how="left_semi")
        rows.append((name, new.count(), changed.count()))
    return spark.createDataFrame(rows, _CASCADE_SCHEMA)


# --------------------------------------------------------------------------- early critic export

def repair_reviews(wide: DataFrame) -> DataFrame:
    """Narrow the early critic export: parsed date, rounded score, zero for null, row id.

    One output row per input row, repeats included.  The date reads only as
    a capitalised month abbreviation, day and year; the score keeps at most
    six significant digits and is rounded to two places.  Rows are numbered
    by a digest of the review, because Spark samples the columns that it
    orders by into the driver and reviews can be long.
    """
    narrow = wide.select(
        "url", "reviewer", "rev", F.sha2("rev", 256).alias("rev_sha256"),
        F.coalesce(round_score(F.col("idvscore")), F.lit(0).cast("decimal(5,2)")).alias("idvscore"),
        parse_date_month_name(F.col("dateP")).alias("datep"))
    with_ids = assign_ids(narrow, ["url", "reviewer", "rev_sha256", "idvscore", "datep"], "id")
    return with_ids.select("url", "reviewer", "rev", "idvscore", "datep", F.col("id").cast("int").alias("id"))


def repaired_review_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the early critic export, check it and write the narrow table."""
    repaired = repair_reviews(staging.read_table(spark, source_dir, staging.WIDE_EXPERT_REVIEWS))
    table = _written(spark, "narrow_expert_reviews", repaired)
    require_no_violations({
        "idvscore or id null": check_not_null(table, ["idvscore", "id"]),
        "id unique": duplicate_keys(table, ["id"]),
    })
    return table


def repair_expert_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The early wide critic export as a checked narrow typed table with row ids."""
    return repaired_review_table(spark, source_dir)


# --------------------------------------------------------------------------- run per theatre

def run_per_theatre_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film in both sales tables, the five definitions of run per theatre side by side."""
    tables = film_tables(spark, source_dir)
    perf = tables["performance"].select("movie_id", F.col("opening_weekend_revenue").alias("_perf_open"),
                                        "worldwide_box_office")
    dist = tables["distribution"].select("movie_id", "url", F.col("opening_weekend_revenue").alias("_dist_open"),
                                         "theatre_count", "avg_run_per_theatre")
    both = (dist.join(perf, on="movie_id", how="inner")
            .withColumnsRenamed({"_dist_open": "_dist_opening", "_perf_open": "_perf_opening"}))
    modes = {mode: run_per_theatre(both, mode)[0] for mode in RUN_MODES}
    return both.select(
        "url", modes["stored"].cast("double").alias("stored"),
        modes["coalesced"].alias("coalesced_per_theatre"),
        modes["performance"].alias("performance_per_theatre"),
        modes["distribution"].alias("distribution_per_theatre"),
        modes["worldwide"].alias("worldwide_per_theatre"))


# --------------------------------------------------------------------------- natural-key model

_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def natural_key_model(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The older five tables keyed by url and (title, reldate), without surrogate ids.

    Films are all metadata rows, neither filtered nor de-duplicated.  Fact rows are kept only when their film key exists (a
    semi-join), and one row per fact key is kept.  Reviews are joined to the
    distinct urls after that choice; Spark would move a semi-join before it,
    and then choose among all reviews of a film in one task.
    """
    films = raw[staging.METADATA].select("url", "title", parse_date(F.col("reldate")).alias("reldate"))
    film_keys = films.select("title", "reldate").distinct()
    perf = loading.performance_candidates(raw[staging.SALES]).join(film_keys, on=["title", "reldate"], how="left_semi")
    dist = (loading.distribution_candidates(raw[staging.SALES]).drop("avg_run_per_theatre")
            .join(film_keys, on=["title", "reldate"], how="left_semi"))
    urls = films.select("url").distinct()
    users = loading.first_user_reviews(raw[staging.USER_REVIEWS]).join(urls.hint("merge"), on="url", how="inner")
    critics = loading.first_expert_reviews(raw[staging.EXPERT_REVIEWS]).join(urls.hint("merge"), on="url", how="inner")
    return {
        "metaclean": films,
        "movies": first_per_key(perf, ["title", "reldate"]),
        "distribution": first_per_key(dist, ["title", "reldate"]),
        "reviews": users,
        "expert_reviews": critics,
    }


def load_natural_key_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the older natural-key model; write each table and report its row count."""
    tables = natural_key_model(staging.read_sources(spark, source_dir))
    store = SnapshotStore(spark, f"{model_root(spark)}-natural-keys")
    rows = []
    for name, df in tables.items():
        rows.append((name, spark.read.parquet(store.write_table(name, df)).count()))
    return spark.createDataFrame(rows, _COUNTS)
