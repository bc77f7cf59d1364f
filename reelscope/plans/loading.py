"""Load the staging exports into the typed, keyed film tables.

Five tables come out: ``movie`` (the film dimension with a surrogate id),
``performance`` and ``distribution`` (one sales row per film) and the two
review tables.  Films are identified by ``url`` in metadata and reviews and by
exact ``(title, release date)`` in sales.  The film table is joined by a
shuffle: sent to every task, it would pass through the driver, once for each
table that is built at the same time.  Every function takes and returns
DataFrames; writing and publishing happen in :mod:`reelscope.plans.model`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.parsing import (
    parse_count, parse_date, parse_date_strict_dmy, parse_money, parse_score,
)
from reelscope.functions.text import null_tokens
from reelscope.operators.ordering import assign_ids, first_per_key
from reelscope.operators.quality import ConstraintViolation
from reelscope.session import shuffle_partitions
from reelscope.sources.staging import ARRIVAL

MOVIE_COLUMNS = ("movie_id", "url", "title", "reldate")
PERFORMANCE_COLUMNS = ("movie_id", "url", "production_budget", "worldwide_box_office",
                       "opening_weekend_revenue")
DISTRIBUTION_COLUMNS = ("movie_id", "url", "opening_weekend_revenue", "theatre_count",
                        "avg_run_per_theatre")
USER_REVIEW_COLUMNS = ("review_id", "movie_id", "url", "reviewer", "datep", "idvscore")
EXPERT_REVIEW_COLUMNS = ("expert_review_id", "movie_id", "url", "reviewer",
                         "reviewer_normalized", "date", "idvscore")


def _present(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


# --------------------------------------------------------------------------- films

def qualifying_metadata(metadata: DataFrame) -> DataFrame:
    """Metadata rows that name a film: url, title and reldate are neither null
    nor empty and the date reads by :func:`parse_date`."""
    return metadata.where(_present("url") & _present("title") & _present("reldate")
                          & parse_date(F.col("reldate")).isNotNull())


def movie_candidates(metadata: DataFrame) -> DataFrame:
    """Distinct qualifying ``(url, title, reldate)`` rows of a metadata export.

    Url and title are kept as given.
    """
    return qualifying_metadata(metadata).select(
        "url", "title", parse_date(F.col("reldate")).alias("reldate")).distinct()


def movie_conflicts(candidates: DataFrame) -> dict[str, DataFrame]:
    """Urls with two (title, reldate) and (title, reldate) pairs with two urls."""
    by_url = candidates.groupBy("url").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_title = (candidates.groupBy("title", "reldate")
                .agg(F.countDistinct("url").alias("n")).where("n > 1"))
    return {"url has two (title, reldate)": by_url,
            "(title, reldate) has two urls": by_title}


def _fail_on_conflicts(checks: dict[str, DataFrame]) -> None:
    """Raise on any conflict; all checks run as one job."""
    frames = [df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("example"))
              for name, df in checks.items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    found = union.limit(5).collect()
    if found:
        raise ConstraintViolation(
            "film key conflict: " + "; ".join(f"{r['check']}: {r['example']}" for r in found))


def load_movie(metadata: DataFrame) -> DataFrame:
    """The film table: one row per url with a surrogate ``movie_id``.

    Raises :class:`ConstraintViolation` before anything is written when a url
    still has two (title, reldate) after de-duplication, or two urls share
    one.  Ids follow url order, so a rerun on the same input keeps them.
    """
    candidates = movie_candidates(metadata).checkpoint(eager=True)
    _fail_on_conflicts(movie_conflicts(candidates))
    return assign_ids(candidates, ["url"], "movie_id").select(*MOVIE_COLUMNS)


def upsert_movies(movie: DataFrame, batch_metadata: DataFrame) -> DataFrame:
    """Apply a later metadata batch to the film table, keyed by url.

    Known urls take the batch's title and reldate and keep their id; new urls
    get fresh ids after the current largest; urls absent from the batch are
    unchanged.  Fails without producing a table when a batch url has two
    (title, reldate) or the result would give one (title, reldate) two urls.
    Applying the same batch twice changes nothing.
    """
    batch = movie_candidates(batch_metadata).checkpoint(eager=True)
    _fail_on_conflicts({"url has two (title, reldate)": movie_conflicts(batch)["url has two (title, reldate)"]})
    incoming = batch.select("url", F.col("title").alias("_title"), F.col("reldate").alias("_reldate"))
    merged = movie.join(incoming, on="url", how="full")
    matched = F.col("_title").isNotNull()
    kept = merged.where(F.col("movie_id").isNotNull()).select(
        "movie_id", "url",
        F.when(matched, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(matched, F.col("_reldate")).otherwise(F.col("reldate")).alias("reldate"))
    newest = movie.agg(F.max("movie_id")).first()[0] or 0
    added = assign_ids(
        merged.where(F.col("movie_id").isNull()).select(
            "url", F.col("_title").alias("title"), F.col("_reldate").alias("reldate")),
        ["url"], "movie_id", start=newest + 1)
    result = kept.unionByName(added.select(*MOVIE_COLUMNS))
    _fail_on_conflicts({"(title, reldate) has two urls": movie_conflicts(result)["(title, reldate) has two urls"]})
    return result


# --------------------------------------------------------------------------- sales

def _link_sales(rows: DataFrame, movie: DataFrame) -> DataFrame:
    """Match sales rows to films by exact title and release date; a row without a title has no film."""
    films = movie.select("movie_id", "url", "title", "reldate").hint("merge")
    return rows.join(films, on=["title", "reldate"], how="inner")


def performance_candidates(sales: DataFrame) -> DataFrame:
    """Sales rows with a strictly formatted date and their three money values."""
    return (sales.select(
        "title",
        parse_date_strict_dmy(F.col("date_normalized")).alias("reldate"),
        parse_money(F.col("production_budget")).alias("production_budget"),
        parse_money(F.col("worldwide_box_office")).alias("worldwide_box_office"),
        parse_money(F.col("opening_weekend")).alias("opening_weekend_revenue"))
        .where(F.col("reldate").isNotNull()))


def load_performance(sales: DataFrame, movie: DataFrame) -> DataFrame:
    """Budget, worldwide gross and opening revenue, one row per matched film.

    Only rows dated exactly ``dd/MM/yyyy`` count.  With several matching rows
    the three values come from one row: the smallest, nulls last.
    """
    linked = _link_sales(performance_candidates(sales), movie)
    return first_per_key(linked.select(*PERFORMANCE_COLUMNS), ["movie_id", "url"])


def distribution_candidates(sales: DataFrame) -> DataFrame:
    """Sales rows with any readable date and their distribution values."""
    return (sales.where(F.col("date_normalized").isNotNull())
            .select(
                "title",
                parse_date(F.col("date_normalized")).alias("reldate"),
                parse_money(null_tokens(F.col("opening_weekend"))).alias("opening_weekend_revenue"),
                parse_count(null_tokens(F.col("theatre_count"))).alias("theatre_count"),
                parse_money(null_tokens(F.col("avg_run_per_theatre"))).alias("avg_run_per_theatre"))
            .where(F.col("reldate").isNotNull()))


def load_distribution(sales: DataFrame, movie: DataFrame) -> DataFrame:
    """Opening revenue, theatre count and run per theatre, one row per film.

    Rows without a normalised date are left out; the rest need a readable
    date, so this table can hold films that ``performance`` lacks.
    """
    linked = _link_sales(distribution_candidates(sales), movie)
    return first_per_key(linked.select(*DISTRIBUTION_COLUMNS), ["movie_id", "url"])


def add_sales(stored: DataFrame | None, loaded: DataFrame) -> DataFrame:
    """Stored sales rows as they are, and the loaded rows of films that had none."""
    if stored is None:
        return loaded
    return stored.unionByName(loaded.join(stored.select("movie_id"), on="movie_id", how="left_anti"))


# --------------------------------------------------------------------------- reviews

def _arrival(df: DataFrame) -> list[Column]:
    """The rows' arrival order: file path and row number when read from files,
    otherwise the frame's own row order."""
    if ARRIVAL[0] in df.columns:
        return [F.col(ARRIVAL[0]), F.col(ARRIVAL[1])]
    return [F.lit("").alias(ARRIVAL[0]), F.monotonically_increasing_id().alias(ARRIVAL[1])]


def user_review_candidates(reviews: DataFrame) -> DataFrame:
    """Qualifying user review rows, typed, with their arrival order."""
    return (reviews.where(F.col("url").isNotNull() & F.col("reviewer").isNotNull()
                          & F.col("dateP").isNotNull())
            .select("url", "reviewer", parse_date(F.col("dateP")).alias("datep"),
                    parse_score(F.col("idvscore")).alias("idvscore"), *_arrival(reviews))
            .where(F.col("datep").isNotNull()))


def _in_order(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Give the rows' arrival order as one number, ``_at``.

    Paths are long and would be shuffled with every review; files are
    numbered instead, from a table with one row per file.
    """
    file, row = ARRIVAL
    if file not in reviews.columns:
        return candidates.withColumnRenamed(row, "_at").drop(file)
    files = reviews.select(file).distinct().select(file, F.row_number().over(Window.orderBy(file)).cast("long").alias("_file"))
    return (candidates.join(F.broadcast(files), on=file, how="inner")
            .withColumn("_at", F.shiftleft("_file", 40) + F.col(row)).drop(file, row, "_file"))


def _first_users(rows: DataFrame) -> DataFrame:
    """Of user reviews sharing a key, the first to arrive."""
    return rows.groupBy(*[c for c in rows.columns if c not in ("idvscore", "_at")]).agg(F.min_by("idvscore", "_at").alias("idvscore"))


def _first_experts(rows: DataFrame) -> DataFrame:
    """Of critic reviews sharing a key, the first whole row to arrive."""
    return first_per_key(rows, EXPERT_REVIEW_KEY, ["_at"]).drop("_at")


def _together(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Bring rows sharing a key together.

    Keys seldom repeat, so combining rows before the shuffle would hold nearly
    all that a task reads, and spill, without saving much.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key)


def first_user_reviews(reviews: DataFrame) -> DataFrame:
    """Qualifying user reviews, the first to arrive per (url, reviewer, day)."""
    return _first_users(_together(_in_order(user_review_candidates(reviews), reviews), USER_REVIEW_KEY))


def first_expert_reviews(reviews: DataFrame) -> DataFrame:
    """Qualifying critic reviews, the first whole row to arrive per (url, normalised reviewer, day)."""
    return _first_experts(_together(_in_order(expert_review_candidates(reviews), reviews), EXPERT_REVIEW_KEY))


def _with_film(rows: DataFrame, movie: DataFrame) -> DataFrame:
    """Rows of known films.  Films are hashed, so that the many reviews need no sorting to find theirs."""
    return rows.join(movie.select("movie_id", "url").hint("shuffle_hash"), on="url", how="inner")


def _next_id(existing: DataFrame | None, id_col: str) -> int:
    if existing is None:
        return 1
    return (existing.agg(F.max(id_col)).first()[0] or 0) + 1


USER_REVIEW_KEY = ("url", "reviewer", "datep")
EXPERT_REVIEW_KEY = ("url", "reviewer_normalized", "date")


def linked_user_reviews(reviews: DataFrame, movie: DataFrame) -> DataFrame:
    """User reviews of known films, one per (film, reviewer, day), without ids.

    Of rows sharing a key the first to arrive is kept, as an insert that
    skips existing keys would keep it.
    """
    return _with_film(first_user_reviews(reviews), movie)


def _numbered(linked: DataFrame, existing: DataFrame | None, keys: tuple[str, ...], id_col: str,
              first: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``first`` row of each key that is not in ``existing``, with ids after its largest, in key order.

    Numbering brings rows sharing a key together, so choosing the first needs no shuffle of its own.
    """
    if existing is not None:
        linked = linked.join(existing.select(*keys), on=list(keys), how="left_anti")
    return assign_ids(linked, keys, id_col, start=_next_id(existing, id_col), combine=first)


def new_user_reviews(reviews: DataFrame, movie: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The user reviews that a load adds to the ``existing`` ones; of rows sharing a key the first to arrive is kept."""
    linked = _with_film(_in_order(user_review_candidates(reviews), reviews), movie)
    return _numbered(linked, existing, USER_REVIEW_KEY, "review_id", _first_users).select(*USER_REVIEW_COLUMNS)


def load_user_reviews(reviews: DataFrame, movie: DataFrame,
                      existing: DataFrame | None = None) -> DataFrame:
    """User reviews, one per (film, reviewer, day), linked to films by url.

    Keys already in ``existing`` keep their stored row; new rows get ids
    after the current largest, in key order.
    """
    added = new_user_reviews(reviews, movie, existing)
    return added if existing is None else existing.select(*USER_REVIEW_COLUMNS).unionByName(added)


def expert_review_candidates(reviews: DataFrame) -> DataFrame:
    """Qualifying critic review rows, typed, with their arrival order."""
    return (reviews.where(F.col("url").isNotNull() & F.col("reviewer_normalized").isNotNull()
                          & F.col("date_normalized").isNotNull())
            .select("url", "reviewer", "reviewer_normalized",
                    parse_date(F.col("date_normalized")).alias("date"),
                    parse_score(F.col("idvscore")).alias("idvscore"), *_arrival(reviews))
            .where(F.col("date").isNotNull()))


def new_expert_reviews(reviews: DataFrame, movie: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The critic reviews that a load adds to the ``existing`` ones; of rows sharing a key the first to arrive is kept whole."""
    linked = _with_film(_in_order(expert_review_candidates(reviews), reviews), movie)
    return _numbered(linked, existing, EXPERT_REVIEW_KEY, "expert_review_id", _first_experts).select(*EXPERT_REVIEW_COLUMNS)


def load_expert_reviews(reviews: DataFrame, movie: DataFrame,
                        existing: DataFrame | None = None) -> DataFrame:
    """Critic reviews, one whole row per (film, normalised reviewer, date).

    Keys already in ``existing`` keep their stored row.
    """
    added = new_expert_reviews(reviews, movie, existing)
    return added if existing is None else existing.select(*EXPERT_REVIEW_COLUMNS).unionByName(added)
