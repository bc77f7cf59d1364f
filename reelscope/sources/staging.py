"""The staging exports of film data and their all-text schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the four staging exports, in file order.
SALES_COLUMNS = (
    "year", "release_date", "title", "genre", "international_box_office",
    "domestic_box_office", "worldwide_box_office", "production_budget",
    "opening_weekend", "theatre_count", "avg_run_per_theatre", "runtime",
    "keywords", "creative_type", "url", "date_normalized",
)
METADATA_COLUMNS = (
    "url", "title", "studio", "rating", "runtime", "cast", "director", "genre",
    "summary", "awards", "metascore", "userscore", "reldate",
)
USER_REVIEW_COLUMNS = ("url", "idvscore", "reviewer", "dateP")
EXPERT_REVIEW_COLUMNS = (
    "url", "reviewer", "dateP", "idvscore", "reviewer_normalized", "date_normalized",
)

# Table names of the exports as they are stored in a source folder.
METADATA = "metaclean_raw"
METADATA_BATCH = "metaclean_delta"
SALES = "box_office_raw"
USER_REVIEWS = "userreviews_raw"
EXPERT_REVIEWS = "expertreviews_raw"
WIDE_EXPERT_REVIEWS = "expert_reviews_wide"

RAW_TABLES = (METADATA, METADATA_BATCH, SALES, USER_REVIEWS, EXPERT_REVIEWS,
              WIDE_EXPERT_REVIEWS)


def text_schema(columns: tuple[str, ...]) -> T.StructType:
    """An all-string, all-nullable schema for a staging export."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def table_path(source_dir: str, name: str) -> str:
    """Location of one export inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one export of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


# Columns giving each row's place in its export: file path and row number.
ARRIVAL = ("_arrival_file", "_arrival_row")


def with_arrival(df: DataFrame) -> DataFrame:
    """Add the file path and row number of each row read from Parquet files."""
    return df.select("*", F.col("_metadata.file_path").alias(ARRIVAL[0]),
                     F.col("_metadata.row_index").alias(ARRIVAL[1]))


def read_in_order(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an export with its rows' arrival order (file path, row number)."""
    return with_arrival(read_table(spark, source_dir, name))


def read_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] = (METADATA, SALES, USER_REVIEWS, EXPERT_REVIEWS),
                 ) -> dict[str, DataFrame]:
    """Read several exports of a source folder by name, with their arrival order."""
    return {name: read_in_order(spark, source_dir, name) for name in names}


def source_state(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] = (METADATA, SALES, USER_REVIEWS, EXPERT_REVIEWS)) -> list[str]:
    """Texts that change whenever a file of the exports is added, removed, replaced or rewritten.

    Spark sums up the files' paths, sizes and modification times; their
    contents are not read.
    """
    states = []
    for name in names:
        files = spark.read.format("binaryFile").load(table_path(source_dir, name))
        state = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
        states.append(f"{name}:{files.agg(F.count('*'), F.sum(state)).first()}")
    return states
