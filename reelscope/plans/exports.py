"""Clean the raw exports into CSV files with the export cleaner.

Each job reads one export, applies :func:`reelscope.operators.cleaning.clean_table`
and writes comma-separated UTF-8 with a header and ``NULL`` for nulls to a new
folder under the shared folder.  It returns the cleaned rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.cleaning import clean_table
from reelscope.session import shared_folder
from reelscope.sources import staging
from reelscope.sources.csv_files import write_clean_csv


def clean_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Clean one export of ``source_dir`` and write it as CSV; return the cleaned rows."""
    cleaned = clean_table(staging.read_table(spark, source_dir, table))
    write_clean_csv(cleaned, f"{shared_folder(spark)}/exports/{table}/{uuid.uuid4().hex}")
    return cleaned


def clean_metaclean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned film metadata export, also written as CSV."""
    return clean_export(spark, source_dir, staging.METADATA)


def clean_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned box-office sales export, also written as CSV."""
    return clean_export(spark, source_dir, staging.SALES)


def clean_user_review_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned user review export, also written as CSV."""
    return clean_export(spark, source_dir, staging.USER_REVIEWS)


def clean_expert_review_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned critic review export, also written as CSV."""
    return clean_export(spark, source_dir, staging.EXPERT_REVIEWS)


def clean_wide_review_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned early critic export with review text and features, also written as CSV."""
    return clean_export(spark, source_dir, staging.WIDE_EXPERT_REVIEWS)
