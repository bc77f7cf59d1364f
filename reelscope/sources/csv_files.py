"""CSV exports in and out.

Readers use an explicit all-text schema and never infer types.  Writers keep
leading and trailing spaces (Spark trims them by default when writing) and
write one file per partition, so large exports are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelscope.sources.staging import text_schema

# A null marker that never occurs as a whole field, so that only an empty
# unquoted field reads as null and an empty quoted field stays the empty string.
NULL_SENTINEL = "\u0001"


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Comma-separated UTF-8 with a header row; nulls written as ``NULL``.

    Quotes inside values are doubled.  The target folder must not exist.
    """
    (df.write.mode("errorifexists")
     .option("header", True).option("sep", ",").option("encoding", "UTF-8")
     .option("nullValue", "NULL").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_staging_csv(df: DataFrame, path: str, *, escape: str = "'") -> None:
    """Write text columns without a header, keeping null and empty apart.

    A null is an empty unquoted field and an empty string an empty quoted
    field; quotes inside values are escaped with ``escape``.
    """
    (df.write.mode("errorifexists")
     .option("header", False).option("sep", ",").option("encoding", "UTF-8")
     .option("quote", '"').option("escape", escape).option("quoteAll", False)
     .option("charToEscapeQuoteEscaping", "\u0000").option("emptyValue", '""').option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_raw_csv(spark: SparkSession, path: str, columns: tuple[str, ...], *,
                 header: bool = False, escape: str = "'", multiline: bool = True) -> DataFrame:
    """Read staging CSV files by position into all-text columns.

    An empty unquoted field reads as null and an empty quoted field as the
    empty string.  Rows end at a line feed; carriage returns and line feeds
    inside quoted values are kept.  Rows with the wrong number of fields
    fail the read.
    ``multiline`` keeps line breaks inside quoted values, at the cost of
    reading each file in one task; parallelism then comes from the number
    of files.  With ``'`` as the escape character a value whose last
    character is ``'`` cannot be told apart from an escaped quote; such
    files are ambiguous in this format and fail the field-count check.
    """
    schema = T.StructType(text_schema(columns).fields + [T.StructField("_corrupt", T.StringType(), True)])
    frame = (spark.read.schema(schema)
             .option("header", header).option("sep", ",")
             .option("quote", '"').option("escape", escape)
             .option("nullValue", NULL_SENTINEL).option("lineSep", "\n")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("multiLine", multiline).option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", "_corrupt")
             .csv(path))
    return frame


def require_well_formed(frame: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Fail when any row had the wrong field count; return the text columns."""
    bad = frame.where(frame["_corrupt"].isNotNull()).limit(1).collect()
    if bad:
        raise ValueError(f"malformed CSV row (wrong number of fields): {bad[0]['_corrupt']!r}")
    return frame.select(*columns)
