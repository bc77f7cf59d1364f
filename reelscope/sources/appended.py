"""Tables that grow by whole parts and are kept in buckets by their key.

A part is written once and never changed; readers name the parts they want,
so a part counts from the moment that a version lists it.  Rows with equal
keys lie in the bucket of the same number, so new rows can be compared with
the stored ones while these stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.session import shuffle_partitions
from reelscope.sources.store import fingerprint

PART = "part"


class AppendedTable:
    """The parts under ``location``, whose name ends with the number of buckets."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        self.spark, self.location, self.keys = spark, location, list(keys)
        self.buckets = int(location.rpartition("-")[2])
        self.name = f"appended_{fingerprint(location)[:24]}"

    @classmethod
    def create(cls, spark: SparkSession, folder: str, keys: Sequence[str], buckets: int | None = None) -> AppendedTable:
        """A new table in ``folder``, by default with as many buckets as shuffles have partitions."""
        return cls(spark, f"{folder}/{uuid.uuid4().hex}-{buckets or shuffle_partitions(spark)}", keys)

    def _register(self, schema: T.StructType) -> None:
        """Make the table known to the session, which then reads it by buckets."""
        if self.spark.catalog.tableExists(self.name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != PART)
        keys, location = ", ".join(f"`{k}`" for k in self.keys), self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}, {PART} STRING) USING parquet PARTITIONED BY ({PART}) "
                       f"CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def append(self, rows: DataFrame) -> tuple[str, int]:
        """Write ``rows`` as a new part; return its name and number of rows."""
        part = uuid.uuid4().hex
        self._register(rows.schema)
        rows.repartition(self.buckets, *self.keys).withColumn(PART, F.lit(part)).write.insertInto(self.name)
        return part, self.read([part]).count()

    def read(self, parts: Sequence[str]) -> DataFrame:
        """The rows of the given parts."""
        if not self.spark.catalog.tableExists(self.name):
            self._register(self.spark.read.parquet(self.location).schema)
        if parts:  # other sessions may have written some
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({PART} = '{p}')" for p in parts))
        return self.spark.table(self.name).where(F.col(PART).isin(list(parts))).drop(PART)
