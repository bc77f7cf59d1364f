"""Versioned table snapshots with an append-only commit log.

Plain Parquet has no transactions, so a set of tables is published in three
steps: each table is written to a fresh folder that nothing else reads; a row
is appended to a step log once that write has committed; and after all
checks pass one row per table is appended to the commit log in a single
write.  Readers take the newest commit, so they see every table of a version
or none of them.  A stopped run leaves only unreferenced folders behind, and
a restart reuses the steps that had finished.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("written_at", T.LongType(), False),
])


def fingerprint(*parts: str) -> str:
    """A stable digest of the given strings."""
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part.encode("utf-8"))
        digest.update(b"\0")
    return digest.hexdigest()


class SnapshotStore:
    """Write-once table folders under ``root`` plus step and commit logs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> DataFrame | None:
        try:
            log = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        return log.select(*_LOG_SCHEMA.names)

    def _append(self, name: str, rows: list[tuple]) -> None:
        """Add log rows as a new entry folder of their own.

        Every append writes a fresh folder, so concurrent writers never share
        a commit directory, and an entry is visible only once fully written.
        """
        entry = f"{self.root}/{name}/entry={uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(entry)

    def new_run(self) -> str:
        return uuid.uuid4().hex

    def write_step(self, run_key: str, run_id: str, table_name: str, df: DataFrame) -> tuple[str, int]:
        """Write one table of a run to a fresh folder and log it as finished.

        Returns the folder and the number of rows written.
        """
        path = f"{self.root}/tables/{table_name}/{run_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        self._append("_step_log", [(run_key, run_id, table_name, path, rows, int(time.time() * 1000))])
        return path, rows

    def finished_steps(self, run_key: str) -> dict[str, tuple[str, int]]:
        """Tables already written for ``run_key`` by earlier runs, newest first."""
        log = self._log("_step_log")
        if log is None:
            return {}
        found: dict[str, tuple[str, int]] = {}
        for row in log.where(log.run_key == run_key).orderBy(log.written_at.desc()).collect():
            found.setdefault(row["table_name"], (row["path"], row["rows"]))
        return found

    def publish(self, run_key: str, run_id: str, tables: dict[str, tuple[str, int]]) -> None:
        """Make a set of written tables the current version, in one append."""
        now = int(time.time() * 1000)
        self._append("_commit_log", [(run_key, run_id, name, path, rows, now)
                                  for name, (path, rows) in tables.items()])

    def publish_many(self, versions: dict[str, dict[str, tuple[str, int]]], run_id: str) -> None:
        """Publish several run keys' tables together, in one append."""
        now = int(time.time() * 1000)
        self._append("_commit_log", [(key, run_id, name, path, rows, now)
                                  for key, tables in versions.items() for name, (path, rows) in tables.items()])

    def published(self, run_key: str) -> dict[str, tuple[str, int]] | None:
        """Tables of the newest published version for ``run_key``, if any."""
        log = self._log("_commit_log")
        if log is None:
            return None
        rows = log.where(log.run_key == run_key).collect()
        if not rows:
            return None
        newest = max(rows, key=lambda r: (r["written_at"], r["run_id"]))["run_id"]
        return {r["table_name"]: (r["path"], r["rows"]) for r in rows if r["run_id"] == newest}

    def published_before(self, run_key: str, run_id: str) -> dict[str, tuple[str, int]] | None:
        """The newest version for ``run_key`` whose run id sorts before ``run_id``."""
        log = self._log("_commit_log")
        if log is None:
            return None
        rows = log.where((log.run_key == run_key) & (log.run_id < run_id)).collect()
        if not rows:
            return None
        newest = max(r["run_id"] for r in rows)
        return {r["table_name"]: (r["path"], r["rows"]) for r in rows if r["run_id"] == newest}

    def write_table(self, name: str, df: DataFrame) -> str:
        """Write a standalone table snapshot to a fresh folder and return it."""
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path
