"""User reviews kept load by load, so that a faulty load can be withdrawn.

Every stored review knows its load.  A review whose key is already stored is
set aside, not thrown away: if the load that holds the key is withdrawn, the
review takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.ordering import assign_ids, first_per_key
from reelscope.plans import loading
from reelscope.plans.model import model_root
from reelscope.sources.appended import AppendedTable
from reelscope.sources.store import SnapshotStore, fingerprint

KEY = loading.USER_REVIEW_KEY
STORED, ASIDE, WITHDRAWN = "stored", "aside", "withdrawn"


class ReviewLoads:
    """The user reviews kept under ``name``.  One load or withdrawal at a time may run per name."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark, self.store, self.key = spark, SnapshotStore(spark, root or model_root(spark)), fingerprint("review loads", name)

    def _version(self) -> dict[str, dict[str, tuple[str, int]]]:
        """What the current version lists: parts of stored reviews and of those set aside, and withdrawn loads."""
        found: dict[str, dict[str, tuple[str, int]]] = {STORED: {}, ASIDE: {}, WITHDRAWN: {}}
        for name, entry in (self.store.published(self.key) or {}).items():
            kind, _, rest = name.partition("/")
            found[kind][rest] = entry
        return found

    def _table(self, version: dict, kind: str) -> AppendedTable:
        for location, _ in version[kind].values():
            return AppendedTable(self.spark, location, KEY)
        return AppendedTable.create(self.spark, f"{self.store.root}/tables/user_reviews_{kind}", KEY)

    def _rows(self, version: dict, kind: str) -> DataFrame | None:
        """The reviews of one kind whose load has not been withdrawn."""
        if not version[kind]:
            return None
        rows = self._table(version, kind).read(list(version[kind]))
        return rows.where(~F.col("load").isin(list(version[WITHDRAWN]))) if version[WITHDRAWN] else rows

    def _publish(self, version: dict) -> None:
        """Make a version the current one, in one append to the log."""
        self.store.publish(self.key, self.store.new_run(), {
            f"{kind}/{name}": entry for kind, entries in version.items() for name, entry in entries.items()})

    def _add(self, version: dict, kind: str, rows: DataFrame) -> None:
        table = self._table(version, kind)
        part, count = table.append(rows)
        version[kind][part] = (table.location, count)

    def _store(self, version: dict, rows: DataFrame) -> None:
        """Add rows to the stored ones, with ids that no review has had."""
        last = self._table(version, STORED).read(list(version[STORED])).agg(F.max("review_id")).first()[0] if version[STORED] else 0
        self._add(version, STORED, assign_ids(rows, KEY, "review_id", start=(last or 0) + 1).select(
            *loading.USER_REVIEW_COLUMNS, "load", "turn"))

    def load(self, load: str, reviews: DataFrame, movie: DataFrame) -> None:
        """Add an export's reviews under the name of their load; a name is used once.

        A key that is stored keeps its review, and the new one is set aside.
        """
        version = self._version()
        turn = len(version[ASIDE])
        linked = loading.linked_user_reviews(reviews, movie).select(
            "*", F.lit(load).alias("load"), F.lit(turn).alias("turn"))
        stored = self._rows(version, STORED)
        if stored is None:
            new, repeated = linked, linked.limit(0)
        else:
            met = linked.join(stored.select(*KEY, F.lit(True).alias("_held")), on=list(KEY), how="left").checkpoint()
            new, repeated = (met.where(c).drop("_held") for c in (F.col("_held").isNull(), F.col("_held").isNotNull()))
        self._store(version, new)
        self._add(version, ASIDE, repeated)
        self._publish(version)

    def withdraw(self, load: str) -> None:
        """Take a load out as if it had never arrived.

        Reviews of other loads keep their ids.  Where the load held a key,
        the first review set aside for it comes back.  Nothing changes if the
        load is unknown or already withdrawn.
        """
        version = self._version()
        stored = self._rows(version, STORED)
        if stored is None or load in version[WITHDRAWN]:
            return
        gone = stored.where(F.col("load") == load).select(*KEY)
        waiting = self._rows(version, ASIDE).where(F.col("load") != load)
        back = first_per_key(waiting.join(gone, on=list(KEY), how="left_semi"), KEY, ["turn"])
        self._store(version, back)
        version[WITHDRAWN][load] = ("", 0)
        self._publish(version)

    def reviews(self) -> DataFrame:
        """The current reviews, each with its load."""
        rows = self._rows(self._version(), STORED)
        if rows is None:
            raise ValueError("nothing has been loaded yet")
        return rows.select(*loading.USER_REVIEW_COLUMNS, "load")
