"""Benchmark decontamination with a positional inverted index.

Every task indexes the documents it reads: for each word, the sorted list of
its positions.  A benchmark passage is looked up from its rarest word: the
lists of its other words, shifted by their place in the passage, are
intersected with it until nothing or the exact occurrences are left.  The
index stays where its documents are, so no text or posting is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import column

WINDOW = 13
#: Lower-cases A-Z and keeps a-z, digits and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Words indexed at a time, and benchmark words sent to the tasks at a time.
INDEXED = 2_000_000
QUERY_WORDS = 500_000


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, lower-cased, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Passages:
    """Distinct benchmark passages as word numbers, and the items that each occurs in."""

    vocabulary: dict[bytes, int]
    windows: list[np.ndarray]
    items: list[list[str]]


def passages(items: list[tuple[object, str | None]], window: int = WINDOW) -> Passages:
    """All windows of ``window`` words of the items; a shorter item with any word is one window."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], dict[str, None]] = {}
    for item, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in words(text)]
        for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
            found.setdefault(tuple(numbers[at:at + window]), {})[str(item)] = None
    return Passages(vocabulary, [np.array(w) for w in found], [list(i) for i in found.values()])


class Postings:
    """Positional index of a run of word numbers; numbers below zero are not indexed."""

    def __init__(self, numbers: np.ndarray, n_words: int):
        known = np.flatnonzero(numbers >= 0)
        self.positions = known[np.argsort(numbers[known], kind="stable")]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(numbers[known], minlength=n_words))))

    def of(self, word: int) -> np.ndarray:
        return self.positions[self.starts[word]:self.starts[word + 1]]

    def phrase(self, window: np.ndarray) -> np.ndarray:
        """Positions at which the words of ``window`` stand one after another."""
        sizes = self.starts[window + 1] - self.starts[window]
        order = np.argsort(sizes, kind="stable")
        at = self.of(window[order[0]]) - order[0]
        for offset in order[1:]:
            if not len(at):
                break
            at = at[_holds(self.of(window[offset]), at + offset)]
        return at

    def nearby(self, window: np.ndarray, reach: int) -> np.ndarray:
        """Positions of the rarest word of ``window`` that have all its other words within ``reach`` words."""
        distinct = np.unique(window)
        order = distinct[np.argsort(self.starts[distinct + 1] - self.starts[distinct], kind="stable")]
        at = self.of(order[0])
        for word in order[1:]:
            if not len(at):
                break
            listed = self.of(word)
            following = np.searchsorted(listed, at - reach)
            at = at[(following < len(listed)) & (listed[np.minimum(following, len(listed) - 1)] <= at + reach)] \
                if len(listed) else at[:0]
        return at


def _holds(listed: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted positions are in a sorted list."""
    if not len(listed):
        return np.zeros(len(wanted), dtype=bool)
    at = np.searchsorted(listed, wanted)
    return listed[np.minimum(at, len(listed) - 1)] == wanted


def _blocks(texts: list[str | None], get) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Word numbers of the texts, in blocks of a bounded number of words but at least one text."""
    first, block, size = 0, [], 0
    for at, text in enumerate(texts):
        found = words(text)
        block.append(np.fromiter((get(w, -1) for w in found), dtype=np.int64, count=len(found)))
        size += len(found)
        if size >= INDEXED:
            yield first, block
            first, block, size = at + 1, [], 0
    if block:
        yield first, block


def search(texts: list[str | None], wanted: Passages, reach: int = 2 * WINDOW) -> list[tuple]:
    """For each text its number of words, the runs of words that passages cover, the items of these
    passages, and the items with all words of a passage close together.
    """
    results = []
    for _, block in _blocks(texts, wanted.vocabulary.get):
        # A gap as wide as the reach keeps matches within one text.
        gap = np.full(max(reach, WINDOW), -1)
        numbers = np.concatenate([part for n in block for part in (n, gap)])
        starts = np.cumsum([0] + [len(n) + len(gap) for n in block])
        index = Postings(numbers, len(wanted.vocabulary))
        change = np.zeros(len(numbers) + 1, dtype=np.int64)
        exact: list[set[str]] = [set() for _ in block]
        close: list[set[str]] = [set() for _ in block]
        for window, items in zip(wanted.windows, wanted.items, strict=True):
            near = index.nearby(window, reach)
            if not len(near):
                continue
            for doc in np.unique(np.searchsorted(starts, near, side="right") - 1):
                close[doc].update(items)
            at = index.phrase(window)
            np.add.at(change, at, 1)
            np.add.at(change, at + len(window), -1)
            for doc in np.unique(np.searchsorted(starts, at, side="right") - 1):
                exact[doc].update(items)
        covered = np.concatenate(([0], (np.cumsum(change[:-1]) > 0).astype(np.int8), [0]))
        edges = np.flatnonzero(np.diff(covered))
        first, last = edges[::2], edges[1::2]
        for doc, n in enumerate(block):
            own = slice(*np.searchsorted(first, (starts[doc], starts[doc] + len(n))))
            runs = [{"first": a, "past": b} for a, b in zip((first[own] - starts[doc]).tolist(),
                                                            (last[own] - starts[doc]).tolist(), strict=True)]
            results.append((len(n), runs, sorted(exact[doc]), sorted(close[doc])))
    return results


FOUND = ("n_words long, runs array<struct<first:long,past:long>>, items array<string>, "
         "near_items array<string>")


def _item_blocks(benchmark: DataFrame, item: str, text: str, most_words: int) -> Iterator[list[tuple[object, str | None]]]:
    """Benchmark rows in blocks of a bounded size, fetched one partition after another."""
    block, size = [], 0
    for row in benchmark.select(column(item).alias("item"), column(text).alias("text")).toLocalIterator():
        if size and size + len(row["text"] or "") // 2 > most_words:
            yield block
            block, size = [], 0
        block.append((row["item"], row["text"]))
        size += len(row["text"] or "") // 2
    yield block


def _searcher(spark: SparkSession, wanted: Passages, reach: int):
    """A function of text columns that looks for the passages."""
    shared = spark.sparkContext.broadcast(wanted)

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame(search(part.tolist(), shared.value, reach), columns=["n_words", "runs", "items", "near_items"])

    # Not deterministic only in name: Spark then never searches twice to filter by the result.
    return F.pandas_udf(batches, FOUND).asNondeterministic()


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                            text: str = "text", item: str = "item_id", item_text: str = "text",
                            window: int = WINDOW, query_words: int = QUERY_WORDS) -> DataFrame:
    """The benchmark passages in each whole text, a row for each document.

    Returned are ``key``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a passage), ``items`` (items with an exact passage), ``near_items``
    (items with all words of a passage close together, exact ones included),
    both sorted as strings, and ``contaminated``: some word is hit, and at
    least a twentieth of all are.  Null and empty texts have no words and are
    clean, as is everything if the benchmark has no words.

    The benchmark is sent to the tasks.  One of over ``query_words`` words
    goes in blocks, each held against all documents before the next.  The
    documents are then numbered and saved first, since keys may be repeated
    or null.
    """
    rows = docs.select(column(key).alias("key"), column(text).alias("text"))
    blocks = _item_blocks(benchmark, item, item_text, query_words)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        searched = _searcher(spark, passages(first, window), 2 * window)(F.col("text"))
        found = rows.select("key", searched.alias("found")).select("key", "found.*")
    else:
        rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
        parts = []
        for block in chain((first, second), blocks):
            searched = _searcher(spark, passages(block, window), 2 * window)(F.col("text"))
            parts.append(rows.select("row", "key", searched.alias("found")).select("row", "key", "found.*").checkpoint())
        lists = (F.flatten(F.collect_list(c)).alias(c) for c in ("runs", "items", "near_items"))
        found = reduce(DataFrame.unionByName, parts).groupBy("row").agg(
            F.first("key").alias("key"), F.max("n_words").alias("n_words"), *lists)
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("till"))
    hit = F.aggregate(F.array_sort("runs"), start, lambda seen, run: F.struct(
        (seen["hit"] + F.greatest(F.lit(0), run["past"] - F.greatest(run["first"], seen["till"]))).alias("hit"),
        F.greatest(seen["till"], run["past"]).alias("till")), lambda seen: seen["hit"])
    return found.withColumn("n_hit", hit).select(
        F.col("key").alias(key), "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"),
        F.array_sort(F.array_distinct("near_items")).alias("near_items"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = find_benchmark_passages(spark, spark.read.parquet(f"{source_dir}/documents.parquet"),
                                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))
