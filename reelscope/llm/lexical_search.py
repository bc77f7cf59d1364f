"""Ranked search for the documents that share the most telling terms with a query.

The index keeps a max-sketch of every document: each term is hashed to two
coordinates, and a coordinate holds the largest frequency among its terms.  A
term's impact grows with its frequency, so the smaller of its coordinates
bounds its impact from above.  A search looks all terms of a block of queries
up in the sketches, takes the documents of each query by descending bound and
scores them exactly until no bound reaches the worst kept score.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.frames import column
from reelscope.llm.ftrl import summed
from reelscope.session import shared_folder

#: Lower-cases A-Z and keeps ASCII letters and digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
#: Coordinates for each distinct term, and the most in a sketch; fewer only loosen the bounds.
COORDINATES, WIDEST = 8, 1 << 20
#: A coordinate of this value stands for any frequency from it up.
FULL = 255
#: Bounds in single precision are raised by this factor, so that rounding never puts one below the score.
SLACK = 1.0001
#: Queries, and distinct terms of them, that are looked up together.
BLOCK_QUERIES, BLOCK_TERMS = 256, 20_000
#: Numbers worked on at a time while bounds are computed.
SLAB = 1 << 21
#: Bytes of index rows that a task holds before it passes them on.
HELD_BYTES = 1 << 23
INDEX = "n_terms long, terms binary, counts binary, sketch binary"


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a text; a null text has none."""
    return Counter((text or "").encode("utf-8").translate(TERM_BYTES).split())


def term_hashes(terms: Counter[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), dtype=np.uint64, count=len(terms))


def _coordinates(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(width - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64)


def max_sketch(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The largest frequency of the terms at each coordinate."""
    width = min(WIDEST, 1 << (COORDINATES * max(len(hashes), 4) - 1).bit_length())
    sketch = np.zeros(width, dtype=np.uint8)
    for at in _coordinates(hashes, width):
        np.maximum.at(sketch, at, np.minimum(counts, FULL).astype(np.uint8))
    return sketch


def index_documents(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of ``docs`` to ``folder``, a new one, and return it.

    It has one row per document: ``key``, the number of terms, the sorted
    hashes of its distinct terms with their frequencies, and its sketch.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows, at, size = [], 0, 0
            for past, whole in enumerate(part["text"], 1):
                terms = term_counts(whole)
                hashes, counts = term_hashes(terms), np.fromiter(terms.values(), dtype=np.uint32, count=len(terms))
                order = np.argsort(hashes)
                rows.append((int(counts.sum(dtype=np.int64)), hashes[order].tobytes(), counts[order].tobytes(),
                             max_sketch(hashes, counts).tobytes()))
                size += sum(map(len, rows[-1][1:]))
                if size >= HELD_BYTES or past == len(part):
                    found = pd.DataFrame(rows, columns=["n_terms", "terms", "counts", "sketch"], index=part.index[at:past])
                    yield pd.concat([part[["key"]].iloc[at:past], found], axis=1)
                    rows, at, size = [], past, 0

    rows = docs.select(column(key).alias("key"), column(text).alias("text"))
    indexed = rows.mapInPandas(batches, f"key {rows.schema['key'].dataType.simpleString()}, {INDEX}")
    indexed.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class QueryBlock:
    """Queries looked up together: the sorted hashes of their terms, and each one's places among these."""

    terms: np.ndarray
    queries: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def impact_weights(self) -> np.ndarray:
        matrix = np.zeros((len(self.terms), len(self.queries)), dtype=np.float32)
        for number, places in enumerate(self.queries):
            matrix[places, number] = self.weights[places]
        return matrix


def query_blocks(queries: DataFrame, item: str, text: str) -> Iterator[tuple[list, QueryBlock]]:
    """The ids and terms of the queries, block by block; only one block is held at a time."""
    ids, hashed, size = [], [], 0

    def block() -> tuple[list, QueryBlock]:
        terms = np.unique(np.concatenate(hashed))
        return ids, QueryBlock(terms, [np.searchsorted(terms, h) for h in hashed])

    for row in queries.select(column(item).alias("item"), column(text).alias("text")).toLocalIterator():
        own = term_hashes(term_counts(row["text"]))
        if ids and (len(ids) == BLOCK_QUERIES or size + len(own) > BLOCK_TERMS):
            yield block()
            ids, hashed, size = [], [], 0
        ids.append(row["item"])
        hashed.append(own)
        size += len(own)
    if ids:
        yield block()


def upper_bounds(block: QueryBlock, impact_weights: np.ndarray, sketches: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """For each document and query, a score that the exact one does not exceed."""
    bounds = np.zeros((len(sketches), len(block.queries)), dtype=np.float32)
    frequencies = np.arange(FULL + 1, dtype=np.float32)
    frequencies[FULL] = 1e30
    widths = np.fromiter(map(len, sketches), dtype=np.int64, count=len(sketches))
    for width in np.unique(widths):
        low, high = _coordinates(block.terms, int(width))
        same = np.flatnonzero(widths == width)
        step = max(1, SLAB // max(len(block.terms), int(width)))
        for at in range(0, len(same), step):
            rows = same[at:at + step]
            held = np.frombuffer(b"".join(sketches[r] for r in rows), dtype=np.uint8).reshape(len(rows), width)
            found = frequencies[np.minimum(held[:, low], held[:, high])]
            impacts = np.float32(1e6) * found / (found + np.float32(0.02) * lengths[rows, None].astype(np.float32))
            bounds[rows] = impacts @ impact_weights * np.float32(SLACK)
    return bounds


def exact_scores(block: QueryBlock, query: int, terms: list[bytes], counts: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """The scores of some documents for one query, in whole numbers."""
    places = block.queries[query]
    wanted = block.terms[places]
    found = np.zeros((len(terms), len(wanted)), dtype=np.int64)
    for row, (own, often) in enumerate(zip(terms, counts, strict=True)):
        held = np.frombuffer(own, dtype=np.uint64)
        if len(held):
            at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            found[row] = np.where(held[at] == wanted, np.frombuffer(often, dtype=np.uint32)[at], 0)
    return (block.weights[places] * (1_000_000_000 * found // (1_000 * found + 20 * lengths[:, None]))).sum(axis=1)


def _order(entry: tuple) -> tuple:
    score, key = entry
    return -score, key is None, key


def _best_of_task(parts: Iterator[pd.DataFrame], block: QueryBlock, documents: int, terms: int, most: int) -> Iterator[pd.DataFrame]:
    """The best documents of one task for each query of a block."""
    best: list[list[tuple]] = [[] for _ in block.queries]
    impact_weights = block.impact_weights()
    for part in parts:
        keys, own, counts = (part[c].astype(object).where(part[c].notna(), None).tolist() for c in ("key", "terms", "counts"))
        lengths = 50 + 50 * part["n_terms"].to_numpy(dtype=np.int64) * documents // terms
        bounds = upper_bounds(block, impact_weights, part["sketch"].tolist(), lengths)
        for query, kept in enumerate(best):
            bound = bounds[:, query]
            worst = kept[-1][0] if len(kept) == most else 0
            rows = np.flatnonzero((bound > 0) & (bound >= worst))
            rows = rows[np.argsort(-bound[rows], kind="stable")]
            at, step = 0, most
            while at < len(rows) and bound[rows[at]] >= worst:
                some = rows[at:at + step]
                scores = exact_scores(block, query, [own[r] for r in some], [counts[r] for r in some], lengths[some])
                kept += [(score, keys[r]) for score, r in zip(scores.tolist(), some, strict=True) if score > 0 and score >= worst]
                kept.sort(key=_order)
                del kept[most:]
                worst = kept[-1][0] if len(kept) == most else 0
                at, step = at + step, 2 * step
    rows = [(query, key, score) for query, kept in enumerate(best) for score, key in kept]
    if rows:
        yield pd.DataFrame(rows, columns=["query", "key", "score"])


def search(index: DataFrame, queries: DataFrame, most: int = 50, key: str = "doc_id", item: str = "item_id",
           text: str = "text") -> DataFrame:
    """The up to ``most`` highest-scoring documents of each query: ``item``, ``rank``, ``key`` and ``score``.

    A term's weight is floor(1000 ln((2N + 2) / (2d + 1))) for N documents
    with terms, d of which have it.  Its impact grows with its frequency and
    shrinks for documents longer than the average.  Documents that share no
    term are left out, and so are queries without any hit; equal scores are
    ranked by ``key``, nulls last.  Repeated query rows are answered each.
    """
    spark = index.sparkSession
    key_type, item_type = index.schema["key"].dataType.simpleString(), queries.select(column(item)).schema[0].dataType.simpleString()
    documents, terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    result = spark.createDataFrame([], f"item {item_type}, rank int, key {key_type}, score long")
    for ids, block in query_blocks(queries, item, text) if documents else ():
        def holders(rows: pd.DataFrame, wanted: np.ndarray = block.terms) -> np.ndarray:
            held = np.frombuffer(b"".join(rows["terms"]), dtype=np.uint64)
            at = np.minimum(np.searchsorted(wanted, held), max(len(wanted) - 1, 0))
            return np.bincount(at[wanted[at] == held], minlength=len(wanted)) if len(wanted) else np.zeros(0)

        found = summed(index.select("terms"), holders, len(block.terms))
        block.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in found], dtype=np.int64)
        shared = spark.sparkContext.broadcast(block)

        def best(parts: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            return _best_of_task(parts, shared.value, documents, terms, most)

        hits = index.mapInPandas(best, f"query int, key {key_type}, score long")
        # Ranked within parts first, so that no task gets the hits of all tasks for a query.
        by_score = F.desc("score"), F.asc_nulls_last("key")
        for within in (("query", F.pmod(F.xxhash64("key"), F.lit(32))), ("query",)):
            hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*by_score))).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item {item_type}")
        result = result.unionByName(hits.join(names, "query").select("item", "rank", "key", "score"))
    return result.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents most like each benchmark item."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    index = index_documents(documents, f"{shared_folder(spark)}/search-index-{uuid.uuid4().hex}")
    return search(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
