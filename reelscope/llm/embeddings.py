"""Near-duplicate embeddings.

Equal vectors are reduced to one, which would else fill each other's lists of
neighbours.  The distinct ones are dealt into shards of bounded size, each with
a navigable small-world graph.  Every vector is looked up in every shard; audits against
all vectors of a shard widen the search until enough links are found, and each
link is confirmed by its cosine in double precision.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import hnsw
from reelscope.llm.components import connected_components, smallest_connected
from reelscope.llm.frames import column

SHARD_ROWS = 16_384
#: Nodes kept in view by a search, at first and after failed audits.
BEAMS = (16, 64)
AUDITED = 128
RECALL = 0.99
#: Single precision may miss a cosine by about this much; double precision decides.
SLACK = 1e-5


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.array(embeddings.tolist(), dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the graph of a shard's vectors."""
    rows = rows.sort_values("key", ignore_index=True)
    vectors = _unit(rows["embedding"])
    graph, order = hnsw.build(vectors.astype(np.float32))
    packed = io.BytesIO()
    np.savez(packed, keys=rows["key"].to_numpy()[order], copies=rows["copies"].to_numpy()[order], vectors=vectors[order],
             **{f"layer{i}": a for i, a in enumerate(graph.layers)})
    return pd.DataFrame({"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]], "graph": [packed.getvalue()]})


def _found_links(graph: hnsw.Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between queries and nodes, searched with a beam that widens until an audit finds enough of them.

    The audit compares some queries with every node: half of them had links
    in the first search.  Where the widest beam does not do, every query is
    compared with every node of the shard.
    """
    random = np.random.default_rng(len(queries))
    for beam in BEAMS:
        query, node = hnsw.within(graph, queries, least - SLACK, beam)
        linked = np.unique(query)
        checked = np.unique(np.concatenate([random.permutation(linked)[:AUDITED // 2], random.permutation(len(queries))[:AUDITED // 2]]))
        there = int((queries[checked] @ graph.vectors.T >= least - SLACK).sum())
        if int(np.isin(query, checked).sum()) >= RECALL * there:
            return query, node
    parts = [(np.nonzero(queries[at:at + 1_000] @ graph.vectors.T >= least - SLACK), at) for at in range(0, len(queries), 1_000)]
    return np.concatenate([q + at for (q, _), at in parts]), np.concatenate([n for (_, n), _ in parts])


def _search(queries: pd.DataFrame, index: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each query its number of links in a shard, copies included, and links that join all it is connected with there."""
    empty = pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="Int64"), "n": pd.Series(dtype="int64")})
    if queries.empty or index.empty:
        return empty
    held = np.load(io.BytesIO(index["graph"].iloc[0]))
    keys, vectors = held["keys"], held["vectors"]
    graph = hnsw.Graph(vectors.astype(np.float32), [held[f"layer{i}"] for i in range(len(held.files) - 3)])
    own, wanted = queries["key"].to_numpy(), _unit(queries["embedding"])
    query, node = _found_links(graph, wanted.astype(np.float32), least)
    true = own[query] != keys[node]
    query, node = query[true], node[true]
    cosine = np.concatenate([np.einsum("nd,nd->n", wanted[query[at:at + 100_000]], vectors[node[at:at + 100_000]])
                             for at in range(0, len(query), 100_000)] or [np.zeros(0)])
    query, node = query[cosine >= least], node[cosine >= least]
    if not len(query):
        return empty
    names, place = np.unique(np.concatenate([own[query], keys[node]]), return_inverse=True)
    joined = smallest_connected(len(names), place[:len(query)], place[len(query):])
    apart = joined != np.arange(len(names))
    linked, each = np.unique(query, return_inverse=True)
    counts = np.bincount(each, weights=held["copies"][node]).astype(np.int64)
    return pd.concat([pd.DataFrame({"a": own[linked], "b": pd.array([pd.NA] * len(linked), dtype="Int64"), "n": counts}),
                      pd.DataFrame({"a": names[apart], "b": pd.array(names[joined[apart]], dtype="Int64"), "n": 0})])


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", min_cosine: float = 0.95,
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with a cosine of ``min_cosine`` or more are linked; the component
    is the smallest key reachable, and its vector is kept.  Null, empty and
    zero vectors and those with null or non-finite parts link with nothing,
    and vectors of different lengths never link.
    """
    rows = vectors.select(column(key).alias("key"), column(embedding).cast("array<double>").alias("embedding"))
    usable = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    dealt = rows.where(usable).groupBy("embedding").agg(F.min("key").alias("key"), F.count("*").alias("copies")).withColumn(
        "size", F.size("embedding")).checkpoint()
    shards = max(1, -(-dealt.count() // shard_rows))
    number = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    graphs = dealt.withColumn("shard", number).groupBy("size", "shard").applyInPandas(
        _index, "size int, shard int, graph binary").checkpoint()
    numbers = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    queries = dealt.withColumn("block", number).withColumn("shard", numbers)
    found = queries.groupBy("size", "shard", "block").cogroup(
        graphs.withColumn("block", numbers).groupBy("size", "shard", "block")).applyInPandas(
        lambda q, g: _search(q, g, min_cosine), "a long, b long, n long").checkpoint()
    counts = found.where("n > 0").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))
    parts = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    distinct = dealt.join(counts, "key", "left").join(parts, "key", "left").select(
        "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component")).checkpoint()
    return rows.join(distinct, "embedding", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "key").alias("component_id"), F.coalesce(F.col("component") == F.col("key"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with a cosine of 0.95 or more, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
