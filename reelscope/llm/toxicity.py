"""Toxicity scores of whole texts.

Logistic regression over hashed word n-grams and skip-grams, trained with
FTRL-proximal steps.  The L1 penalty leaves few weights, so the model is
small enough to send to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import share_below, with_results
from reelscope.llm.ftrl import Penalties, train_in_shards

BITS = 20
SHARD_ROWS = 5_000
#: Keeps ASCII letters and digits and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
STEM_BYTES = 6
#: Distance between the two words of a pair, and the odd factors that hash it.
PAIRS = ((1, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9), (2, 0xFF51AFD7ED558CCD, 0x85EBCA77C2B2AE63),
         (3, 0xC4CEB9FE1A85EC53, 0x27D4EB2F165667C5))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature numbers with a weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(text: str) -> np.ndarray:
    """Numbers of the distinct words, neighbouring pairs, and pairs that skip one or two words.

    Longer words also count by their beginning, which recognises inflected forms.
    """
    words = text.lower().encode("utf-8").translate(WORD_BYTES).split()
    hashed = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    stems = {word[:STEM_BYTES] for word in set(words) if len(word) > STEM_BYTES}
    keys = [hashed * np.uint64(0x9E3779B97F4A7C15),
            np.fromiter(map(zlib.crc32, stems), dtype=np.uint64, count=len(stems)) * np.uint64(0xD6E8FEB86659FD93)]
    keys += [hashed[:-gap] * np.uint64(a) + hashed[gap:] * np.uint64(b) for gap, a, b in PAIRS]
    return np.unique((np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64))


def fit_toxicity_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                       sample_rows: int = 20_000, how: Penalties = Penalties(alpha=0.5, l1=4.0, l2=0.1, epochs=2)) -> ToxicityModel:
    """Learn from rows marked 1 (toxic) or 0.

    The fit takes a repeatable random sample of about ``sample_rows`` rows.
    Rows with a null text or mark teach nothing; with no others, every score
    is one half less a hair, so nothing counts as toxic.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isin(0, 1))
    total = rows.count()
    if not total:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1e-6)
    sample = rows.where(share_below(F.col("key"), min(1.0, sample_rows / total)))

    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        found = word_features(text)
        return found, np.ones(len(found))

    weights, bias = train_in_shards(sample, features, 1 << BITS, 2, max(1, min(total, sample_rows) // SHARD_ROWS), how)
    odds = weights[:, 1] - weights[:, 0]
    used = np.flatnonzero(odds)
    return ToxicityModel(used, odds[used], float(bias[1] - bias[0]))


def toxicity(model: ToxicityModel, text: str | None) -> float:
    """Probability that a text is toxic; a null or empty text has the score of the bias alone."""
    found = word_features(text or "")
    at = np.searchsorted(model.features, found)
    at[at == len(model.features)] = 0
    known = at[model.features[at] == found] if len(model.features) else at[:0]
    return float(1.0 / (1.0 + np.exp(-np.clip(model.weights[known].sum() + model.bias, -40.0, 40.0))))


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from one half up), replacing columns of these names."""
    shared = spark.sparkContext.broadcast(model)

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            scores = np.array([toxicity(shared.value, t) for t in part], dtype=np.float64)
            yield pd.DataFrame({"score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    # Not deterministic only in name: Spark then never works a score out twice to filter by it.
    score = F.pandas_udf(batches, "score double, predicted int").asNondeterministic()
    return with_results(docs, score(F.col(text)), ("score", "predicted"))


def held_out(key: Column) -> Column:
    """Whether a document's mark is kept away from the training."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the marked ones."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    marks = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    learned = documents.join(marks.where(~held_out(F.col("doc_id"))), "doc_id")
    return score_toxicity(spark, documents, fit_toxicity_model(learned)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
