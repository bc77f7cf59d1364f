"""Language identification of whole texts.

A sparse multinomial logistic regression on TF-IDF weighted character
n-grams, trained with follow-the-regularised-leader steps and elastic-net
penalties; a temperature fitted on rows kept out of the training turns its
scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import share_below, with_results
from reelscope.llm.ftrl import Penalties, softmax, summed, train_in_shards

UNDETERMINED = "und"

BITS = 16
LONGEST_GRAM = 3
#: Term frequencies are given per hundred n-grams, which suits the learning rate.
PER = 100.0
#: Code points hashed at a time, so that a very long text needs little memory.
SLICE = 1 << 20
TEMPERATURES = np.geomspace(0.05, 20.0, 61)
SHARD_ROWS = 4_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, weights with the IDF folded in, biases and the temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed character n-grams of one to three lower-cased characters, slice by slice."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    for start in range(0, len(codes), SLICE):
        key = np.zeros(min(SLICE, len(codes) - start), dtype=np.uint64)
        for length in range(1, LONGEST_GRAM + 1):
            following = codes[start + length - 1:start + SLICE + length - 1]
            key = (key[:len(following)] + following + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            yield (key >> np.uint64(64 - BITS)).astype(np.int64)


def _counts(text: str) -> np.ndarray:
    total = np.zeros(1 << BITS)
    for buckets in gram_buckets(text):
        total += np.bincount(buckets, minlength=1 << BITS)
    return total


def _document_frequency(rows: pd.DataFrame) -> np.ndarray:
    """Rows with each n-gram; the last place counts the rows."""
    found = np.zeros((1 << BITS) + 1)
    for text in rows["text"]:
        seen = np.zeros((1 << BITS) + 1, dtype=bool)
        seen[-1] = True
        for buckets in gram_buckets(text):
            seen[buckets] = True
        found += seen
    return found


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       sample_rows: int = 16_000, how: Penalties = Penalties(l1=0.05, l2=0.05)) -> LanguageModel:
    """Learn the languages of ``labelled``.

    Document frequencies count every labelled text.  The classifier is fitted
    on a repeatable random sample of about ``sample_rows`` rows, of which a
    fifth only sets the temperature.  Rows without text, letters or language
    teach nothing; with no others, the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    frequency = summed(rows.select("text"), _document_frequency, (1 << BITS) + 1)
    idf = np.log((1.0 + frequency[-1]) / (1.0 + frequency[:-1])) + 1.0

    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        found = _counts(text)
        index = np.flatnonzero(found)
        return index, found[index] / found.sum() * PER * idf[index]

    total = sum(counts.values())
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    sample = rows.where(share_below(F.col("key"), min(1.0, sample_rows / total))).select("key", "text", number.alias("label"))
    checked = F.pmod(F.xxhash64(F.lit("temperature"), "key"), F.lit(5)) == 0
    weights, bias = train_in_shards(sample.where(~checked), features, 1 << BITS, len(languages),
                                    max(1, min(total, sample_rows) // SHARD_ROWS), how)
    model = LanguageModel(languages, (weights * idf[:, None] * PER).astype(np.float32), bias, 1.0)

    def losses(rows: pd.DataFrame) -> np.ndarray:
        logits = np.array([_logits(model, t) for t in rows["text"]]).reshape(-1, len(languages))
        own = rows["label"].to_numpy(dtype=np.int64)
        return np.array([-np.log(np.maximum(softmax(logits / t)[np.arange(len(own)), own], 1e-12)).sum()
                         for t in TEMPERATURES])

    loss = summed(sample.where(checked), losses, len(TEMPERATURES))
    best = float(TEMPERATURES[int(np.argmin(loss))]) if loss.any() else 1.0
    return LanguageModel(languages, model.weights, bias, best)


def _logits(model: LanguageModel, text: str) -> np.ndarray:
    total, grams = np.zeros(len(model.languages)), 0
    for buckets in gram_buckets(text):
        total += model.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
        grams += len(buckets)
    return total / max(grams, 1) + model.bias


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its calibrated probability.

    A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model knows no language.  Ties go to the language that
    comes first in the alphabet.
    """
    if text is None or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    chances = softmax(_logits(model, text) / model.temperature)
    best = int(np.argmax(chances))
    return model.languages[best], float(chances[best])


def identify_language(spark: SparkSession, docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (see :func:`predict`).

    Columns of these names are replaced; all others are kept as they are.
    """
    shared = spark.sparkContext.broadcast(model)

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([predict(shared.value, t) for t in part], columns=["lang_pred", "score"])

    return with_results(docs, _udf(batches)(F.col(text)), ("lang_pred", "score"))


def _udf(batches):
    # Not deterministic only in name: Spark then never works a prediction out twice to filter by it.
    return F.pandas_udf(batches, "lang_pred string, score double").asNondeterministic()


def held_out(key: Column) -> Column:
    """Whether a document is kept away from the training."""
    return F.crc32(key.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document.

    Learned from two thirds of the documents; ``held_out`` marks the third
    that took no part, by which the accuracy can be measured.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return identify_language(spark, documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
