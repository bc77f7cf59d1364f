"""Follow-the-regularised-leader training of sparse linear classifiers.

Each coordinate has its own learning rate, which falls with the gradients it
has seen, and the L1 penalty keeps a weight at exactly zero until the
evidence for it outgrows the penalty.  A bounded sample is trained in shards,
one Spark task each, and the shards' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Penalties:
    """Learning rate and penalties of the training.

    ``alpha`` and ``beta`` set the per-coordinate rate, ``l1`` and ``l2`` the
    elastic net, ``epochs`` the passes over a shard.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 4


Example = tuple[np.ndarray, np.ndarray, int]
"""Feature indices without repeats, their values, and the class number."""


def train(examples: list[Example], n_features: int, n_classes: int, how: Penalties) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x classes) and unpenalised biases of a softmax classifier.

    Examples are visited in the given order in every epoch, so equal input
    gives equal weights.
    """
    z = np.zeros((n_features, n_classes))
    n = np.zeros((n_features, n_classes))
    bias, bias_n = np.zeros(n_classes), np.zeros(n_classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - how.l1, 0.0)
        return -shrunk / ((how.beta + np.sqrt(n)) / how.alpha + how.l2)

    for _ in range(how.epochs):
        for index, value, label in examples:
            zi, ni = z[index], n[index]
            wi = weights(zi, ni)
            off = softmax(value @ wi + bias)
            off[label] -= 1.0
            gradient = value[:, None] * off
            grown = ni + gradient * gradient
            z[index] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / how.alpha * wi
            n[index] = grown
            bias_n += off * off
            bias -= how.alpha / (how.beta + np.sqrt(bias_n)) * off
    return weights(z, n), bias


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def train_in_shards(sample: DataFrame, features: Callable[[str], tuple[np.ndarray, np.ndarray]], n_features: int,
                    n_classes: int, n_shards: int, how: Penalties) -> tuple[np.ndarray, np.ndarray]:
    """Average weights and biases of one classifier per shard of a bounded sample.

    ``sample`` has the columns ``key`` (unique), ``text`` and ``label`` (the
    class number).  Only non-zero weights travel to the driver.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        examples = [(*features(text), int(label)) for text, label in zip(rows["text"], rows["label"], strict=True)]
        order = np.random.default_rng(len(examples)).permutation(len(examples))
        weights, bias = train([examples[i] for i in order], n_features, n_classes, how)
        used = np.flatnonzero(weights.any(axis=1))
        return pd.DataFrame({"index": np.append(used, -1), "weights": [*weights[used].tolist(), bias.tolist()]})

    shard = F.pmod(F.xxhash64(F.lit("shard"), "key"), F.lit(n_shards))
    fitted = sample.withColumn("shard", shard).groupBy("shard").applyInPandas(fit, "index long, weights array<double>")
    trained = fitted.toPandas()
    weights, bias = np.zeros((n_features, n_classes)), np.zeros(n_classes)
    shards = max(1, int((trained["index"] < 0).sum()))
    for index, values in zip(trained["index"], trained["weights"], strict=True):
        if index < 0:
            bias += np.asarray(values) / shards
        else:
            weights[index] += np.asarray(values) / shards
    return weights, bias


def summed(frame: DataFrame, count: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of a vector that ``count`` works out for a batch of rows.

    Each task adds up its own batches and sends one vector, added up further
    by Spark position by position.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for rows in batches:
            total += count(rows)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "part": total[at]})

    parts = frame.mapInPandas(partial, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros(size)
    total[parts["at"].to_numpy(dtype=np.int64)] = parts["part"]
    return total
