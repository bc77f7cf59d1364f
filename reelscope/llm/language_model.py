"""How likely texts are: an interpolated n-gram model with modified Kneser-Ney smoothing.

Spark counts the n-grams.  Every shard of them is stored as sorted arrays of
64-bit hashes with their counts, in files of the shared folder.  Workers map
these files into memory while they score texts, so that only the parts that a
text needs are read and no worker holds the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import column, share_below, with_results
from reelscope.session import shared_folder, shuffle_partitions

#: Stand for the end of a text and the places before its first word; no word has a space.
END, BEGIN = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b" ", b"  "))
NOTHING = np.uint64(0)
#: Tokens whose n-grams are counted, and looked up, together.
HELD_TOKENS = 1 << 19
#: Bytes of a text that are split into words at a time.
SLICE = 1 << 24
#: Texts by which contexts are found that are frequent enough to be spread, and the share of the n-grams that such a one has.
SAMPLE_ROWS, SPREAD_SHARE = 2_000, 0.002
BLOCKS = "shard int, contexts binary, words binary, counts binary, tokens binary"
SUMS = "about string, a long, b long, c long, d long"


@dataclass
class NgramModel:
    """Where the arrays are, and the few numbers that concern all of them.

    ``spread`` holds the contexts whose n-grams lie in all shards, and ``totals`` their sums by level and context.
    """

    folder: str
    order: int
    shards: int
    spread: np.ndarray
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    totals: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    distinct: int = 0
    tokens: int = 0


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of a text, with ASCII letters lower-cased, then the mark of its end."""
    whole = (text or "").encode("utf-8").lower()
    parts, at = [], 0
    while at < len(whole):
        past = at + SLICE
        while past < len(whole) and whole[past:past + 1].strip():
            past += 1
        words = whole[at:past].split()
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)))
        at = past
    return np.concatenate([*parts, [END]])


def extended(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a context followed by a word."""
    mixed = (context ^ context >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def ngrams(texts: list[np.ndarray], order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Every token of some texts, its contexts of no word up to ``order`` - 1 words, and the number of its text."""
    before = np.full(order - 1, BEGIN)
    tokens = np.concatenate([part for text in texts for part in (before, text)])
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + (owner + 1) * (order - 1)
    contexts = [np.zeros(len(tokens), dtype=np.uint64)]
    for _ in range(1, order):
        contexts.append(np.concatenate([[NOTHING], extended(contexts[-1][:-1], tokens[:-1])]))
    return tokens[at], [context[at] for context in contexts], owner


def shard_of(context: np.ndarray, key: np.ndarray, spread: np.ndarray, shards: int) -> np.ndarray:
    """N-grams lie with their context, but those of a frequent context in all shards."""
    at = np.minimum(np.searchsorted(spread, context), len(spread) - 1)
    return (np.where(spread[at] == context, key, context) % np.uint64(shards)).astype(np.int32)


def _blocks(contexts: list[np.ndarray], words: np.ndarray, counts: np.ndarray, tokens: np.ndarray, spread: np.ndarray,
            shards: int) -> pd.DataFrame:
    """Distinct n-grams as one row for each shard, in the order of their contexts; ``contexts`` begins with the longest."""
    longest = contexts[0]
    shard = shard_of(longest, extended(longest, words), spread, shards)
    order = np.lexsort((longest, shard))
    used, starts = np.unique(shard[order], return_index=True)
    rows = []
    for number, part in zip(used.tolist(), np.split(order, starts[1:]), strict=True):
        rows.append((number, np.concatenate([c[part] for c in contexts]).tobytes(), words[part].tobytes(),
                     counts[part].astype(np.uint64).tobytes(), tokens[part].astype(np.uint64).tobytes()))
    return pd.DataFrame(rows, columns=["shard", "contexts", "words", "counts", "tokens"])


def _held(texts: Iterator[str | None]) -> Iterator[list[np.ndarray]]:
    """The hashed words of the texts, as many texts at a time as have about :data:`HELD_TOKENS`."""
    held, size = [], 0
    for text in texts:
        held.append(word_hashes(text))
        size += len(held[-1])
        if size >= HELD_TOKENS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed(key: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first place of each distinct key in key order, and the sums of some numbers over its places."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(key) else order
    return order[starts], *(np.add.reduceat(n[order], starts) if len(key) else n for n in numbers)


def _counted(docs: DataFrame, order: int, spread: np.ndarray, shards: int) -> DataFrame:
    """The n-grams of the highest order, counted within each task."""
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _held(text for part in parts for text in part["text"]):
            words, contexts, _ = ngrams(texts, order)
            first, counts = _summed(extended(contexts[-1], words), np.ones(len(words), dtype=np.int64))
            # The context of no word is the same for all and stays behind, unless it is the only one.
            yield _blocks([c[first] for c in contexts[:0:-1]] or [contexts[0][first]], words[first], counts, counts, spread, shards)

    return docs.mapInPandas(batches, BLOCKS)


def _frequent_contexts(docs: DataFrame, order: int) -> np.ndarray:
    """The context of no word, and those that a sample of texts shows to precede a large share of all tokens.

    They only decide where n-grams are kept, never what is counted.
    """
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _held(text for part in parts for text in part["text"]):
            for context in ngrams(texts, order)[1][1:]:
                found, counts = np.unique(context, return_counts=True)
                often = counts >= max(1, SPREAD_SHARE / 4 * len(context))
                yield pd.DataFrame({"context": found[often].view(np.int64), "n": counts[often]})

    sample = docs.where(share_below(F.xxhash64("text"), share))
    found = sample.mapInPandas(batches, "context long, n long").groupBy("context").agg(F.sum("n").alias("n"))
    most = found.orderBy(F.desc("n"), "context").limit(int(2 * order / SPREAD_SHARE)).toPandas()
    often = most["n"] >= SPREAD_SHARE * most["n"].sum()
    return np.unique(np.concatenate([[NOTHING], most["context"][often].to_numpy(dtype=np.int64).view(np.uint64)]))


def mounted(folder: str) -> str:
    """The path by which workers open files of the shared folder, which must be mounted on them."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the language model needs a shared folder that workers can map files of, not {folder}")
    return unquote(parts.path) if parts.scheme else folder


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array; a task that is run twice replaces it by the same."""
    os.makedirs(folder, exist_ok=True)
    own = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(own, "wb") as file:
        np.save(file, values)
    os.replace(own, f"{folder}/{name}.npy")


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max()) if values.size else 0))


def _stored(blocks: DataFrame, level: int, model: NgramModel) -> DataFrame:
    """Store the n-grams of ``level`` words; return those with a word less, and sums.

    A shorter n-gram counts once for each word that comes before it.
    """
    def store(group: pd.DataFrame) -> pd.DataFrame:
        words, counts, tokens = (np.frombuffer(b"".join(group[c]), dtype=np.uint64) for c in ("words", "counts", "tokens"))
        kept = max(level - 1, 1)
        columns = [np.frombuffer(c, dtype=np.uint64).reshape(kept, -1) for c in group["contexts"]]
        contexts = np.concatenate(columns, axis=1)
        key = extended(contexts[0], words)
        first, counts, tokens = _summed(key, counts, tokens)
        contexts, words, folder = contexts[:, first], words[first], f"{model.folder}/{level}/{group['shard'].iloc[0]}"
        _save(folder, "keys", key[first])
        _save(folder, "counts", _small(counts))
        if level == 1:
            _save(folder, "tokens", _small(tokens))
        kinds = [counts, counts == 1, counts == 2, counts >= 3]
        at, *sums = _summed(contexts[0], *(k.astype(np.int64) for k in kinds))
        context, sums = contexts[0][at], np.stack(sums, axis=1).reshape(-1, 4)
        spread = np.isin(context, model.spread)
        _save(folder, "contexts", context[~spread])
        _save(folder, "totals", _small(sums[~spread]))
        rows = [(str(c), *map(int, s)) for c, s in zip(context[spread], sums[spread], strict=True)]
        rows += [("discounts", *(int((counts == n).sum()) for n in range(1, 5))), ("size", len(words), int(tokens.sum()), 0, 0)]
        result = pd.DataFrame(rows, columns=["about", *"abcd"])
        if level > 1:
            shorter = list(contexts[1:]) or [np.zeros(len(words), dtype=np.uint64)]
            at, ones, tokens = _summed(extended(shorter[0], words), np.ones(len(words), dtype=np.int64), tokens)
            result = pd.concat([result, _blocks([c[at] for c in shorter], words[at], ones, tokens, model.spread, model.shards)])
        return result.reindex(columns=["shard", "contexts", "words", "counts", "tokens", "about", *"abcd"]).astype(
            {c: "Int64" for c in ("shard", *"abcd")})

    return blocks.groupBy("shard").applyInPandas(store, f"{BLOCKS}, {SUMS}")


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and from 3 up; fixed values where too few n-grams tell."""
    if not (ones and twos and threes):
        return np.array([0.0, 0.5, 1.0, 1.5])
    share = ones / (ones + 2 * twos)
    found = [0.0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.clip(found, [0.0, 0.05, 0.05, 0.05], [0.0, 0.95, 1.95, 2.95])


def fit_language_model(docs: DataFrame, text: str = "text", order: int = 2) -> NgramModel:
    """Count the n-grams of up to ``order`` words in all texts and store them.

    A null text is an empty one.  The files lie in a new folder of the shared
    one, which must be mounted on the workers.
    """
    spark = docs.sparkSession
    texts = docs.select(column(text).alias("text"))
    folder = f"{shared_folder(spark)}/language-model-{uuid.uuid4().hex}"
    model = NgramModel(mounted(folder), order, shuffle_partitions(spark), _frequent_contexts(texts, order))
    blocks = _counted(texts, order, model.spread, model.shards)
    for level in range(order, 0, -1):
        _stored(blocks, level, model).write.option("compression", "zstd").parquet(f"{folder}/blocks-{level}")
        found = spark.read.parquet(f"{folder}/blocks-{level}")
        blocks = found.where(F.col("shard").isNotNull()).select("shard", "contexts", "words", "counts", "tokens")
        sums = found.where(F.col("about").isNotNull()).groupBy("about").agg(*(F.sum(c).alias(c) for c in "abcd"))
        for about, *numbers in sums.collect():
            if about == "discounts":
                model.discounts[level] = discounts(*numbers)
            elif about == "size":
                model.distinct, model.tokens = numbers[:2]
            else:
                model.totals[level, int(about)] = np.array(numbers, dtype=np.int64)
    return model


def _mapped(folder: str, name: str) -> np.ndarray:
    """An array of a shard, mapped into memory; empty if the shard has none."""
    path = f"{folder}/{name}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, dtype=np.uint64)


def _found(folder: str, keys: str, wanted: np.ndarray, *columns: str) -> list[np.ndarray]:
    """What the arrays ``columns`` hold for each wanted key of the sorted array ``keys``, 0 where it has none."""
    held = _mapped(folder, keys)
    if not len(held):
        return [np.zeros((len(wanted), 4) if c == "totals" else len(wanted)) for c in columns]
    at = np.searchsorted(held, wanted)
    at[at == len(held)] = 0
    known = held[at] == wanted
    result = []
    for values in (_mapped(folder, c) for c in columns):
        result.append(np.where(known if values.ndim == 1 else known[:, None], values[at], 0).astype(np.float64))
    return result


def _looked_up(model: NgramModel, level: int, context: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The count of each n-gram of one level, its tokens (level 1 only), and the totals of its context, in the given order."""
    counts, tokens, totals = np.zeros(len(key)), np.zeros(len(key)), np.zeros((len(key), 4))
    shard = shard_of(context, key, model.spread, model.shards)
    for wanted, sorted_by in ((key, "keys"), (context, "contexts")):
        order = np.lexsort((wanted, shard))
        used, starts = np.unique(shard[order], return_index=True)
        for number, part in zip(used.tolist(), np.split(order, starts[1:]), strict=True):
            folder = f"{model.folder}/{level}/{number}"
            if sorted_by == "contexts":
                totals[part], = _found(folder, sorted_by, wanted[part], "totals")
            elif level == 1:
                counts[part], tokens[part] = _found(folder, sorted_by, wanted[part], "counts", "tokens")
            else:
                counts[part], = _found(folder, sorted_by, wanted[part], "counts")
    for frequent in model.spread:
        if (level, int(frequent)) in model.totals:
            totals[context == frequent] = model.totals[level, int(frequent)]
    return counts, tokens, totals


def log_likelihoods(model: NgramModel, texts: list[np.ndarray]) -> pd.DataFrame:
    """Tokens, known tokens, and log10 probabilities by single words and by the model, of some hashed texts."""
    words, contexts, owner = ngrams(texts, model.order)
    chance = np.full(len(words), 1.0 / (model.distinct + 1))
    for level in range(1, model.order + 1):
        context = contexts[level - 1]
        counts, tokens, totals = _looked_up(model, level, context, extended(context, words))
        if level == 1:
            known = tokens > 0
            base = np.log10((tokens + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        if level not in model.discounts:
            continue
        off = model.discounts[level]
        seen = totals[:, 0] > 0
        total = np.where(seen, totals[:, 0], 1.0)
        own = (counts - off[np.minimum(counts, 3).astype(np.int64)]) / total
        chance = np.where(seen, own + totals[:, 1:] @ off[1:] / total * chance, chance)
    return pd.DataFrame({
        "n_tokens": np.bincount(owner, minlength=len(texts)), "n_known": np.bincount(owner[known], minlength=len(texts)),
        "base_score": np.bincount(owner, base, len(texts)), "score": np.bincount(owner, np.log10(chance), len(texts))})


def score_texts(spark: SparkSession, docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """``docs`` with the log10 probability of each whole text, ``score``, replacing columns of the added names.

    ``n_tokens`` counts its words and its end, ``n_known`` those that the
    model has met, and ``base_score`` is the log10 probability by the
    frequencies of single words.  A null text is an empty one.  A text's
    perplexity is 10 to the power of -``score`` / ``n_tokens``.
    """
    shared = spark.sparkContext.broadcast(model)
    fields = ("n_tokens", "n_known", "base_score", "score")

    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [log_likelihoods(shared.value, texts) for texts in _held(iter(part))]
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=list(fields))

    # Not deterministic only in name: Spark then never works a score out twice to filter by it.
    score = F.pandas_udf(batches, "n_tokens long, n_known long, base_score double, score double").asNondeterministic()
    return with_results(docs, score(column(text)), fields)


def held_out(key: Column) -> Column:
    """Whether a document is kept away from the training."""
    return F.crc32(key.cast("string")) % 5 == 1


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every document by a model of four fifths of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return score_texts(spark, documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"),
        "base_score", "score")
