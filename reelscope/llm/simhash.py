"""Near-duplicate texts by SimHash.

Texts whose fingerprints differ in few bits are linked.  The search follows
the general pigeonhole principle: correlated bits are grouped into parts, each
part gets its own number of bits that may differ, chosen by dynamic
programming on the estimated number of candidates, and only fingerprints that
agree on a part within its allowance are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components, smallest_connected
from reelscope.llm.frames import column, with_results
from reelscope.llm.ftrl import summed

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16
#: Fingerprints that may share a key before the key is refined by further bits.
CROWDED = 4_000
#: Keys compared in one call.
GROUP_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included.

    ASCII letters are lower-cased and ASCII white space separates the words.
    A bit is 1 if it is set in over half of the shingles' hashes.  A text of
    fewer words is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    count = len(words) - span + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, BLOCK):
        first, last = starts[at:min(at + BLOCK, count)].tolist(), ends[at + span - 1:at + span - 1 + BLOCK].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of each whole text as a signed 64-bit number."""
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = np.array([fingerprint(t, shingle_words) for t in part], dtype=np.uint64)
            yield pd.DataFrame({"fingerprint": found.view(np.int64)})

    return with_results(docs, F.pandas_udf(batches, "fingerprint long")(F.col(text)), ("fingerprint",))


def group_bits(together: np.ndarray, ones: np.ndarray, count: float, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, correlated bits in the same group.

    ``together`` counts the fingerprints that have both of two bits set and
    ``ones`` those that have one.
    """
    share = ones / max(count, 1.0)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    likeness = np.abs(together / max(count, 1.0) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(len(ones))), []
    for part in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < -(-(len(left) + len(group)) // part) and left:
            group.append(left.pop(int(np.argmax(likeness[np.ix_(group, left)].mean(axis=0)))))
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], max_bits: int) -> list[int]:
    """The allowance of each part that makes the fewest candidates in all.

    ``costs[i][t]`` estimates the candidates of part i if t bits of it may
    differ.  Allowances add up to ``max_bits`` less the number of parts plus
    one; with -1, a part is not searched.  Any two fingerprints within
    ``max_bits`` then agree on some part within its allowance.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for allowed in range(-1, max_bits + 1):
                option = (total + (cost[allowed] if allowed >= 0 else 0.0), [*chosen, allowed])
                if used + allowed not in grown or option < grown[used + allowed]:
                    grown[used + allowed] = option
        best = grown
    return best[max_bits - len(costs) + 1][1]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    return _signed(sum(1 << b for b in bits))


def _keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``mask`` and ``value``: fingerprints within ``max_bits`` share a mask and value."""
    def tally(rows: pd.DataFrame) -> np.ndarray:
        raw = rows["fingerprint"].to_numpy(dtype="<i8").view(np.uint8).reshape(-1, 8)
        set_bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
        return np.concatenate([(set_bits.T @ set_bits).ravel(), set_bits.sum(axis=0), [len(rows)]])

    counts = summed(prints, tally, BITS * BITS + BITS + 1)
    ones, count = counts[BITS * BITS:-1], counts[-1]
    groups = group_bits(counts[:BITS * BITS].reshape(BITS, BITS), ones, count, max_bits + 1)
    masks = F.explode(F.array(*(F.lit(_mask(g)).cast("long") for g in groups)))
    sizes = prints.select(masks.alias("mask"), "fingerprint").groupBy(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")).count()
    equal = {r["mask"]: r["pairs"] for r in sizes.groupBy("mask").agg(
        F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs")).collect()}
    differs = 2 * (ones / max(count, 1.0)) * (1 - ones / max(count, 1.0))
    costs = []
    for group in groups:
        # Pairs that differ in t bits of a part, relative to those that differ in none, as if its bits were independent.
        ratio = [1.0] + [0.0] * max_bits
        for odds in np.minimum(differs[group], 0.5) / (1 - np.minimum(differs[group], 0.5)):
            for t in range(max_bits, 0, -1):
                ratio[t] += ratio[t - 1] * odds
        costs.append([(equal.get(_mask(group), 0.0) + count) * r for r in np.cumsum(ratio)])
    probes = []
    for group, allowed in zip(groups, allocate(costs, max_bits), strict=True):
        flips = [c for t in range(allowed + 1) for c in combinations(group, t)]
        probes += [F.struct(F.lit(_mask(group)).cast("long").alias("mask"), F.lit(_mask(f)).cast("long").alias("flip"))
                   for f in flips]
    probe = prints.select("fingerprint", F.explode(F.array(*probes)).alias("probe"))
    return probe.select("fingerprint", "probe.mask", F.col("fingerprint").bitwiseAND(F.col("probe.mask")).bitwiseXOR(
        F.col("probe.flip")).alias("value"))


def _refined(keys: DataFrame, max_bits: int, crowded: int) -> DataFrame:
    """The same keys, but each that too many fingerprints share replaced by narrower ones.

    Of the bits outside such a key at most ``max_bits`` differ, so of one more
    group of them one is equal and joins the key.  Distinct fingerprints
    cannot agree on all bits, so this ends.
    """
    done = None
    while True:
        full = keys.groupBy("mask", "value").count().where(F.col("count") > crowded).select("mask", "value").checkpoint()
        masks = [r["mask"] for r in full.select("mask").distinct().collect()]
        if not masks:
            return keys if done is None else done.unionByName(keys)
        kept = keys.join(full, ["mask", "value"], "left_anti")
        done = kept if done is None else done.unionByName(kept)
        more = []
        for mask in masks:
            free = [b for b in range(BITS) if not mask >> b & 1]
            parts = [free[at::max_bits + 1] for at in range(max_bits + 1)]
            more += [F.lit(mask).cast("long"), F.array(*(F.lit(_mask(p)).cast("long") for p in parts if p))]
        narrower = keys.join(full, ["mask", "value"]).withColumn("more", F.explode(F.create_map(*more)[F.col("mask")]))
        keys = narrower.select("fingerprint", F.col("mask").bitwiseOR(F.col("more")).alias("mask"), F.col("value").bitwiseOR(
            F.col("fingerprint").bitwiseAND(F.col("more"))).alias("value")).checkpoint()


def near_links(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other, directly or through others.

    ``prints`` has distinct values in the column ``fingerprint``.  Candidates
    that share a key are compared where they lie, and each passes on one link
    to the smallest fingerprint it is connected with there, not all pairs.
    """
    keys = _refined(_keys(prints, max_bits), max_bits, crowded)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found, mask, value = (rows[c].to_numpy(dtype=np.int64) for c in ("fingerprint", "mask", "value"))
        order = np.lexsort((found, value, mask))
        found, mask, value = found[order], mask[order], value[order]
        left, right = [], []
        at = np.arange(len(found))
        gap = 1
        while True:
            at = at[at + gap < len(found)]
            at = at[(mask[at] == mask[at + gap]) & (value[at] == value[at + gap])]
            if not len(at):
                break
            near = at[np.bitwise_count((found[at] ^ found[at + gap]).view(np.uint64)) <= max_bits]
            left.append(near)
            right.append(near + gap)
            gap += 1
        if not left:
            return pd.DataFrame({"a": found[:0], "b": found[:0]})
        least = smallest_connected(len(found), np.concatenate(left), np.concatenate(right))
        linked = found != found[least]
        return pd.DataFrame({"a": found[linked], "b": found[least][linked]}).drop_duplicates()

    groups = max(64, keys.count() // GROUP_ROWS)
    group = F.pmod(F.xxhash64("mask", "value"), F.lit(groups))
    return keys.withColumn("group", group).groupBy("group").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    The component is the smallest key reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Null, empty and
    wordless texts have fingerprint 0 and are linked like any others; an
    empty table gives an empty result.  Copies are reduced to one fingerprint
    before the search.
    """
    rows = with_fingerprint(docs.select(column(key).alias("key"), column(text).alias("text")), "text", shingle_words)
    rows = rows.select("key", "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    parts = connected_components(near_links(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    joined = prints.join(parts, "fingerprint").checkpoint()
    least = joined.groupBy("component").agg(F.min("first").alias("least"))
    moved = joined.join(least, "component").select("fingerprint", "least")
    classes = prints.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id")).checkpoint()
    return rows.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash and group of near duplicates of every document: three-word shingles, up to two differing bits."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
