"""Spelling variants of words: frequent words and the rarer ones that differ from them by one letter.

All words are laid into a trie read forwards and one read backwards, whose
nodes have numbers.  The pair (node of the letters before a position, node of
the letters after it) stands for a word with that position skipped, or with
room for one more letter there.  Words that differ by one replaced letter
share a pair with the position skipped in both; if one has a letter more, it
is skipped there and has room in the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.frames import column
from reelscope.operators.ordering import assign_ids

#: Different words that a task counts before it passes its counts on.
HELD_WORDS = 100_000
PAIRS = "prefix long, suffix long, role int, number long, n long"
#: What a word does at a pair: it skips a letter like the one before it, it skips another letter, or it has room for one.
REPEATED, SKIPPED, ROOM = 0, 1, 2


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts.

    Words are the maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF
    that have at least ``shortest`` of them, with A-Z lower-cased.  Words with
    fewer than ``least`` occurrences are left out.  A null text has no words.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for part in parts:
            for whole in part["text"]:
                held.update(run.findall((whole or "").encode("utf-8").lower().decode("utf-8")))
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    found = docs.select(column(text).alias("text")).mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _values(letters: np.ndarray, depth: np.ndarray, seed: int) -> np.ndarray:
    """What a letter at a depth of a trie adds to the number of the node above it: 64 well-mixed bits."""
    mixed = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + (depth + np.uint64(seed)) * np.uint64(0xC2B2AE3D27D4EB4F)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def node_pairs(words: list[str], numbers: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """The pairs of trie nodes at which each word skips a letter or has room for one.

    A node's number is that of the node above it plus a value of its letter
    and depth, so tasks number the same nodes alike without a shared table.
    Two numbers of 64 bits tell pairs apart.
    """
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    depth = np.arange(len(letters)) - starts[word]
    zero = np.zeros(1, dtype=np.uint64)
    before = np.concatenate([zero, np.cumsum(_values(letters, depth.astype(np.uint64), 1))])
    after = np.concatenate([zero, np.cumsum(_values(letters, (sizes[word] - 1 - depth).astype(np.uint64), 1 << 40))])
    ends = starts + sizes
    at = np.arange(len(letters))
    first_of_run = (depth == 0) | (letters != np.concatenate([zero, letters[:-1]])[:len(letters)])
    # Room for a letter is before each letter and at the end of the word.
    gap, holder = np.concatenate([at, ends]), np.concatenate([word, np.arange(len(words))])
    owner = np.concatenate([word, holder])
    past = np.concatenate([at + 1, gap])
    return pd.DataFrame({
        "prefix": (before[np.concatenate([at, gap])] - before[starts[owner]]).view(np.int64),
        "suffix": (after[ends[owner]] - after[past]).view(np.int64),
        "role": np.concatenate([np.where(first_of_run, SKIPPED, REPEATED), np.full(len(gap), ROOM)]).astype(np.int32),
        "number": numbers[owner], "n": counts[owner]})


def near_words(words: DataFrame) -> DataFrame:
    """``number``, ``n_near`` and ``best`` of each word that has near words.

    ``words`` has the columns ``word``, ``n`` and ``number``, the word's place
    in code-point order.  ``best`` is the near word with the largest ``n``,
    of equals the first: a struct of ``-n`` and its number.  Each near word
    meets at exactly one pair: where equal letters follow each other, only
    the first is skipped to meet a shorter word.  The words at a pair differ
    in one letter, so they are no more than the alphabet has letters.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield node_pairs(part["word"].tolist(), part["number"].to_numpy(), part["n"].to_numpy())

    pairs = words.select("word", "number", "n").mapInPandas(batches, PAIRS)
    member = F.struct((-F.col("n")).alias("less"), "number", "role")
    met = pairs.groupBy("prefix", "suffix").agg(F.collect_list(member).alias("met")).where(F.size("met") > 1)

    def near(one, other):
        skipped = (one["role"] != ROOM) & (other["role"] != ROOM) & (one["number"] != other["number"])
        longer = (one["role"] + other["role"]) == SKIPPED + ROOM
        return skipped | longer

    own = met.select(F.explode("met").alias("own"), "met").select(
        "own.number", F.filter("met", lambda other: near(F.col("own"), other)).alias("near"))
    best = F.array_min(F.transform("near", lambda w: F.struct(w["less"].alias("less"), w["number"].alias("number"))))
    return own.where(F.size("near") > 0).select("number", F.size("near").alias("some"), best.alias("best")).groupBy(
        "number").agg(F.sum("some").alias("n_near"), F.min("best").alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``number`` and ``root`` for each word with a form: the last word reached from form to form.

    Every pass follows twice as many forms as the one before.
    """
    reached = forms.select("number", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("number").alias("root"), F.col("root").alias("next"))
        joined = reached.join(further, "root", "left").checkpoint()
        reached = joined.select("number", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Each word of the texts with the form that it is probably a variant of.

    Two words are near if they differ by one letter inserted, deleted or
    replaced.  ``form`` is the near word with the most occurrences (of equals
    the first in code-point order) if it has at least ``times`` as many as
    the word, else null; ``root`` is where a chain of forms ends, the word
    itself if it has no form.  ``n`` counts the word, ``n_near`` its near
    words and ``form_n`` the form.  See :func:`count_words` for what is a
    word; a table without words gives an empty result.
    """
    words = assign_ids(count_words(docs, text, shortest, least), ["word"], "number").checkpoint()
    found = near_words(words).checkpoint()
    judged = words.join(found, "number", "left").select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.number")).alias("form")).checkpoint()
    roots = _with_roots(judged.where(F.col("form").isNotNull()))
    forms = words.select(F.col("number").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = roots.join(words.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root").select("number", "root_word")
    return judged.join(forms, "form", "left").join(ends, "number", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
