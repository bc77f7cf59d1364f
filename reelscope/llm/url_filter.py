"""URL filtering by host and path rules.

The rules' 64-bit digests lie sorted in a memory-mapped array.  Every host
suffix and path prefix of a URL that a rule could have is looked up by a
vectorised binary search, and a hit counts only if the stored rule is the
same text, so that digests that collide do no harm.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import column, with_results

#: Verdict on a URL that no rule fits.
UNLISTED = "allow"
#: Bytes of rules sent to the tasks at most.
MOST_BYTES = 1 << 30

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))


@dataclass(frozen=True)
class RuleTable:
    """Rules in the order of their digests, as bytes that tasks can map into memory.

    ``offsets`` leads to the text of each rule in ``texts``; ``allowed`` says
    which rules allow.  ``path_sizes`` has the lengths of the rules' paths, and
    ``host_labels`` the numbers of labels in their hosts.
    """

    digests: bytes
    offsets: bytes
    texts: bytes
    allowed: bytes
    path_sizes: tuple[int, ...]
    host_labels: tuple[int, ...]


def rule_table(rules: Sequence[tuple[str, str]]) -> RuleTable:
    """Pack rules, each a host directly followed by a path and its verdict, ``allow`` or ``block``.

    Of a rule given twice the last verdict counts.
    """
    verdicts = dict(rules)
    texts = [(xxhash.xxh64_intdigest(rule.encode("utf-8")), rule.encode("utf-8"), verdict == "allow") for rule, verdict in verdicts.items()]
    texts.sort()
    packed = b"".join(text for _, text, _ in texts)
    if len(packed) > MOST_BYTES:
        raise ValueError(f"the rules have {len(packed)} bytes; filter by parts of up to {MOST_BYTES}")
    return RuleTable(
        np.array([d for d, _, _ in texts], dtype="<u8").tobytes(),
        np.cumsum([0] + [len(text) for _, text, _ in texts], dtype="<i8").tobytes(), packed,
        bytes(allowed for _, _, allowed in texts), tuple(sorted({len(rule) - rule.find("/") for rule in verdicts})),
        tuple(sorted({rule.partition("/")[0].count(".") + 1 for rule in verdicts})))


class MappedRules:
    """A rule table in unnamed temporary files, mapped into memory so that the system may drop and reread it."""

    def __init__(self, table: RuleTable):
        self.digests, self.offsets = _mapped(table.digests, "<u8"), _mapped(table.offsets, "<i8")
        self.texts, self.allowed = _mapped(table.texts, "u1"), _mapped(table.allowed, "u1")
        self.path_sizes, self.host_labels = table.path_sizes, table.host_labels

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The place of each wanted rule, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, wanted), dtype=np.uint64, count=len(wanted))
        found = np.full(len(wanted), -1)
        first, past = np.searchsorted(self.digests, digests, "left"), np.searchsorted(self.digests, digests, "right")
        for at in np.flatnonzero(first < past):
            for rule in range(first[at], past[at]):  # more than one only if digests collide
                if self.texts[self.offsets[rule]:self.offsets[rule + 1]].tobytes() == wanted[at]:
                    found[at] = rule
        return found


def _mapped(content: bytes, kind: str) -> np.ndarray:
    if not content:
        return np.zeros(0, dtype=kind)
    with tempfile.TemporaryFile() as file:
        file.write(content)
        file.flush()
        return np.memmap(file, dtype=kind, mode="r")


def _candidates(host: str, path: str, path_sizes: tuple[int, ...], host_labels: tuple[int, ...]) -> list[bytes]:
    """Rules that would fit a host and path, the longest first, of equals that with the longer host."""
    labels = host.split(".")
    hosts = [".".join(labels[-n:]) for n in host_labels if n <= len(labels)] if host else []
    sizes = [n for n in path_sizes if n <= len(path)]
    return [(h + path[:n]).encode("utf-8") for _, _, h, n in sorted(
        ((len(h) + n, len(h), h, n) for h in hosts for n in sizes), reverse=True)]


def judge(rules: MappedRules, hosts: list[str], paths: list[str]) -> pd.DataFrame:
    """The longest fitting rule of each host and path, or null, and the verdict."""
    listed = [_candidates(h, p, rules.path_sizes, rules.host_labels) for h, p in zip(hosts, paths, strict=True)]
    wanted = [c for own in listed for c in own]
    found = rules.find(wanted)
    owner = np.repeat(np.arange(len(listed)), [len(own) for own in listed])
    hits = np.flatnonzero(found >= 0)
    owners, first = np.unique(owner[hits], return_index=True)
    result = pd.DataFrame({"rule": [None] * len(listed), "verdict": UNLISTED}, dtype=object)
    for at, hit in zip(owners, hits[first], strict=True):
        result.iloc[at] = (wanted[hit].decode("utf-8"), "allow" if rules.allowed[found[hit]] else "block")
    return result


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of these names.

    A rule fits its host and all subdomains if the path starts with the
    rule's path; the longest rule decides.  A URL that no rule fits is
    allowed, and so is one that is null or has no ``://``, whose host and
    path are empty.
    """
    shared = spark.sparkContext.broadcast(rule_table(rules))

    def batches(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        mapped = MappedRules(shared.value)
        for hosts, paths in parts:
            yield judge(mapped, hosts.tolist(), paths.tolist())

    placed = with_results(pages, F.struct(host_of(column(url)).alias("host"), path_of(column(url)).alias("path")), ("host", "path"))
    return with_results(placed, F.pandas_udf(batches, "rule string, verdict string")("host", "path"), ("rule", "verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(spark, pages).select("page_id", "host", "path", "rule", "verdict")
