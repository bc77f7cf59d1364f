"""Byte-level BPE encoding and decoding.

Texts are cut by a split pattern and every piece is merged by itself.  The
pending merges of a piece wait in one bucket per rank, and a hierarchical
bitmap over the ranks finds the lowest bucket in use, so that a piece of n
bytes takes about n log n steps however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import with_results

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
#: Recent pieces and words that a worker remembers, beside as many older ones, and the longest worth remembering.
PIECES, WORDS = 150_000, 400_000
SHORT = 40
#: Tokens decoded at a time, and after which a task hands on the rows it has.
DECODED = 1 << 20


class NotSplittable(Exception):
    """A word borders on further white space, so that its pieces depend on what stands around it."""


class ByteBpe:
    """Encoder and decoder for a table of token ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.merged = Memory(self.piece, PIECES)
        self.words = Memory(self.word, WORDS) if pattern == SPLIT_PATTERN else None
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: always the pair of lowest rank merges, the leftmost first.

        ``ends`` and ``before`` link the tokens, each known by its first byte.
        ``buckets`` holds the places where a merge of each rank is pending, a
        heap if there are several.  A rank in use has a bit in a word of 256
        ranks, and a word in use a bit in ``summary``; the lowest set bits
        lead to the next rank.  ``pending`` has the rank that is still true
        of a place; other entries are stale and skipped.
        """
        get = self.ranks.get
        whole = get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        fresh = [(at, get(piece[at:at + 2])) for at in range(size - 1)]
        pending = [rank for _, rank in fresh]
        pending.append(None)
        buckets: dict[int, int | list[int]] = {}
        words: dict[int, int] = {}
        summary = 0
        while True:
            for start, rank in fresh:
                if rank is None:
                    continue
                if rank in buckets:
                    held = buckets[rank]
                    if isinstance(held, int):
                        buckets[rank] = [held, start] if held < start else [start, held]
                    else:
                        heappush(held, start)
                    continue
                buckets[rank] = start
                word = rank >> WORD_BITS
                words[word] = words.get(word, 0) | 1 << (rank & WORD_MASK)
                summary |= 1 << word
            fresh = ()
            if not summary:
                break
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            lowest = bits & -bits
            rank = word << WORD_BITS | lowest.bit_length() - 1
            held = buckets[rank]
            if isinstance(held, int) or len(held) == 1:
                start = held if isinstance(held, int) else held[0]
                del buckets[rank]
                words[word] = bits ^ lowest
                if bits == lowest:
                    summary ^= 1 << word
            else:
                start = heappop(held)
            if pending[start] != rank:
                continue
            taken = ends[start]
            pending[taken] = None
            middle = ends[start] = ends[taken]
            follows = None
            if middle < size:
                before[middle] = start
                follows = get(piece[start:ends[middle]])
            pending[start] = follows
            left = before[start]
            if left >= 0:
                pending[left] = joined = get(piece[left:middle])
                fresh = ((start, follows), (left, joined))
            else:
                fresh = ((start, follows),)
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[piece[start:ends[start]]])
            start = ends[start]
        return ids

    def piece(self, piece: str) -> bytes:
        """The packed ids of one piece."""
        ids = self.merge(piece.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def packed(self, text: str) -> bytes:
        """The ids of a text, piece by piece, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.merged.__getitem__, self.pieces.findall(text)))

    def word(self, word: str) -> bytes:
        """The packed ids of a word with a space in front of it; plain letters are one piece."""
        if word.isascii() and word.isalpha():
            return self.piece(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise NotSplittable
        return self.packed(" " + word)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; an empty text has none.

        With the usual split pattern no piece goes on past a single space
        between two words, so a text is looked up word by word where it can be.
        """
        first, *rest = text.split(" ")
        try:
            if self.words is None or (rest and not first) or first[-1:].isspace():
                raise NotSplittable
            ids = self.packed(first) + b"".join(map(self.words.__getitem__, rest))
        except NotSplittable:
            ids = self.packed(text)
        return np.frombuffer(ids, dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        parts = []
        for at in range(0, len(ids), DECODED):
            block = ids[at:at + DECODED]
            sizes = self.token_sizes[block]
            shift = self.token_starts[block] - (np.cumsum(sizes) - sizes)
            parts.append(self.token_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(parts)


class Memory(dict):
    """Packed ids by text, worked out when first asked for; short texts are remembered.

    When it holds ``most`` texts, they become the older ones and replace the
    former older ones.  A text asked for again moves back, so that common
    texts stay and at most twice ``most`` are held.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.pop(text, None)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= SHORT:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


_LOADED: dict[tuple[str, str], ByteBpe] = {}


def _coder(lines: bytes, pattern: str) -> ByteBpe:
    """One coder per worker process and vocabulary, so that known pieces serve all its tasks."""
    key = (hashlib.sha256(lines).hexdigest(), pattern)
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(read_ranks(lines), pattern)
    return _LOADED[key]


def encode_texts(spark: SparkSession, docs: DataFrame, ranks_path: str, text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int), the encoding of each whole text.

    A null text counts as empty and has an empty array.  A column named
    ``token_ids`` is replaced.  The rank file, tens of thousands of short
    lines, is read once by the driver and sent to the tasks.
    """
    shared = spark.sparkContext.broadcast(_file(ranks_path))

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value, pattern)
        encoded = (coder.encode(text or "") for part in texts for text in part)
        return _frames(((len(ids), (ids.astype(np.int32),)) for ids in encoded), ["token_ids"])

    return with_results(docs, F.pandas_udf(batches, "token_ids array<int>")(F.col(text)), ("token_ids",))


def decode_tokens(spark: SparkSession, docs: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded`` (binary), the bytes that each row's token ids stand for; null ids give no bytes."""
    shared = spark.sparkContext.broadcast(_file(ranks_path))

    def batches(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value, SPLIT_PATTERN)
        for part in ids:
            yield pd.DataFrame({"decoded": [b"" if row is None else coder.decode(np.asarray(row)) for row in part]})

    return with_results(docs, F.pandas_udf(batches, "decoded binary")(F.col(token_ids)), ("decoded",))


def token_digests(spark: SparkSession, docs: DataFrame, ranks_path: str, text: str = "text",
                  pattern: str = SPLIT_PATTERN, with_ids: bool = False) -> DataFrame:
    """``docs`` with the number of tokens and digests of the ids and of the decoded bytes.

    Added are ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``, and ``token_ids`` if asked for.
    Encoding, decoding and hashing take place text by text inside a task.
    """
    kinds = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} | ({"token_ids": "array<int>"} if with_ids else {})
    shared = spark.sparkContext.broadcast(_file(ranks_path))

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value, pattern)

        def digest(text: str | None) -> tuple[int, tuple]:
            ids = coder.encode(text or "")
            row = (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest())
            return len(ids), (*row, ids.astype(np.int32)) if with_ids else row

        return _frames((digest(text) for part in texts for text in part), list(kinds))

    digests = F.pandas_udf(batches, ", ".join(map(" ".join, kinds.items())))
    return with_results(docs, digests(F.col(text)), tuple(kinds))


def _frames(rows: Iterator[tuple[int, tuple]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of rows that come with their number of tokens.

    A frame ends once its rows have ``DECODED`` tokens, so that a task never
    holds the ids of many long texts.
    """
    held, tokens = [], 0
    for count, row in rows:
        held.append(row)
        tokens += count
        if tokens >= DECODED:
            yield pd.DataFrame(held, columns=columns)
            held, tokens = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment
    variable ``TOKENIZER_DIR``.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(spark, documents, ranks_path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
