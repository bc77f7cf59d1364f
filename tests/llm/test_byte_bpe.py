"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from reelscope.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Memory, decode_tokens, encode_texts, read_ranks

TEXTS = ["", " ", "a" * 3000, " " * 500 + "x", "ab" * 900, "\r\n\t  x  ", "It's  we'll\n\n'S", "\x1c a\x85b  c", "日本語 é́ 𒀀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_equals_tiktoken(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = read_ranks(file.read())
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices("aabcdeéthn  \n'1.2", k=draw.randint(1, 300))) for _ in range(500)]
    coder = ByteBpe(ranks)
    for text in texts + texts[:50]:
        ids = coder.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode("utf-8")


def test_columns_round_trip(spark, ranks_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "token_ids int, text string").withColumnRenamed("token_ids", "n")
    rows = decode_tokens(spark, encode_texts(spark, docs, ranks_path), ranks_path).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(bytes(r["decoded"]).decode("utf-8") == (r["text"] or "") for r in rows)


def test_memory_keeps_common_texts_and_stays_bounded():
    asked = []
    memory = Memory(lambda text: asked.append(text) or text.encode(), most=3)
    for i in range(20):
        assert memory["common"] == b"common" and memory[f"rare {i}"] == f"rare {i}".encode()
        assert len(memory) + len(memory.older) <= 6
    assert asked.count("common") == 1
