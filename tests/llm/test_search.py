"""Near duplicates and benchmark passages against brute-force versions, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from reelscope.llm import components, decontamination, embeddings, simhash


def _classes(nodes, linked):
    """The smallest node that each one reaches, by repeated passes over all links."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (41, 40), (300, 299)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _classes({n for link in links for n in link}, links)
    assert found == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_texts(spark):
    draw = random.Random(4)
    base = [" ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=120)) for _ in range(25)]
    texts = base + [t.replace("beta", "BETA", 2) for t in base] + [t + " omega" for t in base] + [None, "", "one", "ONE", "É two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as component")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r["doc_id"]: r["component_id"] for r in rows} == _classes(prints, linked)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_keys_are_refined_without_loss(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    values = {centre} | {centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(60)} | {draw.getrandbits(64) for _ in range(40)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(prints, crowded=5).collect()]
    expected = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert _classes(signed, links) == _classes(signed, expected)


def test_allowances_cover_every_pair():
    assert simhash.allocate([[5.0, 50.0, 90.0]] * 3, 2) == [0, 0, 0]
    assert simhash.allocate([[1.0, 2.0, 9.0], [1.0, 2.0, 9.0], [900.0, 950.0, 990.0]], 2) in ([0, 1, -1], [1, 0, -1])


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 16))
    vectors = np.concatenate([draw.normal(size=(150, 16)), *(c + 0.12 * draw.normal(size=(20, 16)) for c in centres)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_rows=150).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert sum(found[i]["n_links"] for i in range(len(vectors))) >= 0.97 * near.sum()
    assert all(found[i]["n_links"] <= near[i].sum() for i in range(len(vectors)))
    expected = _classes(range(len(vectors)), np.argwhere(near).tolist())
    assert sum(found[i]["component_id"] == expected[i] for i in expected) >= 0.97 * len(vectors)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(vectors), len(rows)))


def test_every_copy_of_a_vector_is_linked(spark):
    # Most other vectors have a link, too, so that few of the audited ones are copies.
    draw = np.random.default_rng(8)
    others = draw.normal(size=(1_800, 16))
    vectors = np.concatenate([others, others + 0.01 * draw.normal(size=others.shape), np.tile(draw.normal(size=16), (80, 1))])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>").coalesce(1)
    found = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(rows).collect()}
    assert len(found) == len(vectors)
    assert {(found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) for i in range(3_601, 3_680)} == {(79, 3_600, False)}
    assert found[3_600]["kept"]


def test_benchmark_passages(spark):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "x1"]
    items = [(i, " ".join(draw.choices(vocabulary, k=n))) for i, n in enumerate([20, 13, 5, 1, 0, 40])] + [(6, None), (7, "Only-Here")]
    texts = [None, "", "w1", " ".join(draw.choices(vocabulary, k=3000)), items[0][1].upper() + " tail", "a, " * 300 + items[1][1], "only here", items[5][1] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for doc, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            whole = words(passage)
            for at in range(max(1, len(whole) - 12) if whole else 0):
                window = whole[at:at + 13]
                for place in range(len(own) - len(window) + 1):
                    if own[place:place + len(window)] == window:
                        hit.update(range(place, place + len(window)))
                        found.add(str(item))
        expected[doc] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    for most in (500_000, 20):
        rows = decontamination.find_benchmark_passages(spark, docs, benchmark, query_words=most).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows} == expected
        assert all(set(r["items"]) <= set(r["near_items"]) for r in rows)


def test_benchmark_blocks_keep_rows_with_equal_keys_apart(spark):
    docs = spark.createDataFrame([(1, "red green"), (1, "blue"), (None, "red"), (None, "none")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, w) for i, w in enumerate("red green blue".split())], "item_id long, text string")
    for most in (500_000, 1):
        rows = decontamination.find_benchmark_passages(spark, docs, benchmark, query_words=most).collect()
        assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in rows) == [(0, 1, 0), (0, 1, 1), (1, 1, 1), (1, 2, 2)]
