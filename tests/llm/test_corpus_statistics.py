"""Ranked search, spelling variants and the language model against brute-force versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reelscope.llm import language_model, lexical_search, spelling

SYLLABLES = "ka lo mi nu re sa ti vo ñé ßa".split()


def _words(draw, count, longest=4):
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, longest))) for _ in range(count)]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --------------------------------------------------------------------------- ranked search

def _ranking(docs, text, most):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {key: Counter(term.findall(_lower(t))) for key, t in docs}
    documents, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    scores = []
    for key, own in counts.items():
        length = 50 + 50 * own.total() * documents // total
        score = 0
        for word in set(term.findall(_lower(text))) & set(own):
            holders = sum(word in c for c in counts.values())
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
            score += weight * (10**9 * own[word] // (1000 * own[word] + 20 * length))
        if score:
            scores.append((-score, key))
    return [(rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)]


def test_search_ranks_as_a_full_comparison(spark, tmp_path, monkeypatch):
    draw = random.Random(1)
    vocabulary = _words(draw, 300)
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(400)]
    texts += texts[:60] + [None, "", "!?", "KALO kalo-Kalo", "lo " * 400, " ".join(vocabulary * 3)]
    docs = list(enumerate(texts))
    queries = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(20)] + [(90, None), (91, "unheard"), (92, "lo kalo")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as terms").repartition(5).unionByName(
        spark.createDataFrame([], "doc_id long, text string, score int, terms string"))
    index = lexical_search.index_documents(frame, str(tmp_path / "index"))
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 9)
    found = defaultdict(list)
    for row in lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), most=7).collect():
        found[row["item_id"]].append((row["rank"], row["doc_id"], row["score"]))
    assert {item: sorted(rows) for item, rows in found.items()} == {i: r for i, t in queries if (r := _ranking(docs, t, 7))}


def test_search_of_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "kalo")], "item_id int, text string")
    index = lexical_search.index_documents(empty, str(tmp_path / "index"))
    assert lexical_search.search(index, queries).count() == 0
    unnamed = spark.createDataFrame([(None, "kalo"), (3, "kalo"), (None, "mi")], "doc_id long, text string")
    index = lexical_search.index_documents(unnamed, str(tmp_path / "unnamed"))
    assert [r["doc_id"] for r in lexical_search.search(index, queries).orderBy("rank").collect()] == [3, None]
    assert lexical_search.search(index, queries.limit(0)).count() == 0


# --------------------------------------------------------------------------- spelling variants

def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_all_comparisons(spark):
    draw = random.Random(2)
    words = ["kalomina", "KALOMINÉ", "kalominaa", "aaaaaaa", "aaaaaaaa", "aaaaaaab", "baaaaaaa"] + [w for w in _words(draw, 60, 6) if len(w) > 6]
    text = []
    for word in words:
        text += [word] * draw.choice((2, 3, 40, 500))
        for _ in range(3):
            at = draw.randrange(len(word))
            text += [word[:at] + draw.choice(("", "x", word[at] * 2)) + word[at + 1:]] * draw.choice((1, 2, 4, 45))
    draw.shuffle(text)
    texts = [" ".join(text[i::9]) for i in range(9)] + [None, "", "12", "short", "k" * 5_000 + " " + "k" * 5_000]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", _lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) > 6 and n > 1}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {w: v for w in counts if (v := min(near[w], key=lambda v: (-counts[v], v), default=None)) and counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    frame = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(40)
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(frame).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(form.get(v) for v in form.values())
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


# --------------------------------------------------------------------------- language model

def _tokens(text):
    return [*re.findall("[^\x20\x09-\x0D]+", _lower(text)), " "]


def _likelihood(training, order):
    """Kneser-Ney probabilities from plain dictionaries."""
    counts = {order: Counter()}
    for text in training:
        words = ["  "] * (order - 1) + _tokens(text)
        counts[order].update(tuple(words[i - order:i]) for i in range(order, len(words) + 1))
    for level in range(order - 1, 0, -1):
        counts[level] = Counter(gram[1:] for gram in counts[level + 1])
    vocabulary = {w for t in training for w in _tokens(t)}
    off = {k: language_model.discounts(*(Counter(c.values())[n] for n in range(1, 5))) for k, c in counts.items()}
    totals = {k: defaultdict(lambda: [0, 0, 0, 0]) for k in counts}
    for level, grams in counts.items():
        for gram, n in grams.items():
            totals[level][gram[:-1]][0] += n
            totals[level][gram[:-1]][min(n, 3)] += 1

    def chance(gram):
        found = 1 / (len(vocabulary) + 1)
        for level in range(1, order + 1):
            own = gram[order - level:]
            if own[:-1] in totals[level]:
                total, *kinds = totals[level][own[:-1]]
                n = counts[level][own]
                found = (n - off[level][min(n, 3)] + sum(a * b for a, b in zip(kinds, off[level][1:], strict=True)) * found) / total
        return found

    return chance, vocabulary


@pytest.mark.parametrize("order", [1, 2, 3])
def test_likelihoods_equal_a_plain_model(spark, order):
    draw = random.Random(3)
    vocabulary = _words(draw, 40, 3)
    texts = [" ".join(draw.choices(vocabulary, range(40, 0, -1), k=draw.randint(1, 60))) for _ in range(120)]
    texts += texts[:20] + [None, "", " \t\n", "KA ka Ka", "ka " * 3_000]
    docs = spark.createDataFrame([(t, 0.0, 5) for t in texts], "text string, score double, context int").repartition(4)
    model = language_model.fit_language_model(docs, order=order)
    chance, known = _likelihood(texts, order)
    assert math.isclose(sum(chance(("  ",) * (order - 1) + (w,)) for w in (*known, "new word")), 1)
    scored = texts + ["never seen words ka", "lo mi"]
    frame = spark.createDataFrame([(t, 0.0) for t in scored], "text string, score double")
    for row in language_model.score_texts(spark, frame, model).collect():
        words = ["  "] * (order - 1) + _tokens(row["text"])
        expected = sum(math.log10(chance(tuple(words[i - order:i]))) for i in range(order, len(words) + 1))
        assert math.isclose(row["score"], expected, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"]) == (len(words) - order + 1, sum(w in known for w in words[order - 1:]))


def test_a_model_of_no_texts_and_scores_of_none(spark):
    empty = spark.createDataFrame([], "text string")
    model = language_model.fit_language_model(empty)
    row = language_model.score_texts(spark, spark.createDataFrame([("ka lo",)], "text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (3, 0, 0.0, 0.0)
    assert language_model.score_texts(spark, empty, model).count() == 0


def test_words_cut_at_a_slice_stay_whole(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE", 5)
    text = "a bcdefgh ij  klmnopqrst u"
    assert len(language_model.word_hashes(text)) == 6
    monkeypatch.undo()
    assert (language_model.word_hashes(text)[:1] == language_model.word_hashes("A")[:1]).all()
