"""Language identification and toxicity scores: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from reelscope.llm import language_id, toxicity

SYLLABLES = {"en": "the and ing tion er ou wh".split(), "fr": "eau eux que oi é ai le".split(), "de": "sch ung ver ß ich ei ge".split()}
ODD = [(9001, None, None), (9002, "", "en"), (9003, "12 34 !?", "fr"), (9004, "the " * 50_000, None)]


def _text(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    rows = [(i, _text(draw, lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string").selectExpr("*", "'kept' as Score")
    model = language_id.fit_language_model(docs.where("doc_id % 4 != 1"))
    assert model.languages == ("de", "en", "fr")
    found = {r["doc_id"]: r for r in language_id.identify_language(spark, docs, model).collect()}
    unseen = [r for r in rows if r[0] % 4 == 1]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (9001, 9002, 9003, 9004)] == ["und", "und", "und", "en"]


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    languages = language_id.identify_language(spark, one, language_id.fit_language_model(none))
    assert languages.first()["lang_pred"] == "und"
    scores = toxicity.score_toxicity(spark, one, toxicity.fit_toxicity_model(none))
    assert scores.first()["predicted"] == 0
    assert toxicity.score_toxicity(spark, none, toxicity.fit_toxicity_model(none)).count() == 0


def test_insults_are_recognised(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        words = _text(draw, "en", 25).split()
        if i % 4 == 0:
            words[draw.randrange(25)] = draw.choice(["grumbleface", "nitwit"])  # invented insults
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, 1), (901, "", 0), (902, "fine", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs.where("doc_id % 5 != 0"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(spark, docs, model).collect()}
    unseen = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[i]["predicted"] == label for i, _, label in unseen) >= 0.97 * len(unseen)
    assert found[900]["predicted"] == found[901]["predicted"] == 0
