"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], DOCUMENT)


def test_documents_without_language_labels_stay(spark):
    docs = _documents(spark, [(1, "A plain text."), (2, None), (3, "12 34 !?"), (4, "Ein Text.")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_repeated_and_missing_ids_are_dropped_row_by_row(spark, tmp_path):
    copied, leaked = "one text that stands here more than once", " ".join(f"w{i}" for i in range(20))
    rows = [(1, copied), (1, copied), (None, copied), (2, leaked), (None, leaked + " end"), (2, "a text with the id of another"), (None, "a text without id")]
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.keep_known_languages(spark, _documents(spark, rows), "").checkpoint()
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "").checkpoint()
    assert [(r["doc_id"], r["text"]) for r in once.where(once.text == copied).collect()] == [(1, copied)]
    clean = corpus_pipeline.drop_contaminated(spark, once, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in clean.collect()} == {(1, copied), *rows[5:]}


def _labelled(draw, count):
    """Invented words of three languages without common letters."""
    letters = {"aa": "abcdefgh", "bb": "nopqrstu", "cc": "ijklmvwx"}
    return [(" ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30)), lang) for lang in letters for _ in range(count)]


def test_predicted_languages_decide(spark):
    draw = random.Random(1)
    # Texts of one kind under five names: whichever is predicted, the others together are likelier.
    unclear = [(" ".join("".join(draw.choices("yzéàü", k=5)) for _ in range(30)), f"x{i % 5}" if i < 500 else None) for i in range(540)]
    rows = [*_labelled(draw, 150), ("bad cab fade", None), ("sport rust spot", None), ("\u00bd \u2167", None), *unclear]
    docs = spark.createDataFrame([(i, text, lang, "web", 0) for i, (text, lang) in enumerate(rows)], DOCUMENT)
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert {i: lang for i, lang in kept.items() if i < len(rows) - 40} == {
        i: lang for i, (_, lang) in enumerate(rows[:-40]) if i != 452} | {450: "aa", 451: "bb"}
    assert set(range(len(rows) - 40, len(rows))) <= kept.keys()
    assert [kept[i] for i in range(len(rows) - 40, len(rows))].count(None) > 30


def test_all_stages_together(spark, tmp_path):
    draw = random.Random(2)
    rows = _labelled(draw, 150)
    leaked = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(20))
    # The address is made up.
    rows += [(rows[0][0], "aa"), (leaked, "aa"), (None, "aa"), ("write to a.b@c.de " + rows[1][0], None)]
    spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, (text, lang) in enumerate(rows)], DOCUMENT).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(450), 453}
    masked = "write to <EMAIL> " + rows[1][0]
    assert (found[453]["lang"], found[453]["decoded_sha256"]) == ("aa", hashlib.sha256(masked.encode()).hexdigest())
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in found.values())
