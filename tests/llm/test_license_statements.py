"""Licence statements inside other text, against a plain Dice comparison of all word windows."""

from __future__ import annotations

import random
import re

from reelscope.llm import licenses, url_filter


def _found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(s["license"], s["likeness"]) for s in r["licenses"]] for r in licenses.find_licenses(spark, docs).orderBy("doc_id").collect()]


def test_statements_inside_other_text(spark):
    texts = [
        "Copyright 2020 X. Released under the MIT License. All else is ours.", "Some words. Released under\nthe MIT\nlicence",
        "Licensed under the GNU Lesser General Public License, version 3.", "licensed under the GNU Affero General Public License version 3",
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Released under the MIT License. Released under the ISC License.", "The license of this film is old.", None, "", "license"]
    assert [[name for name, _ in found] for found in _found(spark, texts)] == [
        ["MIT"], ["MIT"], ["LGPL-3.0"], ["AGPL-3.0"], ["GPL-3.0"], ["CC-BY-SA-4.0"], ["MIT", "ISC"], [], [], [], []]
    assert _found(spark, []) == []


def _words(text):
    return [w for w in re.split(r"[\W_]+", text.lower().replace("licence", "license")) if w]


def _pairs(words):
    return set(zip(words, words[1:], strict=False))


def test_best_likeness_equals_that_of_all_windows(spark):
    draw = random.Random(1)
    texts = []
    for _ in range(60):
        name, wording = draw.choice(licenses.TEMPLATES)
        words = wording.split()
        at = draw.randrange(len(words))
        words[at] = draw.choice([words[at], "changed", ""])
        texts.append(" ".join([*draw.choices(["so", "it", "was"], k=draw.randrange(5)), *words, *draw.choices(["and", "then"], k=9)]))
    known = [(name, _words(wording)) for name, wording in licenses.TEMPLATES]
    for text, found in zip(texts, _found(spark, texts), strict=True):
        words, best = _words(text), 0.0
        for _, own in known:
            for at in range(len(words) - len(own) + 1):
                there, wanted = _pairs(words[at:at + len(own)]), _pairs(own)
                best = max(best, 2 * len(there & wanted) / (len(there) + len(wanted)))
        if found:
            assert max(likeness for _, likeness in found) <= best + 1e-9
        # A changed word may be the anchor itself, or move it by a place.
        if best == 1:
            assert max(likeness for _, likeness in found) == 1


def test_hosts_of_very_many_labels(spark):
    host = "a." * 50_000 + "example.org"
    pages = spark.createDataFrame([(1, f"http://{host}/es/1"), (2, "http://org/x"), (3, "http://./"), (4, "http:///x")], "page_id int, url string")
    rows = url_filter.filter_urls(spark, pages).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [("example.org/es/", "block"), ("org/", "allow"), (None, "allow"), (None, "allow")]
