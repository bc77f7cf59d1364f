"""Reviews in windows and films by misspelt titles, against full comparisons of made-up rows."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from reelscope.plans.titles import match_titles, near_titles, similar_titles

FIRST = date(2019, 12, 20)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_titles_equal_all_comparisons(spark):
    draw = random.Random(3)
    known = {"".join(draw.choices("abé", k=draw.randrange(0, 9))) for _ in range(120)}
    wanted = {"".join(draw.choices("abé", k=draw.randrange(0, 9))) for _ in range(60)}
    found = near_titles(spark.createDataFrame([(w,) for w in wanted], "wanted string"), spark.createDataFrame([(k,) for k in known], "known string"))
    rows = found.collect()
    expected = {(w, k): d for w in wanted for k in known if (d := _distance(w, k)) <= 2}
    assert len(rows) == len(expected)
    assert {(r["wanted"], r["known"]): r["distance"] for r in rows} == expected


def test_a_common_word_does_not_pair_titles(spark):
    names = [f"{a}{b}{c}{a} Rising" for a, b, c in ("bak", "def", "gih", "joz", "lum", "nyp", "qer", "suv")]
    titles = spark.createDataFrame([(n,) for n in names], "known string")
    rows = similar_titles(titles.withColumnRenamed("known", "wanted"), titles).collect()
    assert sorted(map(tuple, rows)) == sorted((n, n) for n in names)


def test_the_nearest_title_and_release_decide(spark):
    day = date(2020, 3, 1)
    movie = spark.createDataFrame([
        ("m/a", "The Harbour", day), ("m/b", "The Harbour", day + timedelta(50)), ("m/c", "The Harbours", day), ("m/d", "Other", day),
        ("m/e", "Twice", day - timedelta(5)), ("m/f", "twice", day + timedelta(5))], "url string, title string, reldate date")
    cases = [("the harbuor ", day, "m/a", 2), ("The Harbour", day + timedelta(40), "m/b", 0), ("The Harbour", None, None, None),
             ("The Harbourss", None, "m/c", 1), ("Toher", None, "m/d", 2), ("Twic", day, None, None), ("Nothing like it", day, None, None),
             (None, day, None, None)]
    rows = spark.createDataFrame([c[:2] for c in cases], "title string, date date")
    found = {(r["title"], r["date"]): (r["film_url"], r["distance"]) for r in match_titles(rows, movie, "title", "date").collect()}
    assert found == {c[:2]: c[2:] for c in cases}
