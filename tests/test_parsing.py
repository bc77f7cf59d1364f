"""Column expressions: scrub, headers, money, counts, scores and dates."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from reelscope.functions.parsing import (
    parse_count, parse_date, parse_date_month_name, parse_date_strict_dmy, parse_money, parse_score,
    round_score,
)
from reelscope.functions.text import clean_header, scrub_text, strip_dot_runs


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_header_rule():
    assert clean_header("Unnamed: 8") == "unnamed_8"
    assert clean_header("dateP") == "datep"
    assert clean_header("Release Date") == "release_date"
    assert clean_header("Critic's Pick") == "critics_pick"
    assert clean_header("  Année -- Sortie ") == "annee_sortie"


def test_scrub(spark):
    got = _apply(spark, scrub_text, ['  "Hi"  ', "a\r\nb", "|| a|b", "| |a", "\ta\t", '""', None,
                                      "　wide ", "x\u000by"])
    assert got == ["Hi", "a  b", "a|b", "|a", "a", None, None, "wide", "x\u000by"]


def test_title_dot_runs(spark):
    assert _apply(spark, strip_dot_runs, ["Wait... What", "Dr. No", "...", None, " A.. B "]) == \
        ["Wait What", "Dr. No", None, None, "A B"]


def test_money_rule(spark):
    got = _apply(spark, parse_money, ["$1,234,567.891", "-5", "$1.2M", "(500)", "1.5e+07", "N/A", "NULL",
                                      "1-2", "1234567890123", " $ 11,975,000 ", "", None, "2.675"])
    expected = ["1234567.89", "-5.00", "1.20", "500.00", "1.51", None, None, None, None, "11975000.00",
                None, None, "2.68"]
    assert got == [None if e is None else decimal.Decimal(e) for e in expected]


def test_count_rule(spark):
    assert _apply(spark, parse_count, ["2433.0", "2,433.5", "367", "46.0", "0", "NULL", "", None,
                                       "99999999999", "-2.5"]) == [2433, 2434, 367, 46, 0, None, None, None,
                                                                   None, -3]


def test_score_rule(spark):
    assert _apply(spark, parse_score, [" 7 ", "7.0", "", None, "+3", "-2", "10", "x"]) == \
        [7, None, None, None, 3, -2, 10, None]


def test_date_rule(spark):
    d = datetime.date
    got = _apply(spark, parse_date, ["2019-03-05", "05/03/2019", " 5/3/2019 ", "5-3-2019", "Mar 5 2019",
                                     "mar 5, 2019", "MAR 05 2019", "31/02/2020", "TBA", "", None,
                                     "2019-3-5", "March 5 2019", "\\N", "NULL"])
    assert got == [d(2019, 3, 5)] * 7 + [None] * 8


def test_strict_dates(spark):
    d = datetime.date
    assert _apply(spark, parse_date_strict_dmy, ["05/03/2019", "5/3/2019", "31/02/2020", " 05/03/2019"]) == \
        [d(2019, 3, 5), None, None, None]
    assert _apply(spark, parse_date_month_name, ["Mar 5 2019", "Mar 5, 2019", "mar 5 2019", "Sep 30 2020"]) == \
        [d(2019, 3, 5), None, None, d(2020, 9, 30)]


def test_round_score(spark):
    got = _apply(spark, round_score, [89.195, 23.108, 0.0, None, 12.344999, 100.0], dtype="float")
    assert got == [decimal.Decimal(v) if v is not None else None
                   for v in ("89.20", "23.11", "0.00", None, "12.35", "100.00")]


@pytest.mark.parametrize("text", ["| |a", "||  |b"])
def test_scrub_is_not_idempotent(spark, text):
    once = _apply(spark, scrub_text, [text])[0]
    twice = _apply(spark, scrub_text, [once])[0]
    assert once != twice
