"""Typed readers for the text columns of the staging exports.

All readers are null-safe Column expressions.  Values that do not follow the
accepted shape come out as null; nothing raises in the middle of a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.text import empty_to_null

MONEY_TYPE = "decimal(14,2)"

# Accepted date shapes of the loads, after trimming surrounding spaces:
# ISO year-month-day, day-first with slashes or dashes (one or two digits),
# and an English month abbreviation, day and year with an optional comma.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DMY_DASH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_MONTH_NAME = r"^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$"
# The strict sales shape: two digits, slash, two digits, slash, four digits.
_STRICT_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# The early critic export: capitalised month abbreviation, day, year, no comma.
_STRICT_MONTH_NAME = r"^[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def parse_date(col: Column) -> Column:
    """Read a date the way every load does; unreadable text gives null.

    Surrounding spaces are ignored.  Accepted: ``yyyy-MM-dd``, ``d/M/yyyy``,
    ``d-M-yyyy`` (day first) and ``Mon d yyyy`` or ``Mon d, yyyy`` in any
    letter case.  Impossible dates such as 31/02/2020 give null.
    """
    t = F.trim(col)
    return (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_DMY_SLASH), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(_DMY_DASH), F.try_to_date(t, "d-M-yyyy"))
        .when(t.rlike(_MONTH_NAME), F.try_to_date(F.regexp_replace(t, ",", ""), "MMM d yyyy"))
    )


def parse_date_strict_dmy(col: Column) -> Column:
    """Read exactly ``dd/MM/yyyy`` with no padding; anything else is null."""
    return F.when(col.rlike(_STRICT_DMY), F.try_to_date(col, "dd/MM/yyyy"))


def parse_date_month_name(col: Column) -> Column:
    """Read exactly ``Mon d yyyy`` (capitalised, no comma, no padding)."""
    return F.when(col.rlike(_STRICT_MONTH_NAME), F.try_to_date(col, "MMM d yyyy"))


def money_digits(col: Column) -> Column:
    """Keep only digits, dots and minus signs; empty gives null."""
    return empty_to_null(F.regexp_replace(col, r"[^0-9.\-]", ""))


def parse_money(col: Column) -> Column:
    """The money rule: ``decimal(14,2)`` from loosely formatted currency text.

    Every character other than digits, ``.`` and ``-`` is deleted; the rest
    is read as a number rounded to two places, halves away from zero.  Text
    that is then no number, or needs more than 12 integer digits, is null.
    The rule is lossy on purpose: ``'$1.2M'`` reads as 1.20.
    """
    return money_digits(col).try_cast(MONEY_TYPE)


def parse_count(col: Column) -> Column:
    """Read a count such as ``'2,433.0'`` as an integer.

    Symbols are deleted as in :func:`parse_money`; the number is rounded half
    away from zero; unreadable text or values beyond 32 bits give null.
    """
    number = money_digits(col).try_cast("decimal(38,18)")
    return F.round(number, 0).try_cast("int")


def parse_score(col: Column) -> Column:
    """Read a review score: an optionally signed whole number, else null.

    Surrounding spaces are ignored; ``'7.0'`` is not a whole number.
    """
    t = F.trim(col)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))


def is_whole_number_text(col: Column) -> Column:
    """True when the space-trimmed text is an optionally signed whole number."""
    return F.trim(col).rlike(_WHOLE_NUMBER)


def round_score(col: Column) -> Column:
    """Round a stored float score to ``decimal(5,2)``.

    The value is first written with at most six significant digits, as the
    database's single-precision text output does (89.195 stays 89.195), and
    then rounded to two places with halves away from zero.
    """
    six_digits = F.format_string("%.6g", col.cast("double"))
    exact = six_digits.try_cast("decimal(38,10)")
    return F.round(exact, 2).try_cast("decimal(5,2)")
