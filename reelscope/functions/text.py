"""Text clean-up expressions for spreadsheet and CSV exports.

Every function here maps a Column to a Column using built-in Spark SQL
expressions only, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as whitespace: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, next line, no-break space, Ogham space mark, the
# typographic spaces U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column) -> Column:
    """Remove Unicode whitespace from both ends, as Python's str.strip does.

    ``btrim`` with an explicit character set, so no regular expression runs.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def empty_to_null(col: Column) -> Column:
    """Turn the empty string into null; everything else passes through."""
    return F.nullif(col, F.lit(""))


def scrub_text(col: Column) -> Column:
    """Scrub one text cell the way the export cleaner does.

    In order: CR and LF each become a space; whitespace is stripped at both
    ends; every double quote is deleted; leading pipes are stripped; the
    whitespace strip runs again; an empty result becomes null.  The scrub is
    deliberately not idempotent: ``'| |a'`` gives ``'|a'``.
    """
    out = F.translate(col, "\r\n", "  ")
    out = strip_whitespace(out)
    out = F.regexp_replace(out, '"', "")
    out = F.ltrim(out, F.lit("|"))
    out = strip_whitespace(out)
    return empty_to_null(out)


def strip_dot_runs(col: Column) -> Column:
    """Delete runs of two or more dots, strip whitespace, null an empty result.

    Single dots (``Dr. No``) stay.
    """
    out = strip_whitespace(F.regexp_replace(col, r"\.{2,}", ""))
    return empty_to_null(out)


def null_tokens(col: Column, tokens: tuple[str, ...] = ("", "NULL")) -> Column:
    """Null when the space-trimmed, upper-cased text is one of ``tokens``."""
    return F.when(~F.upper(F.trim(col)).isin(*tokens), col)


def is_blank_or_null(col: Column) -> Column:
    """True for null or for text that is empty after trimming spaces."""
    return col.isNull() | (F.trim(col) == "")


def clean_header(name: str) -> str:
    """Normalise one column header.

    Lower case, accents removed, apostrophes dropped, each run of other
    non-alphanumeric characters turned into one underscore, and no leading
    or trailing underscore: ``'Unnamed: 8'`` gives ``'unnamed_8'`` and
    ``'dateP'`` gives ``'datep'``.
    """
    text = unicodedata.normalize("NFKD", str(name))
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = text.lower().replace("'", "").replace("’", "")
    text = re.sub(r"[^0-9a-z]+", "_", text)
    return text.strip("_")
