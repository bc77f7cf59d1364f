"""Personal data in texts, found and masked with built-in SQL functions.

Regular expressions propose spans; checksums and value ranges confirm them
(Luhn for card numbers, remainder 97 for bank accounts); words that stand
close by raise or lower a span's score.  No pattern can match across a line
end, and repetitions never give characters back, so long texts are safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import column, unused_name

#: Characters before a span in which context words count.
CONTEXT = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, ``context`` is a pattern of words that raise
    the score from ``score`` by 0.4.  Spans below the wanted score are left
    out, but never those of the kinds in ``BASE``.
    """

    name: str
    pattern: str
    mask: str
    score: float
    context: str


#: An address starts where its run of characters starts or the last match ended; other starts cannot match.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
BASE = (
    Kind("email", EMAIL, "<EMAIL>", 0.9, r"mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", "<IP>", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "<CARD>", 0.8, r"card|visa|master|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "<PHONE>", 0.7, r"phone|tel|call|mobile|fax"),
)
MORE = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", "<IBAN>", 0.8, r"iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+(-])\(?0?[0-9]{2,4}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9-])", "<PHONE>", 0.2,
         r"phone|tel|call|mobile|fax"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{20,}+", "<SECRET>", 0.2, r"(?:token|secret|api.?key|password)\W{1,6}$"),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _remainder_97(account: Column) -> Column:
    """The remainder by 97 of an account number, its first four characters last and letters as 10 to 35."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 100), F.substring(compact, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda left, c: F.when(c == "", left).when(
        c.rlike("[0-9]"), (left * 10 + F.ascii(c) - 48) % 97).otherwise((left * 100 + F.ascii(c) - 55) % 97))


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})){3}$")
    if kind == "card":
        return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    if kind == "iban":
        return _remainder_97(text) == 1
    if kind == "secret":
        return text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    return F.lit(True)


SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def _spans(kind: Kind, text: Column, found: Column, min_score: float) -> Column:
    """Confirmed spans among the matches of a kind.

    The text is split at the matches; the lengths of the pieces and matches
    add up to the places of the spans.  The last characters of both are
    handed on, as context words may stand before an earlier match or in it.
    """
    empty = F.array().cast(SPANS)

    def step(seen: Column, pair: Column) -> Column:
        first = seen["at"] + F.length(pair["before"])
        past = first + F.length(pair["match"])
        before = F.right(F.concat(seen["near"], pair["before"]), F.lit(CONTEXT))
        near = F.lower(before).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), first.alias("start"), past.alias("end"), score.alias("score"))
        wanted = _confirmed(kind.name, pair["match"]) & (F.lit(kind in BASE) | (score >= min_score))
        return F.struct(past.alias("at"), F.right(F.concat(before, pair["match"]), F.lit(CONTEXT)).alias("near"), F.when(wanted, F.concat(seen["spans"], F.array(span).cast(SPANS))).otherwise(
            seen["spans"]).alias("spans"))

    pairs = F.zip_with(F.split(text, kind.pattern, -1), found, lambda piece, match: F.struct(
        piece.alias("before"), match.alias("match")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("near"), empty.alias("spans"))
    spans = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, step, lambda seen: seen["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def find_personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with ``pii_spans``: kind, start, end and score of the personal data in each whole text.

    Places count code points from 0 and the end is exclusive.  Spans stand in
    the order of :data:`BASE` and :data:`MORE`, then by place; spans of
    different kinds may overlap.  A null or empty text has an empty array.  A
    column named ``pii_spans`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "pii_spans"]
    held, whole = unused_name(docs, "matches"), F.coalesce(column(text), F.lit(""))
    kinds = (*BASE, *MORE)
    matches = F.struct(*(F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0)).alias(k.name) for k in kinds))
    spans = F.concat(*(_spans(k, whole, F.col(held)[k.name], min_score) for k in kinds))
    return docs.select(*map(column, kept), matches.alias(held)).select(*map(column, kept), spans.alias("pii_spans"))


def mask_personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    Overlapping spans become one mask, that of the first.  Null texts stay
    null; the other columns are kept.
    """
    found = find_personal_data(docs.withColumnRenamed("pii_spans", unused_name(docs, "pii_spans_")), text, min_score)
    masks = F.create_map(*(F.lit(v) for k in (*BASE, *MORE) for v in (k.name, k.mask)))
    ordered = F.array_sort(F.transform("pii_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(seen: Column, span: Column) -> Column:
        clear = F.substring(column(text), (seen["till"] + 1).cast("int"), (span["start"] - seen["till"]).cast("int"))
        grown = F.when(span["start"] >= seen["till"], F.concat(seen["out"], clear, masks[span["kind"]])).otherwise(seen["out"])
        return F.struct(grown.alias("out"), F.greatest(seen["till"], span["end"]).alias("till"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("till"))
    masked = F.aggregate(ordered, start, step, lambda seen: F.concat(seen["out"], F.substring(
        column(text), (seen["till"] + 1).cast("int"), F.length(column(text)))))
    result = found.withColumn(text, F.when(F.size("pii_spans") > 0, masked).otherwise(column(text))).drop("pii_spans")
    return result.toDF(*docs.columns)


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four base kinds, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    counts = (F.size(F.filter("pii_spans", _is(k.name))).cast("long").alias(f"n_{k.name}") for k in BASE)
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*(k.name for k in BASE)))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii_spans")).alias("spans"))
