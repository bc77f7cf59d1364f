"""A document corpus made ready for training, stage by stage.

Each stage takes the documents its predecessor kept, applies one corpus
operator and returns the documents it keeps; the last returns their tokens.
The first numbers the documents, so that later ones tell apart documents
whose ids are repeated or missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import byte_bpe, decontamination, language_id, pii, simhash
from reelscope.session import shared_folder

#: A number of its own for every document, written with the first stage's result.
ROW = "document_row"
#: How likely a language must be to be filled in.  From one half on, it is likelier than all others together.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with any letter, with ``lang`` filled in where it was missing.

    It stays missing where no language is as likely as :data:`LEAST_CERTAINTY`.
    If no document names its language, none can be told.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn(ROW, F.monotonically_increasing_id())
    judged = language_id.identify_language(spark, docs.withColumn("_kept", F.struct(*docs.columns)), model)
    told = F.when(F.col("score") >= LEAST_CERTAINTY, F.col("lang_pred")).alias("_told")
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("_kept.*", told).withColumns(
        {"lang": F.coalesce("lang", "_told"), ROW: F.monotonically_increasing_id()}).select(*docs.columns, ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, of equal ids the first."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = simhash.near_duplicates(docs.select(place.alias("place"), "text"), "place", shingle_words=3, max_bits=2)
    dropped = groups.where(F.col(f"place.{ROW}") != F.col(f"component_id.{ROW}")).select(f"place.{ROW}")
    return docs.join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.find_benchmark_passages(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=ROW)
    return docs.join(found.where("contaminated").select(ROW), ROW, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE tokens of every document, with its language and a digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.token_digests(spark, docs, ranks, with_ids=True).select(
        "doc_id", "lang", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to ``documents`` one after another, each result written and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
