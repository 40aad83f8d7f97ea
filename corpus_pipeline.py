"""Prepares documents for training a language model, from raw texts to token ids.

Each stage of ``STAGES`` is a function ``(spark, docs, folder) -> DataFrame`` over all documents
that the one before it kept; ``folder`` holds the other tables. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import contamination, language, near_duplicates, personal_data, piece_codec
from salesmart.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Labels documents without a ``lang`` by their text, and drops those whose text has no language:
    null, or without a letter. If no document is labelled, no language is known and all stay."""
    languages = language.learn_languages(docs)
    if languages.empty:
        return docs
    numbered = docs.toDF(*(c if c in ("text", "lang") else f"column{k}" for k, c in enumerate(docs.columns)))
    found = language.identify_languages(numbered, languages)
    labelled = found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return labelled.select(*numbered.columns).toDF(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in every text by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    kind = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    return masked.withColumn("n_chars", F.length("text").cast(kind)) if kind else masked


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    return piece_codec.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, ids`` of all documents that pass every stage. Each stage's result is stored, so
    that a lost executor repeats no earlier stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
