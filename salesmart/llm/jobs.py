"""Runnable jobs ``job(spark, folder) -> DataFrame`` over a folder that holds the tables
``documents``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import contamination, language, lexical_search, main_text, near_duplicates, packing, passages, personal_data, piece_codec, suffix_index, token_counts, vector_search, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and of their decoding."""
    return piece_codec.digest_documents(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them;
    ``held_out`` marks the fourth that took no part in learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind of checked spans, a digest of them, and
    all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("checked", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed("checked"), 256).alias("base_sha256"), listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words lie in a passage of a benchmark item, and in which."""
    found = contamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    lengths = F.transform("contamination.hits", lambda s: s.end - s.start)
    items = F.array_sort(F.array_distinct("contamination.matches.item_id"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("contamination.hits") > 0).alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, how many of them repeat an earlier document, and a digest of the rest."""
    cleaned = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its bytes, how many lie in strings that occur again, in how many runs, and a
    digest of the rest."""
    cleaned = suffix_index.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its class of near duplicates and how many documents are similar to it."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 1,024 tokens, with a
    checksum of its token ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(checked, 1024)


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along each of the 16 leading components, with variance 1, and its exact
    squared distance from the mean times the squared number of vectors (null beyond 64 bits)."""
    whitened, fitted = whitening.whiten(_table(spark, folder, "embeddings"))
    sums = F.array(*map(F.lit, fitted.sums)).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.lit(fitted.count) * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    coordinates = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, fitted.explained)).cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
