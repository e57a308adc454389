"""The text jobs over the delivered tables, each taking (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelyst.llm import bpe, embeddings, exact, language, licenses, lines, near, packing, quality, token_files
from channelyst.llm.texts import small_batches
from channelyst.plans.storage import new_run_folder
from channelyst.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, folder, "documents")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices every document holds, and where the base phrases stand."""
    found = licenses.find_licenses(documents(spark, folder))
    return found.select("doc_id", "licenses.*").drop("notices")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, folder), bpe.read_definition())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact.duplicate_texts(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier ones, and a digest of what stays."""
    kept = lines.drop_repeated_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, by its pairs of neighbouring words."""
    return near.near_duplicates(documents(spark, folder), words=2)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every embedding has, and its group."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def _fold(folds: int):
    """The part of the documents that a row belongs to when they are split by a checksum of doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    forest = quality.learn(docs, labels.where(~held_out))
    return quality.score(docs, forest).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack(documents(spark, folder), bpe.read_definition(), keep_ids=False).drop("ids")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the token files of the corpus, read back from them."""
    store = new_run_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), store, bpe.read_definition())
    return token_files.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
