"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of the delivered tables) and returns a table that is
written as Parquet and read again as the next stage's documents.  All stages but the last
keep the columns of ``documents``, whatever they are called; what a stage finds out about a
document stays within the stage.

Repeated rows are judged alike.  An empty table passes through all stages and gives no sequences.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelyst.llm import bpe, language, lines, near, packing, quality
from channelyst.llm.texts import small_batches
from channelyst.plans.storage import new_run_folder
from channelyst.sources.tables import read_table

# Least share of the likeliest language for a text to count as written in it.
SURE = 0.5


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others together as ``others``, where no result can overwrite them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias("")).alias("others"))


def _together(apart: DataFrame, columns: Sequence[str], *used: str) -> DataFrame:
    return apart.select(*[F.col(name) if name in used else F.col("others")[name].alias(name) for name in columns])


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: Sequence[str] | None = None,
                   least_score: float = SURE) -> DataFrame:
    """Documents surely written in one of ``languages``; None stands for all that the documents' ``lang`` names.

    Texts without letters go, null and empty ones included, and so do those whose likeliest language isn't wanted or has
    a score below ``least_score``."""
    small_batches(spark)
    found = language.identify(_apart(docs, "doc_id", "text"), language.learn(docs))
    wanted = F.col("lang_pred") != language.UNKNOWN if languages is None else F.col("lang_pred").isin(*languages)
    return _together(found.where(wanted & (F.col("score") >= least_score)), docs.columns, "doc_id", "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, doesn't reject.

    Null and empty texts are scored like any other; without labels all documents stay."""
    small_batches(spark)
    forest = quality.learn(docs, read_table(spark, folder, "labels"))
    return _together(quality.score(_apart(docs, "doc_id", "text"), forest).where("predicted = 1"), docs.columns, "doc_id", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; n_chars, if there is such a column, follows the text.

    No document goes: one that loses all its lines has an empty text, and so has one whose text was null."""
    small_batches(spark)
    kept = _together(lines.drop_repeated_lines(_apart(docs, "doc_id", "text")), docs.columns, "doc_id", "text")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, and all others.

    Texts without words and rows without a doc_id are copies of none and stay."""
    small_batches(spark)
    copies = near.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 token ids, one row per piece of a document; a text without words is an end mark alone."""
    small_batches(spark)
    return packing.pack(docs, bpe.read_definition())


STAGES = [
    ("language", keep_languages),
    ("quality", keep_good_texts),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, languages: Sequence[str] | None = None, least_score: float = SURE) -> DataFrame:
    """All stages over the ``documents`` in ``folder``; what each returns is kept in the shared folder.

    ``languages`` and ``least_score`` say which languages the sequences are for."""
    docs, store = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    chosen = {keep_languages: partial(keep_languages, languages=languages, least_score=least_score)}
    for name, stage in STAGES:
        path = f"{store}/{name}"
        chosen.get(stage, stage)(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
