"""Exact duplicates by merging sorted runs of digests in a tree.

Every partition turns its texts into a run: SHA-256 digests in order, each with the
identifier to keep and the number of copies so far.  Runs are then merged in binomial
rounds.  In each round a run hands every digest to the partner that differs from it in
one digit of its number and that the digest itself names for that digit.  After as many
rounds as the numbers have digits, all copies of a digest have met in one run, while each
run holds only its share of the digests.

Copies are combined within a run before anything moves, and again in every round, so a
text that makes up a third of the corpus travels as at most one row for each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes

# Runs merged at once.
FAN_IN = 16
_RUN = pa.schema([("run", pa.int32()), ("digest", pa.binary()), ("bytes", pa.int64()), ("keep_id", pa.int64()),
                  ("group_size", pa.int64())])


def _digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        # bytes.lower() changes A-Z only.
        folded = [text.as_buffer().to_pybytes().lower() for text in texts]
        yield pa.StructArray.from_arrays([pa.array([hashlib.sha256(t).digest() for t in folded], pa.binary()),
                                          pa.array(map(len, folded), pa.int64())], ["digest", "bytes"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (run, digest, bytes, keep_id, group_size) with neighbours of one digest made one.
    Only the last row waits for the next batch, so memory doesn't grow with the run."""
    keys = ["run", "digest", "bytes"]
    held = _RUN.empty_table()
    for batch in batches:
        # Batches say which columns have no nulls, aggregates don't; one schema fits both.
        table = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(_RUN)])
        table = (table.group_by(keys, use_threads=False).aggregate([("keep_id", "max"), ("group_size", "sum")])
                 .rename_columns([*keys, "keep_id", "group_size"]).cast(_RUN)
                 .sort_by([(key, "ascending") for key in keys]).combine_chunks())
        held = table.slice(max(0, table.num_rows - 1))
        yield from table.slice(0, max(0, table.num_rows - 1)).to_batches()
    yield from held.to_batches()


def _digit(number: Column, base: int, digit: int) -> Column:
    """What one digit of ``number`` (written to ``base``) contributes to it."""
    return F.pmod(F.floor(number / base ** digit), F.lit(base)) * base ** digit


def rounds_for(partitions: int, fan_in: int = FAN_IN) -> int:
    """Rounds after which runs from so many partitions are merged: digits of their numbers to base ``fan_in``."""
    rounds = 1
    while fan_in ** rounds < partitions:
        rounds += 1
    return rounds


def merge_runs(runs: DataFrame, rounds: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest from rows (digest, bytes, keep_id, group_size), merged in ``rounds`` rounds.

    There are ``fan_in ** rounds`` runs, so tasks grow in number with the partitions.  The largest identifier stays.  A digest only counts as equal together with the text's length.
    """
    schema = "run int, digest binary, bytes bigint, keep_id bigint, group_size bigint"
    columns = ["run", "digest", "bytes", "keep_id", "group_size"]
    owner = F.pmod(F.xxhash64("digest"), F.lit(fan_in ** rounds)).cast("int")
    level = (runs.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(fan_in ** rounds)).cast("int"))
             .select(*columns).sortWithinPartitions("run", "digest", "bytes").mapInArrow(_merged, schema))
    for digit in range(rounds):
        partner = F.col("run") - _digit(F.col("run"), fan_in, digit) + _digit(owner, fan_in, digit)
        level = (level.withColumn("run", partner.cast("int")).repartition("run")
                 .sortWithinPartitions("run", "digest", "bytes").mapInArrow(_merged, schema))
    return level.drop("run")


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, ...), which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z.  Columns: doc_id, keep_id (the largest
    doc_id of the group), group_size (rows in it), kept (this row stays), text_sha256.

    Null and empty texts form one group.  Rows that repeat a doc_id count as copies; all rows that hold the
    largest id are marked kept.  A group whose ids are all null has no keep_id and keeps all its rows.
    Other columns of ``docs`` are ignored.
    """
    digests = F.arrow_udf(_digests, "struct<digest: binary, bytes: bigint>")
    hashed = docs.select("doc_id", digests(as_bytes()).alias("d")).select("doc_id", "d.*").checkpoint()
    groups = merge_runs(hashed.select("digest", "bytes", F.col("doc_id").cast("long").alias("keep_id"),
                                      F.lit(1).cast("long").alias("group_size")), rounds_for(hashed.rdd.getNumPartitions()))
    return hashed.join(groups, ["digest", "bytes"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
