"""Dropping lines that repeat from document to document.

Line hashes are kept in sorted runs on levels.  A new batch of documents is matched
against the runs with an anti-join; the hashes found in no run become a run of their
own on the lowest level.  When a level has ``FAN_IN`` runs they are merged into one
run on the level above, so there are never more than a few runs to look through.

Batches come in order of doc_id.  A hash therefore enters the runs together with the
smallest document that holds the line, and every later document loses it.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes

# Runs on one level before they are merged.
FAN_IN = 2
# Lines with fewer code points are never dropped.
SHORTEST = 10
BLANK = b" \t\n\v\f\r"


def _key(line: bytes) -> bytes | None:
    """The 128-bit hash by which lines are compared; None for a line too short to be dropped."""
    line = line.strip(BLANK).lower()
    if len(line) < SHORTEST or len(line) < 4 * SHORTEST and len(line.decode("utf-8", "replace")) < SHORTEST:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_keys(texts: pa.Array) -> pa.Array:
    found = ({_key(line) for line in text.as_buffer().to_pybytes().split(b"\n")} for text in texts)
    return pa.array([list(keys - {None}) for keys in found], pa.list_(pa.binary()))


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, before, after = [], [], []
    for text, gone in zip(texts, dropped):
        text = text.as_buffer().to_pybytes()
        lines = text.split(b"\n")
        before.append(len(lines))
        if gone.is_valid:
            gone = set(gone.as_py())
            lines = [line for line in lines if _key(line) not in gone]
            text = b"\n".join(lines)
        kept.append(text)
        after.append(len(lines))
    counts = pa.array(before, pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), counts, pa.array([a - b for a, b in zip(before, after)], pa.int64())],
        ["text", "n_lines", "n_dropped"])


class LineRuns:
    """Line hashes seen so far, each with the first document that held it."""

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (line, doc_id) whose documents come after all earlier ones."""
        batch = lines.groupBy("line").agg(F.min("doc_id").alias("first_doc"))
        seen = self.all()
        self._store(batch if seen is None else batch.join(seen, "line", "left_anti"), 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run.repartition("line").sortWithinPartitions("line").checkpoint())
        if len(self.levels[level]) >= self.fan_in:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)


def drop_repeated_lines(docs: DataFrame, batches: int = 4, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` without the lines that an earlier document already holds.

    A line is compared by its text without ASCII white space at both ends and with A-Z lower-cased.  A line of
    at least ten code points found in two documents or more stays in the one with the smallest doc_id, as often
    as it stands there, and goes everywhere else.  The lines left are joined by newlines again.  Columns
    n_lines (before) and n_dropped are added, or replaced where they exist; all other columns stay.

    A null or empty text is one empty line and comes back empty.  Rows that share a doc_id count as one
    document.  Rows without a doc_id lose nothing and cost others nothing.

    ``batches`` is how many parts of the documents go through the runs one after the other; the result doesn't
    depend on it.  Pass ``runs`` to go on from earlier deliveries, whose doc_ids must all be smaller.
    """
    runs = runs or LineRuns()
    keyed = (docs.where("doc_id is not null").select("doc_id", F.arrow_udf(_line_keys, "array<binary>")(as_bytes()).alias("lines"))
             .where("size(lines) > 0").checkpoint())
    edges = keyed.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    lines = keyed.select("doc_id", F.explode("lines").alias("line"))
    for low, high in zip([None, *edges], [*edges, None]):
        inside = F.lit(True) if low is None else F.col("doc_id") > low
        runs.add(lines.where(inside if high is None else inside & (F.col("doc_id") <= high)))
    gone = (lines.join(runs.all(), "line").where("doc_id > first_doc")
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone")))
    joined = docs.join(gone.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"), "left")
    without = F.arrow_udf(_without, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    return (joined.withColumn("_kept", without(as_bytes(), F.col("_gone")))
            .withColumns({"text": F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"),
                          "n_dropped": F.col("_kept.n_dropped")}).drop("_doc", "_gone", "_kept"))
