"""Text columns as raw bytes: what the text operators share when they work on Arrow batches.

The operators read a text column as its UTF-8 bytes (a null text becomes an empty
one) and look at many documents at once through the Arrow buffers, a bounded
number of bytes at a time, so one very long document costs its own length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text that numpy works on at once; a longer document makes a longer slice.
SLICE_BYTES = 1 << 20
# Rows of text that a Python worker gets at a time.
BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches for the rest of the session.

    Spark's default of 10,000 rows suits numbers; that many documents fill tens of megabytes several times over,
    in every worker of an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def as_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).cast("binary")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary array without nulls, as numpy views."""
    wide = pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, ends.astype(np.int64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents of a binary array in order, about ``size`` bytes at a time, as (bytes, offsets
    from 0).  A document is never divided."""
    raw, ends = buffers(texts)
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of a stream sorted by ``key`` in tables that never divide the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
