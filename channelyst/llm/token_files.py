"""Token ids of a corpus in binary files, with document boundaries in Elias-Fano code.

Documents are put in order of doc_id and dealt into ranges.  Each range becomes one file: the
ids of its documents one after the other, then where every document begins and which doc_id it
has.  Both are non-decreasing sequences, which Elias-Fano code keeps in about two bits more for
each number than the logarithm of its average step.  High parts are ones in a bit string, low
parts lie side by side, and the place of every ``SAMPLE``th one is noted, so that any stretch of
boundaries is read without decoding what comes before.

A table ``files`` beside the token files lists those that count.  Spark commits it, so a file left
by a task that was lost or ran twice is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelyst.llm.bpe import encoder
from channelyst.llm.texts import as_bytes, slices

END_OF_DOCUMENT = 0
# Numbers between two noted places in the bit string of high parts.
SAMPLE = 256
# Ids that a reader holds at a time; a longer document makes a longer stretch.
READ_IDS = 1 << 20
MAGIC = b"EFTOKEN1"
_FOOTER = 7 * 8 + len(MAGIC)


def pack_increasing(values: np.ndarray) -> bytes:
    """Elias-Fano code of a non-decreasing sequence of whole numbers from 0 to 2**64 - 1."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // max(1, n)).bit_length() - 1)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros((top >> width) + n + 1, np.uint8)
    high[ones] = 1
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    return b"".join([np.array([n, width, len(high)], "<u8").tobytes(), ones[::SAMPLE].astype("<u4").tobytes(),
                     np.packbits(high, bitorder="little").tobytes(), np.packbits(low, bitorder="little").tobytes()])


class Increasing:
    """Reads a sequence written by ``pack_increasing``."""

    def __init__(self, packed: bytes):
        self.n, self.width, self.bits = np.frombuffer(packed, "<u8", 3).tolist()
        samples, high = -(-self.n // SAMPLE), -(-self.bits // 8)
        self.samples = np.frombuffer(packed, "<u4", samples, 24)
        self.high = np.frombuffer(packed, np.uint8, high, 24 + 4 * samples)
        self.low = np.frombuffer(packed, np.uint8, offset=24 + 4 * samples + high)

    def select(self, first: int, last: int) -> np.ndarray:
        """The numbers from place ``first`` up to, but not including, ``last``."""
        sample, after = first // SAMPLE, -(-last // SAMPLE)
        begin = int(self.samples[sample]) if sample < len(self.samples) else self.bits
        end = int(self.samples[after]) if after < len(self.samples) else self.bits
        ones = np.flatnonzero(np.unpackbits(self.high[begin // 8:-(-end // 8)], bitorder="little")) + begin // 8 * 8
        ones = ones[np.searchsorted(ones, begin):][first - sample * SAMPLE:last - sample * SAMPLE]
        high = (ones - np.arange(first, first + len(ones))).astype(np.uint64)
        if not self.width:
            return high
        begin, end = first * self.width, last * self.width
        bits = np.unpackbits(self.low[begin // 8:-(-end // 8)], bitorder="little")[begin % 8:][:end - begin]
        low = bits.reshape(-1, self.width).astype(np.uint64) << np.arange(self.width, dtype=np.uint64)
        return high << np.uint64(self.width) | low.sum(1, dtype=np.uint64)


class TokenFile:
    """One token file, open for reading; ``source`` has ``seek``, ``read`` and ``size``."""

    def __init__(self, source):
        self.source = source
        tail = self._read(source.size() - _FOOTER, _FOOTER)
        if tail[-len(MAGIC):] != MAGIC:
            raise ValueError("not a token file, or one cut short")
        self.documents, self.ids, self.bytes_an_id, self.nameless, self.base, starts, names = np.frombuffer(tail, "<i8", 7).tolist()
        at = self.ids * self.bytes_an_id
        self.starts, self.names = Increasing(self._read(at, starts)), Increasing(self._read(at + starts, names))

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def read(self, first: int, last: int) -> tuple[list[int | None], np.ndarray, np.ndarray]:
        """(doc_ids, starts, ids) of documents ``first`` to ``last - 1``; starts has the end of the last one too."""
        starts = self.starts.select(first, last + 1).astype(np.int64)
        names = self.names.select(max(0, first - self.nameless), max(0, last - self.nameless))
        named = (names + np.array(self.base).astype(np.uint64)).view(np.int64).tolist()
        raw = self._read(int(starts[0]) * self.bytes_an_id, int(starts[-1] - starts[0]) * self.bytes_an_id)
        return [None] * (last - first - len(named)) + named, starts, np.frombuffer(raw, f"<u{self.bytes_an_id}")

    def stretches(self, size: int = READ_IDS) -> Iterator[tuple[int, int]]:
        """Documents in stretches of about ``size`` ids."""
        step = max(1, self.documents * size // max(1, self.ids))
        for first in range(0, self.documents, step):
            yield first, min(self.documents, first + step)


def _write(definition, folder: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, lengths, names, nameless = encoder(definition.value), None, [], [], 0
        store, path = fs.FileSystem.from_uri(folder)
        # Every attempt at a task writes a file of its own; the table of files names the one that counts.
        name = f"{uuid.uuid4().hex}.tokens"
        kind = "<u2" if max(len(bpe.pieces), end + 1) <= 1 << 16 else "<u4"
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out, part = store.open_output_stream(f"{path}/{name}"), batch["part"][0].as_py()
            nameless += batch["doc_id"].null_count
            names.append(batch["doc_id"].drop_null().to_numpy())
            for piece in slices(batch["text"]):
                ids, ends = bpe.encode_slice(*piece)
                out.write(np.insert(ids, ends[1:], end).astype(kind).tobytes())
                lengths.append(np.diff(ends) + 1)
        bpe.forget()
        if out is None:
            return
        starts, names = np.concatenate([[0], *lengths]).cumsum(), np.concatenate(names)
        base = int(names[0]) if len(names) else 0
        sections = [pack_increasing(starts), pack_increasing(names.view(np.uint64) - np.array(base).astype(np.uint64))]
        footer = [len(starts) - 1, int(starts[-1]), int(kind[-1]), nameless, base, *map(len, sections)]
        out.write(b"".join([*sections, np.array(footer, "<i8").tobytes(), MAGIC]))
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([name]), pa.array(footer[:1]), pa.array(footer[1:2])],
                                         ["part", "name", "documents", "ids"])
    return write


def write_tokens(docs: DataFrame, folder: str, definition: str, end: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of ``docs`` (doc_id, text, ...) under ``folder``, which must be new and shared by all executors.

    Each document is the ids of its whole text and the id ``end``.  Documents lie in ascending order of doc_id, those
    without one first; rows that repeat a doc_id are ordered by text and all kept.  A null or empty text is the id
    ``end`` alone.  Ids take two bytes where the vocabulary allows it, else four.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one file of a few MB
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ranges = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes().alias("text")).repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id", "text").select("*", F.spark_partition_id().alias("part")))
    ranges.mapInArrow(_write(shared, folder, end), "part int, name string, documents bigint, ids bigint").write.parquet(f"{folder}/files")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name, before in (row.values() for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{name}") as source:
                tokens = TokenFile(source)
                for first, last in tokens.stretches():
                    names, starts, ids = tokens.read(first, last)
                    ends = ((starts - starts[0]) * 4).astype(np.int32)
                    ids = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(starts[:-1] + before),
                                                      pa.array(np.diff(starts)), ids], ["doc_id", "start", "n_tokens", "ids"])
    return read


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that ``write_tokens`` left in ``folder``: doc_id, start (ids of all documents before), n_tokens (with
    the end id) and ids (little-endian unsigned 32-bit integers).  One task reads one file."""
    files = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("name", F.coalesce(F.sum("ids").over(earlier), F.lit(0).cast("long")).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(_read(folder), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
