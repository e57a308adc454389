"""Packing documents into training sequences of fixed length, online and in bounded space.

Each partition keeps a fixed number of open windows.  What is left of a document after its
full-length sequences goes into the window that it fills best.  When it fits in none, the
fullest window is topped up with its beginning and emitted, and the rest opens a new one.
Windows still open at the end of a partition are merged with those of other partitions in
the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.bpe import encoder
from channelyst.llm.texts import as_bytes, slices

LENGTH = 2048
END_OF_DOCUMENT = 1
OPEN_WINDOWS = 32
# Partitions whose open windows are merged in one task.
MERGED_TOGETHER = 64
_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
           "offset bigint, closed boolean")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_()),
                    ("ids_crc32", pa.int64())])

# A piece: document, place of its first id there, its ids, length of the document.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Places pieces in at most ``windows`` open windows and hands full ones to ``emit``."""

    def __init__(self, emit: Callable[[list[Piece]], None], length: int = LENGTH, windows: int = OPEN_WINDOWS):
        self.emit, self.length, self.windows = emit, length, windows
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def add(self, piece: Piece) -> None:
        while len(piece[2]) >= self.length:
            head, piece = self._cut(piece, self.length)
            self.emit([head])
        size = len(piece[2])
        if not size:
            return
        fitting = [k for k, room in enumerate(self.room) if room >= size]
        if fitting:
            best = min(fitting, key=self.room.__getitem__)
            self._put(best, piece)
        elif len(self.open) < self.windows:
            self.open.append([piece])
            self.room.append(self.length - size)
        else:
            fullest = min(range(len(self.room)), key=self.room.__getitem__)
            head, rest = self._cut(piece, self.room[fullest])
            self._put(fullest, head)
            self.add(rest)

    @staticmethod
    def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
        doc, start, ids, total = piece
        return (doc, start, ids[:at], total), (doc, start + at, ids[at:], total)

    def _put(self, k: int, piece: Piece) -> None:
        self.open[k].append(piece)
        self.room[k] -= len(piece[2])
        if not self.room[k]:
            self.emit(self.open.pop(k))
            self.room.pop(k)


class _Rows:
    """Sequences as rows, numbered from ``first`` on."""

    def __init__(self, first: int, keep_ids: bool):
        self.next, self.keep_ids, self.rows = first, keep_ids, []

    def add(self, pieces: list[Piece], closed: bool = True) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            packed = ids.astype("<u4").tobytes()
            self.rows.append((doc, start, len(ids), packed if self.keep_ids or not closed else None, total, self.next,
                              offset, closed, zlib.crc32(packed)))
            offset += len(ids)
        self.next += 1

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(_ARROW)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW.types)], schema=_ARROW)


def _pack(definition, length: int, windows: int, keep_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, out, packer = encoder(definition.value), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if packer is None:
                out = _Rows(batch["part"][0].as_py() << 33, keep_ids)
                packer = Packer(out.add, length, windows)
            docs = iter(batch["doc_id"].to_pylist())
            for part in slices(batch["text"]):
                ids, ends = bpe.encode_slice(*part)
                for a, b in zip(ends, ends[1:]):
                    own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT))
                    packer.add((next(docs), 0, own, len(own)))
                yield out.take()
        bpe.forget()
        for pieces in packer.open if packer else ():
            out.add(pieces, closed=False)
        if out:
            yield out.take()
    return pack


def _merge(length: int, keep_ids: bool):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, out, packer = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != group:
                    for pieces in packer.open if packer else ():
                        out.add(pieces)
                    group, first = row["part"], (1 << 62) + (row["part"] << 33)
                    out = _Rows(first, keep_ids) if out is None else out
                    out.next = first
                    packer = Packer(out.add, length, 1)
                packer.add((row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"]))
            if out:
                yield out.take()
        for pieces in packer.open if packer else ():
            out.add(pieces)
        if out:
            yield out.take()
    return merge


def pack(docs: DataFrame, definition: str, length: int = LENGTH, windows: int = OPEN_WINDOWS, keep_ids: bool = True) -> DataFrame:
    """Sequences of at most ``length`` token ids that hold every document of ``docs`` (doc_id, text, ...) once.

    A document is the ids of its whole text and the id 1.  One row per piece: doc_id, start (ids of the document
    before the piece), length, ids (little-endian unsigned 32-bit integers; null unless ``keep_ids``), ids_crc32
    (of those bytes), doc_tokens (ids of the document), sequence_id, offset (of the piece in its sequence).

    Only the last sequence of every ``MERGED_TOGETHER`` partitions can be shorter than ``length``.  A null or
    empty text is the id 1 alone.  Repeated rows are packed as often as they occur, and a null doc_id stays null.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one file of a few MB
    schema = f"{_SCHEMA}, ids_crc32 bigint"
    placed = (docs.select("doc_id", as_bytes().alias("text"), F.spark_partition_id().cast("long").alias("part"))
              .mapInArrow(_pack(shared, length, windows, keep_ids), schema).checkpoint())
    left = (placed.where("not closed").withColumn("part", F.expr(f"shiftright(sequence_id, 33) div {MERGED_TOGETHER}"))
            .repartition("part").sortWithinPartitions("part", "sequence_id", "offset").mapInArrow(_merge(length, keep_ids), schema))
    return placed.where("closed").union(left).select("doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens",
                                                     "sequence_id", "offset")
