"""Byte-level BPE encoding by forced boundaries, and decoding.

A merge can only join bytes that stand side by side inside some vocabulary token.
A pair of bytes found inside no token is therefore a certain cut: whatever the
text around it, no token ever spans it.  Texts are cut at all such pairs, each
distinct fragment is encoded once on its own, and the ids are put together again.
Most fragments are words that keep coming back, so most of a text costs a lookup.

The tokenizer's split pattern looks at neighbouring characters in two places, and
there no cut is made: after white space (a run of spaces leaves its last one to the
next word) and before an apostrophe (``'s`` is split off only at the start of a
match).  Added tokens such as an end-of-text mark are found first, as the tokenizer
itself does.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes, slices

# White space outside ASCII, as UTF-8 bytes.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
# The split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A byte that UTF-8 never uses.
SEPARATOR = 0xFF
# Bytes of distinct fragments that one Python worker remembers before it starts afresh.
REMEMBERED_BYTES = 5_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte: printable Latin-1
    characters stand for themselves, the others take the code points from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Numbered(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class ForcedBoundaryEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer file (one JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.added = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        symbols = byte_symbols()
        vocabulary = {i: bytes(symbols[c] for c in token) for token, i in spec["model"]["vocab"].items()
                      if token.encode() not in self.added}
        vocabulary |= {i: token for token, i in self.added.items()}
        self.pieces = [vocabulary.get(i, b"") for i in range(max(vocabulary, default=-1) + 1)]
        self.cuts = self._forced_cuts(vocabulary.values())
        self._encode = self._fragment_encoder(definition, spec, vocabulary)
        self.marks = re.compile(b"|".join(map(re.escape, self.added))) if self.added else None
        self.forget()

    @staticmethod
    def _forced_cuts(tokens) -> np.ndarray:
        joined = np.zeros((256, 256), bool)
        for token in tokens:
            b = np.frombuffer(token, np.uint8)
            joined[b[:-1], b[1:]] = True
        cuts = ~joined
        cuts[list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f "), :] = False
        cuts[:, ord("'")] = False
        cuts[:, 0x80:0xC0] = False  # inside a character
        return cuts.reshape(-1)

    def _fragment_encoder(self, definition: str, spec: dict, vocabulary: dict[int, bytes]):
        """A function from a fragment's text to its ids.  Where ids follow the order of the merges, the
        faster rank-based library gives the same ids; any other file goes to the tokenizers library."""
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        numbers = [spec["model"]["vocab"][m] for m in merged]
        if all(a < b for a, b in zip(numbers, numbers[1:])):
            import tiktoken

            ranks = {token: i for i, token in vocabulary.items() if token not in self.added}
            return tiktoken.Encoding("fragments", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(definition)
        library.no_truncation()
        library.no_padding()
        return lambda text: library.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        """Drop the remembered fragments.  Python workers outlive their tasks, so each task ends with this."""
        self.known = _Numbered((token, n) for n, token in enumerate(self.added))
        self.ids = np.fromiter(self.added.values(), np.uint32, len(self.added))
        self.starts = np.arange(len(self.added) + 1, dtype=np.int64)
        self.remembered = 0

    def _learn(self, fragments: list[bytes]) -> None:
        ids = [self._encode(f.decode("utf-8", "replace")) for f in fragments]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.remembered += sum(map(len, fragments))

    def boundaries(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the fragments of the documents in ``raw`` begin, and the end of the last."""
        cut = np.zeros(len(raw) + 1, bool)
        if len(raw) > 1:
            pairs = raw[:-1].astype(np.uint16)
            pairs <<= 8
            pairs |= raw[1:]
            cut[1:-1] = self.cuts[pairs]
        text = raw.tobytes()
        if raw.size and raw.max() >= 0x80:
            for space in WIDE_SPACE.finditer(text):
                cut[space.end()] = False
        cut[offsets] = True
        if self.marks:
            for start, end in zip(offsets[:-1], offsets[1:]) if self.marks.search(text) else ():
                for mark in self.marks.finditer(text, start, end):
                    cut[mark.start():mark.end()] = False
                    cut[[mark.start(), mark.end()]] = True
        return np.flatnonzero(cut)

    def encode_slice(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the documents that lie in ``raw`` at ``offsets``."""
        if self.remembered > REMEMBERED_BYTES:
            self.forget()
        at = self.boundaries(raw, offsets)
        before, fragments = len(self.known), max(0, len(at) - 1)
        apart = np.insert(raw, at[1:-1], SEPARATOR).tobytes().split(bytes([SEPARATOR])) if fragments else []
        which = np.fromiter(map(self.known.__getitem__, apart), np.int64, fragments)
        if len(self.known) > before:
            self._learn(list(itertools.islice(self.known, before, None)))
        lengths = self.starts[which + 1] - self.starts[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[which] - ends[:-1], lengths)]
        return ids, ends[np.searchsorted(at, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8; bytes that form no character become U+FFFD."""
        joined = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        return joined.decode("utf-8", "replace").encode()


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> ForcedBoundaryEncoder:
    """The encoder of a tokenizer file's text, built once in each Python worker."""
    return ForcedBoundaryEncoder(definition)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ids`` (array of int): the token ids of each whole text.

    A null or empty text has no ids.  Every input column is kept; one that is already called ``ids`` is
    replaced.  Repeated rows are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one file of a few MB

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(shared.value)
        for texts in batches:
            done = [pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))
                    for ids, ends in (bpe.encode_slice(*part) for part in slices(texts))]
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
        bpe.forget()

    return docs.withColumn("ids", token_ids(as_bytes(text)))


def decode(tokens: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded`` (string): the text of each list of ids, special tokens included.

    A null list decodes to an empty text; an existing column ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(shared.value)
        for lists in batches:
            flat = lists.values.to_numpy(zero_copy_only=False)
            ends = lists.offsets.to_numpy()
            yield pa.array([bpe.decode(flat[a:b]).decode() for a, b in zip(ends, ends[1:])], pa.string())

    return tokens.withColumn("decoded", text_of(F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>"))))


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """One row per document: how many tokens its whole text has, and digests of the ids and of the text
    decoded from them.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (of the decoded text in UTF-8), both in lower-case hex.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(shared.value)
        for texts in batches:
            rows = []
            for part in slices(texts):
                ids, ends = bpe.encode_slice(*part)
                for a, b in zip(ends, ends[1:]):
                    own = ids[a:b]
                    rows.append({"n_tokens": int(b - a),
                                 "ids_sha256": hashlib.sha256(own.astype("<u4").tobytes()).hexdigest(),
                                 "decoded_sha256": hashlib.sha256(bpe.decode(own)).hexdigest()})
            yield pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                            ("decoded_sha256", pa.string())]))
        bpe.forget()

    return docs.select("doc_id", digests(as_bytes()).alias("d")).select("doc_id", "d.*")
