"""Spelling variants of words, found with bit-sliced position indexes.

For every (position, letter) an index keeps a bit set of the words that have this letter there.
All words of a vocabulary are then compared with a query at once: going through the query's
letters, one set holds the words that agree so far and three more hold those with one replaced,
one extra or one missing letter, for which the positions are shifted by one.  Each letter costs a
few bitwise operations on 64 words at a time.

One index over a whole vocabulary would hold every word against every other.  Two words that differ
by one letter share their first or their second half, so words are dealt by both halves, and only
those that share one meet in an index.  Halves that very many words share are cut into blocks, which
meet two by two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes, whole_keys

SHORTEST = 7
# How many times as frequent a word must be to count as the form of another.
RATIO = 10
# Distinct words that a task counts before it hands them on.
COUNTED = 200_000
# Words of a half that meet in one index; more are cut into blocks of this size.
BLOCK = 1000


def _counts(shortest: int):
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                # bytes.lower() changes A-Z only.
                held.update(run.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(held) > COUNTED:
                    yield as_batch()
                    held.clear()
        yield as_batch()
    return counts


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """(word, n) for every word of ``docs`` (text, ...) with ``shortest`` letters or more that occurs ``least`` times or more.

    Words are runs of Latin letters, the accented ones of Latin-1 included, with A-Z lower-cased.  Null texts have none.
    """
    return (docs.select(as_bytes().alias("text")).mapInArrow(_counts(shortest), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class PositionIndex:
    """Bit sets over ``words`` for each (position, letter) and for each length."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        position = np.arange(len(letters)) - np.repeat(self.starts, self.lengths)
        self.slots = position << 21 | letters
        self.kinds, row = np.unique(self.slots, return_inverse=True)
        word = np.repeat(np.arange(len(words)), self.lengths)
        self.sets = self._bits(row, word, len(self.kinds))
        self.sizes, row = np.unique(self.lengths, return_inverse=True)
        self.of_size = self._bits(row, np.arange(len(words)), len(self.sizes))

    def _bits(self, row: np.ndarray, word: np.ndarray, rows: int) -> np.ndarray:
        """One bit set for each row, and an empty one at the end."""
        sets = np.zeros((rows + 1, -(-len(self.lengths) // 64)), np.uint64)
        np.bitwise_or.at(sets, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))
        return sets

    @staticmethod
    def _rows(kinds: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(kinds, wanted)
        return np.where(kinds[np.minimum(at, len(kinds) - 1)] == wanted, at, len(kinds))

    def one_apart(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of places whose words differ by one replaced, extra or missing letter, both ways round."""
        # Longest first, so that the queries with letters left are always the first ones.
        order = np.argsort(-self.lengths, kind="stable")
        starts, lengths = self.starts[order], self.lengths[order]
        here, after, before = (self._rows(self.kinds, self.slots + (shift << 21)) for shift in (0, 1, -1))
        same = np.full((len(order), self.sets.shape[1]), ~np.uint64(0))
        replaced, extra, missing = (np.zeros_like(same) for _ in range(3))
        for i in range(lengths[0] if len(lengths) else 0):
            n = np.searchsorted(-lengths, -i)  # queries of more than i letters
            at = starts[:n] + i
            equal, so_far = self.sets[here[at]], same[:n].copy()
            replaced[:n] = replaced[:n] & equal | so_far & ~equal
            extra[:n] = (extra[:n] | so_far) & self.sets[after[at]]
            missing[:n] = missing[:n] & self.sets[before[at]] | so_far
            same[:n] &= equal
        size = lambda change: self.of_size[self._rows(self.sizes, lengths + change)]
        near = replaced & size(0) | (extra | same) & size(1) | missing & size(-1)
        query, word = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        return order[query], word


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, "room"):
        table = table.combine_chunks()
        a, b = PositionIndex(table["word"].to_pylist()).one_apart()
        yield pa.RecordBatch.from_arrays([table["word"].take(pa.array(a)).combine_chunks(), table["word"].take(pa.array(b)).combine_chunks(),
                                          table["n"].take(pa.array(b)).combine_chunks()], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that are one letter apart, each pair both ways round."""
    length = F.char_length("word")
    # The shorter word of a pair has m letters: of the longer one, m or m + 1.
    halves = F.flatten(F.transform(F.array(length - 1, length), lambda m: F.array(
        F.concat(m, F.lit("<"), F.expr("word").substr(F.lit(1), F.floor(m / 2).cast("int"))),
        F.concat(m, F.lit(">"), F.expr("word").substr(length - (m - F.floor(m / 2)).cast("int") + 1, length)))))
    shared = F.count(F.lit(1)).over(Window.partitionBy("half"))
    dealt = (words.select("word", "n", F.explode(halves).alias("half")).withColumn("shared", shared).where("shared > 1")
             .withColumn("blocks", F.ceil(F.col("shared") / BLOCK).cast("int")).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")))
    room = F.xxhash64("half", F.least("block", "other"), F.greatest("block", "other"))
    return (dealt.select(room.alias("room"), "word", "n").repartition("room").sortWithinPartitions("room", "word")
            .mapInArrow(_near_words, "word string, near string, near_n bigint").repartition("word").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends.  Each pass doubles the steps followed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For every word of ``words`` (word, n), the more frequent word of which it looks like a variant.

    Columns: word; form, the most frequent word one letter apart (the first in code-point order of several), if it is at
    least ``ratio`` times as frequent, else null; root, where following forms ends, or the word itself; n; n_near, how many
    words are one letter apart; form_n.  ``ratio`` must be above 1, or two words could be each other's form.

    Words are unique and not null, as ``vocabulary`` gives them.
    """
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    held = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(held, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(held, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
