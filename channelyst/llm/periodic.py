"""Periodic runs: stretches of words that repeat over and over.

Suffixes of a text are sorted, and neighbours are joined in order of decreasing length of their common prefix
(LCP), as Kruskal joins edges.  Each class of joined suffixes keeps its positions in order.  When two
classes meet at length l, two positions that become neighbours at a distance d of at most l start a stretch
whose words equal those d words later: a run of period d and length d + l.  Between them lies no closer copy, so
d is the smallest period.

A run that counts holds its period four times, so the suffixes that start it share ``SHARED`` words at least.
Only positions whose next ``SHARED`` words come again in the same text are sorted and joined; in most texts
there are none.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelyst.llm.shingles import mixed
from channelyst.llm.texts import SLICE_BYTES, as_bytes

SHORTEST = 6
PERIODS = 4
# Words that the first two periods of any run have in common: SHORTEST - 1, for a period of one word.
SHARED = SHORTEST - 1
_PERIODIC = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _recurring(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions whose next SHARED words come again in the same text."""
    h = text[:len(words) - SHARED + 1].astype(np.uint64)
    for k in range(SHARED):
        h = mixed(h * np.uint64(3) + words[k:len(h) + k].view(np.uint64))
    ordered = np.sort(h)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    return np.flatnonzero(twice[np.minimum(np.searchsorted(twice, h), len(twice) - 1)] == h)


def _firsts(keys: list[np.ndarray]) -> np.ndarray:
    """Of rows sorted by ``keys``, where the first row equal to each one stands."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _common_prefixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lcp, a, b) for neighbours in the order of suffixes that share SHARED words or more, longest first.

    ``words`` has a number of its own after each text, and SHARED more at the end.
    """
    recurring = _recurring(words, text)
    if not len(recurring):
        return recurring, recurring, recurring
    # Ranks of blocks of SHARED words, then of blocks twice as long, until no two are equal.
    at = np.union1d(recurring, recurring + SHARED)
    where = np.full(len(words) + 1, -1, np.int64)
    where[at] = np.arange(len(at))
    keys = [text[at], *(words[np.minimum(at + k, len(words) - 1)] for k in range(SHARED))]
    order = np.lexsort(keys[::-1])
    rank = np.empty(len(at), np.int64)
    rank[order] = _firsts([key[order] for key in keys])
    ranks, size = [rank], SHARED
    while True:
        unsure = np.flatnonzero(np.bincount(rank, minlength=len(at))[rank] > 1)
        if not len(unsure):
            break
        after = rank[where[at[unsure] + size]]
        order = unsure[np.lexsort((after, rank[unsure]))]
        after = rank[where[at[order] + size]]
        same, finer = _firsts([rank[order]]), _firsts([rank[order], after])
        rank = rank.copy()
        rank[order] += finer - same
        ranks.append(rank)
        size *= 2
    order = at[np.argsort(rank)]
    a, b = order[:-1], order[1:]
    both = ranks[0][where[a]] == ranks[0][where[b]]
    a, b = a[both], b[both]
    lcp = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = where[a + lcp], where[b + lcp]
        lcp += np.where((x >= 0) & (y >= 0) & (ranks[level][x] == ranks[level][y]), SHARED << level, 0)
    for _ in range(SHARED - 1):
        # Once two words differ, the sum stays where it is.
        lcp += words[a + lcp] == words[b + lcp]
    order = np.argsort(-lcp, kind="stable")
    return lcp[order], a[order], b[order]


def _seeds(lcp: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(position, distance, lcp) whenever two positions become neighbours within a class."""
    home: dict[int, list[int]] = {}
    for length, x, y in zip(lcp.tolist(), a.tolist(), b.tolist()):
        large, small = home.get(x) or [x], home.get(y) or [y]
        if len(large) < len(small):
            large, small = small, large
        # Stretches of the smaller set that fall between two positions of the larger go in together.
        at = done = 0
        while done < len(small):
            at = bisect_left(large, small[done], at)
            end = bisect_left(small, large[at], done) if at < len(large) else len(small)
            if at:
                yield large[at - 1], small[done] - large[at - 1], length
            if at < len(large):
                yield small[end - 1], large[at] - small[end - 1], length
            large[at:at] = small[done:end]
            at, done = at + end - done, end
        for position in small:
            home[position] = large
        if len(large) == len(small) + 1:
            home[x] = home[y] = large


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs (start, length, period), by start, then period."""
    numbers: dict[bytes, int] = {}
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    words = np.full(int(ends[-1]) + 1 + SHARED if len(texts) else SHARED, -1, np.int64)
    inside = np.ones(len(words), bool)
    inside[ends] = inside[len(words) - SHARED:] = False
    words[inside] = [numbers.setdefault(word, len(numbers)) for said in texts for word in said]
    words[~inside] = -1 - np.arange((~inside).sum())
    text = np.repeat(np.arange(len(texts) + 1), [*(sizes + 1), SHARED])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for position, distance, lcp in _seeds(*_common_prefixes(words, text)):
        length = distance + lcp
        # Where the word before also comes again, the run starts earlier.
        if length >= PERIODS * distance and length >= SHORTEST and words[position - 1] != words[position - 1 + distance]:
            k = text[position]
            runs[k].append((int(position - (ends[k] - sizes[k])), length, distance))
    return [sorted(set(found), key=lambda run: (run[0], run[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of each run."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[k] for k in np.flatnonzero(kept)]


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a bounded number of bytes at a time."""
    group, size = [], 0
    for text in texts:
        raw = text.as_buffer().to_pybytes()
        if group and size + len(raw) > SLICE_BYTES:
            yield group
            group, size = [], 0
        group.append(raw.split())  # at ASCII white space
        size += len(raw)
    if group:
        yield group


def _periodic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sizes, runs, collapsed = [], [], []
        for group in _groups(texts):
            for words, found in zip(group, find_runs(group)):
                sizes.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(b" ".join(without_repeats(words, found)))
        yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                         ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``periodic``: n_words, runs (start, length, period; by start, then period) and collapsed.

    Words are runs of anything but ASCII white space and are numbered from 0.  A run is a stretch of words in which words
    ``period`` apart are equal, ``period`` being the smallest such number.  It has six words or more, holds its
    period four times or more, and no word beside it continues it.  ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.

    A null or empty text has no words and collapses to an empty one.  Repeated rows give equal results.  All other
    columns are kept; one that is already called ``periodic`` is replaced.
    """
    return docs.withColumn("periodic", F.arrow_udf(_periodic, _PERIODIC)(as_bytes()))


def most_repeated(runs: Column) -> Column:
    """The run that holds its period most often (ties: smallest start, then period); null if there is none."""
    more = lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1).when(
        a["length"] * b["period"] < b["length"] * a["period"], 1).otherwise(F.when(a["start"] < b["start"], -1).when(
            a["start"] > b["start"], 1).otherwise(F.signum(a["period"] - b["period"]).cast("int")))
    return F.get(F.array_sort(runs, more), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the most repeated one, and digests of all runs and of the collapsed text.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (how often the period fits, in thousandths) of that
    run, null without runs; runs_sha256 (a line ``start,length,period`` for each run) and collapsed_sha256.
    """
    found = periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    found = found.withColumn("best", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
