"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np

from channelyst.llm import periodic


def runs_of(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smallest = next(q for q in range(1, period + 1) if stretch[q:] == stretch[:length - q])
            if length >= max(6, 4 * period) and smallest == period:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_texts(rng, n):
    for _ in range(n):
        kinds = int(rng.choice([1, 2, 3, 5, 30]))
        words = [b"%d" % w for w in rng.integers(0, kinds, rng.integers(0, 60))]
        for _ in range(rng.integers(0, 4)):
            repeated = [b"%d" % w for w in rng.integers(0, kinds, rng.integers(1, 8))] * 8
            at = int(rng.integers(0, len(words) + 1))
            words[at:at] = repeated[:rng.integers(1, len(repeated) + 1)]
        yield words


def test_runs_equal_brute_force():
    texts = list(random_texts(np.random.default_rng(8), 1500))
    for k in range(0, len(texts), 7):
        assert periodic.find_runs(texts[k:k + 7]) == [runs_of(words) for words in texts[k:k + 7]]


def test_digests_of_odd_texts(spark, docs, no_docs):
    # Made up: a phrase said over and over, with the last time cut short, and two runs that share words.
    rows = [(100, "so " + "far so good " * 5 + "far"), (101, "a a a a a a b a b a b a b a b\n\n" * 2), (102, "no " * 5), (103, "NO no " * 4)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = []
    for doc_id, text in texts.collect():
        words = (text or "").encode().split()
        runs = runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        expected.append((doc_id, len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2],
                         hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest()))
    got = [tuple(r) for r in periodic.run_digests(texts).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and sum(e[1] > 0 for e in expected) >= 3
    assert periodic.run_digests(no_docs).count() == 0


def test_a_long_text_of_one_word():
    assert periodic.find_runs([[b"x"] * 50_000, [b"y"]]) == [[(0, 50_000, 1)], []]
