"""A quality classifier: histogram gradient-boosted trees over statistics of each document.

The statistics are sorted into a few bins, each tree splits where the binned gradients
gain most, and all trees have the same depth.  A trained forest is three arrays (feature,
threshold, leaf value), which numpy walks for a whole batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes, slices

# Labelled documents to learn from, about as many at most.
LEARN_FROM = 20_000
# A document whose score is lower is predicted to be of low quality.
KEEP_FROM = 0.3

FEATURES = ("log_bytes", "lower", "upper", "digits", "blank", "newlines", "stops", "symbols", "beyond_ascii",
            "word_bytes", "distinct_words", "commonest_word", "distinct_lines", "log_lines", "pair_repeats")
_KIND = np.full(256, 6)  # symbols
_KIND[list(range(ord("a"), ord("z") + 1))] = 0
_KIND[list(range(ord("A"), ord("Z") + 1))] = 1
_KIND[list(b"0123456789")] = 2
_KIND[list(b" \t\r\v\f")] = 3
_KIND[list(b"\n")] = 4
_KIND[list(b".,;:'-")] = 5
_KIND[128:] = 7


def _word_statistics(text: bytes) -> tuple[float, ...]:
    words, lines = text.lower().split(), text.split(b"\n")
    n = max(1, len(words))
    distinct = set(words)
    repeats = sum(map(bytes.__eq__, words[1:], words)) / n
    # Only a repetitive text needs its commonest word counted.
    commonest = 0.0
    if words and 2 * len(distinct) < n:
        counts = dict.fromkeys(distinct, 0)
        for word in words:
            counts[word] += 1
        commonest = max(counts.values()) / n
    return (len(text) / n, len(distinct) / n, commonest, len(set(lines)) / len(lines), np.log1p(len(lines)), repeats)


def statistics(texts: pa.Array) -> np.ndarray:
    """(documents, FEATURES) numbers that describe whole texts."""
    out = []
    for raw, offsets in slices(texts):
        text, kinds = raw.tobytes(), _KIND[raw]
        for a, b in zip(offsets, offsets[1:]):
            shares = np.bincount(kinds[a:b], minlength=8) / max(1, b - a)
            out.append((np.log1p(b - a), *shares, *_word_statistics(text[a:b])))
    return np.array(out, np.float64).reshape(-1, len(FEATURES))


@dataclass
class Forest:
    """Trees of equal depth. Node ``k`` has the children 2k + 1 and 2k + 2."""

    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray
    leaves: np.ndarray  # (trees, 2 ** depth)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        node, row = np.zeros((len(x), len(self.features)), np.int64), np.arange(len(x))[:, None]
        tree = np.arange(len(self.features))
        inner = self.features.shape[1]
        while len(tree) and (node < inner).all() and len(x):
            node = 2 * node + 1 + (x[row, self.features[tree, node]] > self.thresholds[tree, node])
        total = self.start + self.leaves[tree, node - inner].sum(1) if len(tree) and len(x) else np.full(len(x), self.start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def boost(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 64,
          ridge: float = 5.0) -> Forest:
    """Fit a forest to statistics ``x`` and labels ``y`` (0 or 1) by second-order boosting of the log loss."""
    inner, width = 2 ** depth - 1, x.shape[1]
    share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(x, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)], 1)
    features, thresholds = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves, total = np.zeros((trees, inner + 1)), np.full(len(y), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            gains, sums = [], [np.bincount(node - first, v, nodes)[:, None] for v in (slope, curve)]
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                left = [np.bincount(cell, v, nodes * bins).reshape(nodes, bins).cumsum(1)[:, :-1] for v in (slope, curve)]
                right = [s - p for s, p in zip(sums, left)]
                gains.append(left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge))
            gains = np.stack(gains, 1).reshape(nodes, -1)
            best = gains.argmax(1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            features[t, first:first + nodes], thresholds[t, first:first + nodes] = feature, edges[cut, feature]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += leaves[t, leaf]
    return Forest(features, thresholds, leaves, start)


def learn(docs: DataFrame, labels: DataFrame, at_most: int = LEARN_FROM) -> Forest:
    """A forest learned from the documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) covers.

    About ``at_most`` labelled documents are used, drawn by a hash of doc_id, so the sample is the same in every run
    and doesn't grow with the corpus or its partitions; their ids and statistics are small enough to be broadcast and
    collected.  A document labelled more than once takes its lowest label, and one with several rows counts once.
    Labels other than 0 and 1 and documents without a text teach nothing; with one kind of label or none, every text
    gets the same score.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(draw < min(1.0, at_most / max(1, known.count())))
    describe = F.arrow_udf(_describe, "array<double>")
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", describe(as_bytes()).alias("x")).groupBy("doc_id", "quality").agg(F.min("x").alias("x"))
            .toPandas().sort_values("doc_id"))
    x = np.array(rows["x"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return boost(x, rows["quality"].to_numpy(np.float64))


def _describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array(statistics(texts).tolist(), pa.list_(pa.float64()))


def score(docs: DataFrame, forest: Forest, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with the columns score (0 to 1, higher for better texts) and predicted (1 from ``keep_from`` on).

    A null or empty text is scored like any other, by its statistics.  Only the text is looked at; repeated rows
    get equal scores.  Other columns stay; those already called score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)  # a few thousand numbers

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(statistics(texts)), pa.float64())

    scored = docs.withColumn("score", F.arrow_udf(judge, "double")(as_bytes(text)))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
