"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Unit vectors are projected on many random directions and sorted along each.  Two vectors
collide on a direction when one lies in a window around the other; close vectors collide
on nearly all directions, others on few.  Pairs with enough collisions are confirmed by
their cosine in double precision.  Window and count follow from the cosine and the wanted
recall.

Counting needs vectors side by side.  Each label is therefore dealt into buckets by the
signs of a few more projections, with as many signs as bring a bucket to about ``BUCKET``
vectors, and the dealing is repeated until a pair at the threshold has met with the wanted
probability.  A bucket that is still large is cut into blocks, and every two blocks meet in
a task of their own.  Tasks return counts and one link for each vector, never their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.links import components

# Vectors that a bucket should hold, and the most that one block of it holds.
BUCKET = 1000
BLOCK = 1500
# Directions on which collisions are counted, and half the window in units of the distance at the threshold.
DIRECTIONS = 16
WINDOW = 4.0
# Directions counted for all pairs of a task; the others only for pairs that can still reach the needed count.
FIRST = 6
# Pairs whose cosines are computed at once.
PAIRS = 100_000


def _vector_bytes(vectors: pa.Array) -> pa.Array:
    """Vectors as packed doubles; null for those that link with nothing."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    # A null number turns into NaN.
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = []
    for first, last in zip(np.cumsum(sizes) - sizes, np.cumsum(sizes)):
        vector = values[first:last]
        out.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
    return pa.array(out, pa.binary())


def deals_for(signs: int, cosine: float, recall: float) -> int:
    """How often vectors are dealt by ``signs`` signs for a pair at the threshold to meet once."""
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return 1 if signs == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def collisions_for(recall: float) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall``."""
    one = math.erf(WINDOW / math.sqrt(2))
    below, count = 0.0, 0
    while (below := below + math.comb(DIRECTIONS, count) * one ** count * (1 - one) ** (DIRECTIONS - count)) < 1 - recall:
        count += 1
    return count


def _buckets(cosine: float, recall: float):
    def deal(vectors: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for vector, size in zip(vectors, sizes.to_pylist()):
            v = np.frombuffer(vector.as_buffer(), np.float64)
            signs = max(0, math.ceil(math.log2(size / BUCKET)))
            deals = deals_for(signs, cosine, recall)
            planes = _directions(len(v), signs * deals, 1)
            bits = (v @ planes > 0).reshape(deals, signs)
            out.append((bits @ (1 << np.arange(signs, dtype=np.int64))).astype(np.int64).tolist() if signs else [0])
        return pa.array(out, pa.list_(pa.int64()))
    return deal


_KNOWN: dict[tuple[int, int, int], np.ndarray] = {}


def _directions(size: int, n: int, seed: int) -> np.ndarray:
    if (size, n, seed) not in _KNOWN:
        _KNOWN[size, n, seed] = np.random.default_rng([seed, size]).standard_normal((n, size)).T
    return _KNOWN[size, n, seed]


def _linked_pairs(units: np.ndarray, own: np.ndarray, other: np.ndarray, cosine: float, recall: float):
    """Pairs (i of own, j of other) with enough collisions and the wanted cosine, each once.

    The first directions are counted for all pairs at once.  Few pairs can still reach the needed count after them, and
    only those are followed through the others.
    """
    places = (units @ _directions(units.shape[1], DIRECTIONS, 2)).T
    reach = WINDOW * math.sqrt(2 - 2 * cosine)
    may_miss = DIRECTIONS - collisions_for(recall)
    missed = np.zeros((len(own), len(other)), np.uint8)
    for line in places[:FIRST]:
        order = np.sort(line[other])
        rank = np.searchsorted(order, line[other]).astype(np.uint16)
        low = np.searchsorted(order, line[own] - reach, "left").astype(np.uint16)
        width = np.searchsorted(order, line[own] + reach, "right").astype(np.uint16) - low
        # Ranks below the window wrap around to large numbers.
        missed += rank - low[:, None] >= width[:, None]
    if np.array_equal(own, other):
        missed[np.tri(len(own), dtype=bool)] = DIRECTIONS
    found = np.flatnonzero(missed <= may_miss)
    missed, a, b = missed.ravel()[found], own[found // len(other)], other[found % len(other)]
    for line in places[FIRST:]:
        missed += np.abs(line[a] - line[b]) > reach
        left = missed <= may_miss
        missed, a, b = missed[left], a[left], b[left]
    near = np.concatenate([np.zeros(0, bool)] + [
        np.einsum("ij,ij->i", units[a[k:k + PAIRS]], units[b[k:k + PAIRS]]) >= cosine for k in range(0, len(a), PAIRS)])
    return a[near], b[near]


def _count_links(cosine: float, recall: float):
    def count(rows: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float64).reshape(len(rows), -1)
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        deal, codes = rows["deal"][0].as_py(), pc.list_flatten(rows["codes"]).to_numpy().reshape(len(rows), -1)
        blocks = rows["block"].to_numpy()
        own = np.flatnonzero(blocks == blocks.min())
        other = np.flatnonzero(blocks == blocks.max())
        a, b = _linked_pairs(units, own, other, cosine, recall)
        # A pair that met in an earlier deal is counted there.
        fresh = (codes[a, :deal] != codes[b, :deal]).all(1)
        a, b = a[fresh], b[fresh]
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        least = np.arange(len(rows))
        while len(a):
            both = np.minimum(least[a], least[b])
            after = least.copy()
            np.minimum.at(after, a, both)
            np.minimum.at(after, b, both)
            if (after == least).all():
                break
            least = after
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "tied_to": ids[least[found]]})
    return count


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98, recall: float = 0.99999) -> DataFrame:
    """For every row of ``embeddings`` (vec_id, embedding, label, ...), how many others it is linked to.

    Vectors of the same label and length are linked when their cosine is at least ``cosine``.  Columns: vec_id,
    n_links (other rows linked directly), component_id (the smallest vec_id that links reach from here, itself
    included), kept (vec_id = component_id).

    Rows without a label, and vectors that are null, empty, all zeros or hold null or non-finite numbers, link
    with nothing.  Equal vectors are compared once and counted as often as they occur, so repeated rows link
    with each other.  No reported link is below the threshold; one exactly at it is found with probability
    ``recall``.  Other columns are ignored.
    """
    rows = (embeddings.select("vec_id", "label", F.arrow_udf(_vector_bytes, "binary")("embedding").alias("vector"))
            .withColumn("same", F.when(F.col("label").isNotNull(), F.md5("vector"))).checkpoint())
    classes = (rows.where("same is not null and vec_id is not null").groupBy("label", "same")
               .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
               .withColumn("numbers", F.length("vector")).checkpoint())
    sizes = classes.groupBy("label", "numbers").agg(F.count(F.lit(1)).alias("size"))
    deal = F.arrow_udf(_buckets(cosine, recall), "array<bigint>")
    # Kept, since the buckets are counted before they are cut into blocks.
    coded = classes.join(sizes, ["label", "numbers"]).withColumn("codes", deal("vector", "size")).drop("size", "same").checkpoint()
    dealt = coded.select("*", F.posexplode("codes").alias("deal", "code"))
    bucket = ["label", "numbers", "deal", "code"]
    blocks = dealt.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    tasks = (dealt.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")))
    found = (tasks.groupBy(*bucket, "low", "high")
             .applyInArrow(_count_links(cosine, recall), "id bigint, links bigint, tied_to bigint").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    tied = components(found.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    groups = classes.select("label", "same", "id", "copies").join(links, "id", "left").join(tied, "id", "left")
    return (rows.drop("vector").join(groups, ["label", "same"], "left")
            .withColumn("component_id", F.coalesce("component_id", "id", "vec_id"))
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")))
