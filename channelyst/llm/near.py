"""Near-duplicate texts by a chosen-path set similarity join.

Documents with equal sets of shingles are one class, and only its smallest member is
compared.  Each representative has a signature: the smallest hash of its set under many
hash functions.  A tree starts with all of them; every node picks one of the functions,
and its documents branch by the token that is smallest under it.  Two documents take the
same branch with a probability equal to their similarity, so a node soon holds similar
documents only.  A node of more than ``LEAF`` documents branches again, up to ``DEPTH``
times.  Trees are independent, and enough of them grow for a pair at the threshold to meet
in a last node with the wanted probability.

Most groups are tied together by a few links.  Small nodes propose a spanning forest of what
looks similar, and members of large ones are held against the node's smallest document.  The
likeliest of these links are confirmed on the full sets.

Then every last node is compared exhaustively, whatever its size, but for pairs that the
confirmed links have already brought into one group.  A large node is cut into blocks that
meet in rooms of their own.  Documents that look like one of another group there are
compared on their full sets, and each room returns only the links that join groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelyst.llm.links import components
from channelyst.llm.shingles import mixed, shingle_sets
from channelyst.llm.texts import as_bytes, slices, whole_keys

# Documents in a node that branches no more.
LEAF = 48
# Documents of a large node that enter a room together; every room holds two such blocks.
BLOCK = 250
# Hash functions of a signature.
FUNCTIONS = 64
# Levels after which a node branches no more.  The number of trees follows from it.
DEPTH = 4
# Share of functions that must agree for two documents to be held against each other on their full sets:
# four standard deviations below the threshold.
SLACK = 4
# Functions that agree for two documents surely above the threshold.
SURE = 60


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """(documents, FUNCTIONS) smallest hashes; documents without shingles get zeros."""
    full = [k for k, s in enumerate(sets) if len(s)]
    out = np.zeros((len(sets), FUNCTIONS), np.uint64)
    if full:
        tokens = np.concatenate([sets[k] for k in full])
        starts = np.concatenate([[0], np.cumsum([len(sets[k]) for k in full])[:-1]])
        odd = np.random.default_rng(64).integers(0, 2 ** 63, (2, FUNCTIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for f in range(FUNCTIONS):
            out[full, f] = np.minimum.reduceat((tokens ^ odd[0, f]) * odd[1, f], starts)
    return mixed(out).astype(np.uint32)


def _profile(words: int):
    """Set size, digest and signature of each text, with one byte of every number in the signature: enough
    to estimate how similar two sets are."""
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in slices(texts):
                sets = shingle_sets(*part, words)
                rows += [{"n": len(s), "same": xxhash.xxh3_128_digest(s.tobytes()), "signature": row.tobytes(),
                          "sketch": row.tobytes()[::4]} for s, row in zip(sets, _signatures(sets))]
            yield pa.array(rows, pa.struct([("n", pa.int64()), ("same", pa.binary()), ("signature", pa.binary()),
                                            ("sketch", pa.binary())]))
    return profile


def _branches(level: int, trees: int):
    """A function from (signature, node) to the nodes one level down; at level 0, to one node per tree."""
    def grow(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for signatures, nodes in batches:
            table = np.frombuffer(b"".join(s.as_py() for s in signatures), np.uint32).reshape(-1, FUNCTIONS)
            if level == 0:
                at = np.tile(mixed(np.arange(1, trees + 1, dtype=np.uint64)), (len(table), 1))
            else:
                at = nodes.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)[:, None]
            chosen = np.take_along_axis(table, (mixed(at) % np.uint64(FUNCTIONS)).astype(np.int64), 1)
            down = mixed(at * np.uint64(5) + chosen).view(np.int64)
            ends = np.arange(0, down.size + 1, down.shape[1], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.ascontiguousarray(down).ravel())
    return grow


def _forest(pairs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Of similar pairs (agreement, a, b), a spanning forest of the most similar: the likeliest to tie together what
    belongs together, and much the same in every tree."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for agreement, x, y in sorted(pairs, key=lambda p: (-p[0], min(p[1:]), max(p[1:]))):
        a, b = find(x), find(y)
        if a != b:
            root[a] = b
            yield agreement, min(x, y), max(x, y)


def _compare(agreeing: int):
    """Proposes links within the nodes of a stream sorted by node, a node's rows being at most LEAF."""
    def pairs(nodes: np.ndarray, docs: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int, int]]:
        found: dict[int, list[tuple[int, int, int]]] = {}
        for lag in range(1, LEAF):
            near = np.flatnonzero(nodes[lag:] == nodes[:-lag])
            if not len(near):
                break
            same = (sketches[near] == sketches[near + lag]).sum(1)
            for k in np.flatnonzero(same >= agreeing):
                a = near[k]
                found.setdefault(int(nodes[a]), []).append((int(same[k]), int(docs[a]), int(docs[a + lag])))
        return [link for similar in found.values() for link in _forest(similar)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "node"):
            found = pairs(table["node"].to_numpy(), table["doc_id"].to_numpy(), _sketches(table))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (1, 2, 0)], ["a", "b", "agreement"])
    return compare


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, FUNCTIONS)


def _waiting(agreeing: int):
    """Of a stream sorted by room, the rows that look like one of another group in their room.  Two documents that share
    the last node of an earlier tree are compared there, not here."""
    def waiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "room"):
            rooms, docs, groups, trees = (table[name].to_numpy() for name in ("room", "doc_id", "component_id", "tree"))
            sketches, waits = _sketches(table), np.zeros(len(rooms), bool)
            last = table["last"].combine_chunks().flatten().to_numpy().reshape(len(rooms), -1)
            for lag in range(1, len(rooms)):
                near = np.flatnonzero(rooms[lag:] == rooms[:-lag])
                if not len(near):
                    break
                near = near[groups[near] != groups[near + lag]]
                near = near[(sketches[near] == sketches[near + lag]).sum(1) >= agreeing]
                met = (last[near] == last[near + lag]) & (np.arange(last.shape[1]) < trees[near][:, None])
                near = near[~met.any(1)]
                waits[near] = waits[near + lag] = True
            yield pa.RecordBatch.from_arrays([pa.array(x[waits], pa.int64()) for x in (rooms, docs, groups)], ["room", "doc_id", "component_id"])
    return waiting


def _joining(docs: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between documents of different groups, as many as it takes to join all groups that any link joins."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    kinds, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    names, groups, times = np.unique(groups, return_inverse=True, return_counts=True)
    # Of two documents in different groups, one at least is outside the largest group.
    for a in np.flatnonzero(groups != times.argmax()):
        held = np.zeros(len(kinds), np.uint8)
        held[tokens[starts[a]:starts[a] + sizes[a]]] = 1
        shared = np.add.reduceat(held[tokens], starts, dtype=np.int64)
        for b in np.flatnonzero((groups != groups[a]) & (100 * shared >= percent * (sizes[a] + sizes - shared))):
            if groups[a] != groups[b]:
                groups[groups == groups[b]] = groups[a]
                yield int(docs[a]), int(docs[b])


def _join_groups(percent: int):
    """Links that join groups, from a stream of full sets sorted by room."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "room"):
            rooms, docs, groups = (table[name].to_numpy() for name in ("room", "doc_id", "component_id"))
            sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in table["tokens"]]
            ends = [*np.flatnonzero(np.diff(rooms)) + 1, len(rooms)]
            found = [link for a, b in zip([0, *ends], ends) for link in _joining(docs[a:b], groups[a:b], sets[a:b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return join


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Shingles that two sets have in common."""
    as_set = lambda x: np.frombuffer(x.as_buffer(), np.uint64)
    return pa.array([len(np.intersect1d(as_set(x), as_set(y), assume_unique=True)) for x, y in zip(a, b)], pa.int64())


def _sets(words: int):
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([s.tobytes() for part in slices(texts) for s in shingle_sets(*part, words)], pa.binary())
    return sets


def trees_for(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Trees after which a pair of the given similarity has met, with probability ``recall``, on a path of
    ``depth`` nodes in one of them."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def agreeing_at(similarity: float) -> int:
    """How many functions agree, at least, on two documents that may be as similar."""
    return int(FUNCTIONS * (similarity - SLACK * math.sqrt(similarity * (1 - similarity) / FUNCTIONS)))


def grown(profiles: DataFrame, trees: int) -> list[DataFrame]:
    """The nodes of each level (doc_id, tree, node, size, pivot) with two documents or more.  ``profiles`` has doc_id
    and signature."""
    grow = lambda level: F.arrow_udf(_branches(level, trees), "array<bigint>")
    signatures = profiles.select("doc_id", "signature")
    live = signatures.select("doc_id", F.posexplode(grow(0)("signature", F.lit(0).cast("long"))).alias("tree", "node"))
    levels: list[DataFrame] = []
    while True:
        nodes = (live.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("pivot")).where("size > 1"))
        levels.append(live.join(nodes, "node").checkpoint())
        large = levels[-1].where(F.col("size") > LEAF)
        if len(levels) == DEPTH or large.isEmpty():
            return levels
        live = (large.select("doc_id", "tree", "node").join(signatures, "doc_id")
                .select("doc_id", "tree", F.explode(grow(len(levels))("signature", "node")).alias("node")))


def proposed_links(levels: list[DataFrame], sketches: DataFrame, agreeing: int) -> DataFrame:
    """A few pairs (a, b, agreement) for each document, of those that the nodes bring together and whose sketches agree."""
    # Nodes of all trees and levels have ids of their own, so all are compared in one go.
    members = reduce(DataFrame.union, levels)
    small = members.where(F.col("size") <= LEAF).select("node", "doc_id").join(sketches, "doc_id")
    within = small.repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(_compare(agreeing), "a bigint, b bigint, agreement bigint")
    large = members.where(F.col("size") > LEAF)
    held = _compared(large.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")), sketches)
    return within.union(held.where(F.col("agreement") >= agreeing))


def rooms(members: DataFrame) -> DataFrame:
    """``members`` (node, doc_id, component_id, ...) with a column ``room``, such that any two of one node and different
    components meet in a room.

    Nodes of one component only need none.  Members of a large node's largest component meet the others, not each
    other, so many near copies of one text cost no more than their number."""
    parts = members.groupBy("node", "component_id").agg(F.count(F.lit(1)).alias("n"))
    nodes = (parts.groupBy("node").agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("all"), F.max("n").alias("most"),
                                       F.max_by("component_id", F.struct("n", "component_id")).alias("main"))
             .where("parts > 1")
             .select("node", "main", (F.col("all") <= 2 * BLOCK).alias("whole"),
                     F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("others"), F.ceil(F.col("most") / BLOCK).alias("same")))
    placed = members.join(nodes, "node")
    draw, main = F.xxhash64("doc_id"), F.col("component_id") == F.col("main")
    placed = placed.withColumn("block", F.when(main, F.col("others") + F.pmod(draw, "same")).otherwise(F.pmod(draw, "others")))
    # Blocks of others come first, and each of them meets every block.
    met = F.when(F.col("whole"), F.array(F.lit(-1).cast("long"))).otherwise(F.filter(
        F.sequence(F.lit(0).cast("long"), F.when(main, F.col("others")).otherwise(F.col("others") + F.col("same")) - 1),
        lambda k: k != F.col("block")))
    placed = placed.select("*", F.explode(met).alias("with"))
    room = F.when(F.col("whole"), F.col("node")).otherwise(F.xxhash64("node", F.least("block", "with"), F.greatest("block", "with")))
    return placed.select(room.alias("room"), *members.columns)


def last_nodes(nodes: DataFrame, trees: int) -> DataFrame:
    """The rows (doc_id, tree, node) of ``nodes`` with a column ``last``: where the document ends in each tree."""
    own = Window.partitionBy("doc_id")  # at most one row for each tree
    # A document that ends alone in a tree shares that node with none.
    last = [F.coalesce(F.max(F.when(F.col("tree") == t, F.hash("node"))).over(own), F.hash("doc_id", F.lit(t))) for t in range(trees)]
    return nodes.select("doc_id", "tree", "node", F.array(*last).alias("last"))


def tied(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) from ``links`` (a, b): the smallest linked document's smallest linked document.  Most of a group
    share it, which saves comparing them; the whole groups follow from all links."""
    up = links.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("up"))
    further = up.select(F.col("doc_id").alias("up"), F.col("up").alias("top"))
    return up.join(further, "up", "left").select("doc_id", F.coalesce("top", "up").alias("component_id"))


def _compared(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of different documents with the number of functions that agree on them."""
    def agree(x: pa.Array, y: pa.Array) -> pa.Array:
        rows = lambda z: np.frombuffer(b"".join(v.as_py() for v in z), np.uint8).reshape(-1, FUNCTIONS)
        return pa.array((rows(x) == rows(y)).sum(1), pa.int64())

    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.arrow_udf(agree, "bigint")("a_sketch", "b_sketch").alias("agreement"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.999) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, ...), its group of near copies.

    Two documents are linked when the shingles of ``words`` words they share are at least ``percent`` per cent of all that
    either has.  Columns: doc_id, n_shingles (distinct), component_id (the smallest doc_id that links reach
    from here, itself included), kept (doc_id = component_id).

    Every link is confirmed on the full sets, and groups of any size are compared in full.  A pair exactly at the
    threshold is found with a probability of about ``recall`` (a little less, as all trees share their hash functions), a
    closer pair more surely.  Null and empty texts, and
    white space alone, have no shingles and link with nothing.  Equal rows give equal results.  Rows without a doc_id take no part: their
    component is null and they are kept.  Other columns of ``docs`` are ignored.
    """
    profile = F.arrow_udf(_profile(words), "struct<n: bigint, same: binary, signature: binary, sketch: binary>")
    profiles = docs.select("doc_id", profile(as_bytes()).alias("p")).select("doc_id", "p.*").checkpoint()
    classes = (profiles.where("n > 0 and doc_id is not null").groupBy("same", "n")
               .agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
               .checkpoint())
    # A doc_id that is repeated with other texts stands for each of its classes.
    leaders = classes.select(F.col("first").alias("doc_id"), "signature", "sketch")
    sketches, agreeing = leaders.select("doc_id", "sketch"), agreeing_at(percent / 100)
    trees = trees_for(percent / 100, recall)
    levels = grown(leaders, trees)
    proposed = proposed_links(levels, sketches, agreeing).checkpoint()

    # Members of nodes that stay large may be held against each other later; their texts are read now, with the others.
    large = levels[-1].where(F.col("size") > LEAF).select("doc_id")
    wanted = proposed.select(F.col("a").alias("doc_id")).union(proposed.select("b")).union(large).distinct()
    sets = (docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
            .select("doc_id", F.arrow_udf(_sets(words), "binary")(as_bytes()).alias("tokens")).checkpoint())
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    shared = F.arrow_udf(_shared, "bigint")("a_tokens", "b_tokens")
    total = F.expr("(length(a_tokens) + length(b_tokens)) div 8") - F.col("shared")
    # One or two links for each document tie most groups together: to the smallest of those surely like it, and to the likeliest.
    first = F.max_by("a", F.struct(F.least("agreement", F.lit(SURE)), -F.col("a")))
    likeliest = F.max_by("a", F.struct("agreement", -F.col("a")))
    tried = proposed.groupBy("b").agg(F.array_distinct(F.array(first, likeliest)).alias("a")).withColumn("a", F.explode("a"))
    links = (tried.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_tokens", "b_tokens", shared.alias("shared"))
             .where(100 * F.col("shared") >= percent * total).select("a", "b").checkpoint())

    # Whoever looks like another in a small node has been proposed with someone.
    last = reduce(DataFrame.union, [*[level.where(F.col("size") <= LEAF) for level in levels[:-1]], levels[-1]])
    members = last_nodes(last.join(wanted, "doc_id", "left_semi"), trees).join(tied(links), "doc_id", "left")
    members = members.withColumn("component_id", F.coalesce("component_id", "doc_id")).checkpoint()
    waiting = (rooms(members).join(sketches, "doc_id").repartition("room").sortWithinPartitions("room", "doc_id")
               .mapInArrow(_waiting(agreeing), "room bigint, doc_id bigint, component_id bigint"))
    joining = (waiting.join(sets, "doc_id").repartition("room").sortWithinPartitions("room", "doc_id")
               .mapInArrow(_join_groups(percent), "a bigint, b bigint"))
    links = links.union(joining)
    found = classes.select("same", "n", "first").join(components(links).withColumnRenamed("id", "first"), "first", "left")
    return (profiles.drop("signature", "sketch").join(found, ["same", "n"], "left")
            .withColumn("component_id", F.coalesce("component_id", "first", "doc_id"))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
