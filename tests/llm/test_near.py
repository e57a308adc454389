"""Near duplicates of texts and embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from channelyst.llm import embeddings, links, near


def smallest_reachable(ids, pairs):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(10, 60)] + [(5, 5), (100, 99), (99, 100)]
    found = {r.id: r.component_id for r in links.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 99: 99, 100: 99}


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_of_texts(spark, words):
    rng = np.random.default_rng(words)
    texts = {0: None, 1: "", 2: "  \n", 3: "one", 4: "ONE ", 5: "one two", 6: "one two three"}
    for base in range(12):
        said = [f"w{w}" for w in rng.integers(0, 60, rng.integers(20, 120))]
        for _ in range(rng.integers(1, 12)):
            copy = list(said)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = "changed"
            texts[len(texts)] = " ".join(copy)
    texts |= {1000 + i: "many copies of this very text lie here " + "and there " * 30 + str(i % 7) for i in range(90)}
    sets = {}
    for i, text in texts.items():
        said = (text or "").lower().split()
        runs = {tuple(said[k:k + words]) for k in range(len(said) - words + 1)}
        sets[i] = runs or ({tuple(said)} if said else set())
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = smallest_reachable(sets, pairs)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs, words).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def pages_on_a_template(n, shared, own):
    """Sets of words: ``n`` pages with ``shared`` words in common and ``own`` of their own, and a copy of every fifth
    with a tenth of its words changed."""
    pages = [{f"t{k}" for k in range(shared)} | {f"p{page}x{k}" for k in range(own)} for page in range(n)]
    rng = np.random.default_rng(n)
    for page in range(0, n, 5):
        said = sorted(pages[page])
        gone = set(rng.choice(said, len(said) // 10, replace=False).tolist())
        pages.append(pages[page] - gone | {f"c{page}x{k}" for k in range(len(gone))})
    return pages


def wrong_groups(spark, sets):
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert pairs
    least = smallest_reachable(range(len(sets)), pairs)
    docs = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in enumerate(sets)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs, words=1).collect()}
    return [i for i in least if got[i] != least[i]]


def test_near_copies_among_many_pages_on_one_template(spark):
    assert wrong_groups(spark, pages_on_a_template(1000, 172, 28)) == []


def test_near_copies_among_a_few_similar_pages(spark):
    families = [{f"{family}{word}" for word in page} for family in range(10) for page in pages_on_a_template(38, 164, 36)]
    assert wrong_groups(spark, families) == []


def test_no_texts(no_docs):
    assert near.near_duplicates(no_docs).count() == 0


def test_near_copies_of_embeddings(spark):
    rng = np.random.default_rng(7)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [1.0, None] + [0.0] * 6, 1), (3, [float("nan")] * 8, 1), (4, [], 1),
            (5, [1.0, 2.0], 1), (6, [2.0, 4.0], 1), (7, [1.0, 2.0], None)]
    for _ in range(40):
        centre = rng.standard_normal(8)
        for _ in range(rng.integers(1, 60)):
            rows.append((len(rows), (centre + 0.07 * rng.standard_normal(8)).tolist(), int(rng.integers(0, 2))))
    rows += [(len(rows) + k, rows[20][1], rows[20][2]) for k in range(3)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    pairs = [(a, b) for a, (v, x) in usable.items() for b, (w, y) in usable.items()
             if a < b and x == y and len(v) == len(w) and v @ w >= 0.98]
    least = smallest_reachable([r[0] for r in rows], pairs)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(table).collect()}
    assert got == {i: (sum(i in p for p in pairs), least[i], least[i] == i) for i in least}
    assert embeddings.near_duplicate_vectors(table.where("false")).count() == 0
