"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import numpy as np

from channelyst.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def variants(words, ratio):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def random_words(rng, letters, n, longest):
    return {"".join(rng.choice(letters, rng.integers(1, longest))) for _ in range(n)}


def test_index_finds_all_words_one_letter_apart():
    rng = np.random.default_rng(5)
    for _ in range(60):
        words = sorted(random_words(rng, list("abé"), rng.integers(1, 150), 9))
        a, b = spelling.PositionIndex(words).one_apart()
        assert sorted((words[x], words[y]) for x, y in zip(a, b)) == [(x, y) for x in words for y in words if one_apart(x, y)]


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    # Few letters give chains of forms and ties; a small block makes halves meet in several rooms.
    monkeypatch.setattr(spelling, "BLOCK", 20)
    words = {w: int(2 ** rng.integers(1, 14)) for w in random_words(rng, list("abcdé"), 900, 8)} | {"x" * 5000: 3, "x" * 5001: 40}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling.spelling_variants(table, 4).collect()} == variants(words, 4)
    assert spelling.spelling_variants(table.where("false")).count() == 0


def test_words_of_odd_texts(spark, docs, no_docs):
    rows = [(1, "Colours COLOURS, colour's  ünicode_Ünicode naïvetés\nnaïvetés"), (2, None), (3, ""), (4, "colours9colours"), (5, "Ünicode")]
    texts = spark.createDataFrame(rows, "n long, text string")
    assert {tuple(r) for r in spelling.vocabulary(texts).collect()} == {("colours", 4), ("Ünicode", 2), ("naïvetés", 2)}
    assert {r.word: r.n for r in spelling.vocabulary(texts, 1, 1).collect()}["s"] == 1
    assert spelling.vocabulary(docs).collect() == [("reserved", 2)]
    assert spelling.vocabulary(no_docs).count() == 0
