"""Licence notices, tokenizing, exact duplicates and repeated lines against plain statements of the rules."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from channelyst.llm import bpe, exact, licenses, lines, packing
from channelyst.llm.texts import small_batches
from tests.llm.conftest import TEXTS

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition()


def library(definition):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def test_ids_equal_the_tokenizers_library(docs, definition):
    known = library(definition)
    for row in bpe.decode(bpe.encode(docs, definition), definition).collect():
        assert row.ids == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_random_texts_are_cut_only_where_no_token_spans(definition):
    known, own = library(definition), bpe.ForcedBoundaryEncoder(definition)
    letters = list("aAeE stT'’. \n\t\r  é3日") + ["'s", "<|endoftext|>", "  ", "ing", "'ll"]
    rng = np.random.default_rng(3)
    for _ in range(1500):
        text = "".join(rng.choice(letters, rng.integers(1, 25)))
        raw = np.frombuffer(text.encode(), np.uint8)
        ids, _ = own.encode_slice(raw, np.array([0, len(raw)]))
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids, repr(text)


def test_licence_notices(spark):
    rows = [(1, "Released under the MIT License."), (2, "CC BY. all rights, reserved! general public licence; GENERAL public-license"),
            (3, None), (4, "all rights reserved all rights reserved"), (5, "This is about rights and licenses."),
            (6, "Permission is hereby granted, free of charge, to ANY person obtaining a copy of the software and associated "
                "documentation files")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].labels, got[1].base_labels, got[1].n_base, got[1].first_word) == ("mit", "", 0, None)
    assert (got[2].base_labels, got[2].n_base, got[2].first_word, got[2].last_word) == ("cc-by,gpl,reserved", 3, 0, 8)
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, "", 0.0)
    assert (got[4].n_base, got[4].first_word, got[4].last_word, got[4].score) == (2, 0, 3, 1.0)
    assert got[5].labels == ""
    assert got[6].labels == "mit" and 0.8 <= got[6].score < 1


@pytest.fixture(params=["few texts", "several batches in a partition"])
def copied(request, docs, spark):
    if request.param == "few texts":
        return docs
    small_batches(spark)
    return spark.range(4000).selectExpr("id as doc_id", "concat('Text ', id % 1700) as text").repartition(2)


def test_exact_duplicates_keep_the_largest_id(copied, no_docs):
    groups = defaultdict(list)
    rows = copied.select("doc_id", "text").collect()
    for row in rows:
        groups[(row.text or "").translate(FOLD)].append(row.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact.duplicate_texts(copied).collect())) == expected
    assert exact.duplicate_texts(no_docs).count() == 0


@pytest.mark.parametrize("batches", [1, 3])
def test_repeated_lines_stay_in_their_first_document(spark, batches):
    rows = [(3, "  The same long LINE \nshort\nown line of three", 1), (1, "the same long line\nThe same long line\nshort", 1),
            (7, "the same long line", 1), (9, None, 1), (None, "the same long line", 1), (8, "own line of eight\r\n\n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(docs, batches).collect()}
    assert got == {3: ("short\nown line of three", 3, 1), 1: ("the same long line\nThe same long line\nshort", 3, 0), 7: ("", 1, 1),
                   9: ("", 1, 0), None: ("the same long line", 1, 0), 8: ("own line of eight\r\n\n", 3, 0)}
    assert lines.drop_repeated_lines(docs.where("false"), batches).count() == 0


def test_later_deliveries_lose_lines_of_earlier_ones(spark):
    runs = lines.LineRuns()
    for day in range(5):
        docs = spark.createDataFrame([(day, f"a line of every day\nthe line of day {day}")], "doc_id long, text string")
        kept = lines.drop_repeated_lines(docs, 1, runs).first().text
        assert kept == (docs.first().text if day == 0 else f"the line of day {day}")
    assert [len(level) for level in runs.levels] == [1, 0, 1]


def test_every_token_is_packed_once(docs, no_docs, definition):
    known = library(definition)
    pieces = packing.pack(docs, definition, length=256, windows=2).toPandas()
    said = Counter()
    for row in docs.collect():
        said[row.doc_id, tuple([*known.encode(row.text or "", add_special_tokens=False).ids, 1])] += 1
    assert pieces["length"].sum() == sum(len(ids) * n for (_, ids), n in said.items())
    for piece in pieces.itertuples():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert any((d == piece.doc_id or d is None) and list(whole[piece.start:piece.start + piece.length]) == ids
                   for d, whole in said)
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 256 and (sizes < 256).sum() <= 1
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert packing.pack(no_docs, definition).count() == 0


def test_rounds_grow_with_the_partitions():
    assert [exact.rounds_for(n) for n in (1, 16, 17, 256, 257, 100_000)] == [1, 1, 2, 2, 3, 5]


def test_texts_of_the_fixture_are_all_used(docs):
    assert docs.count() == len(TEXTS) + 2
