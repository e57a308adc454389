"""Token files read back, and Elias-Fano code against the numbers that went in."""

from __future__ import annotations

import io

import numpy as np
import pytest

from channelyst.llm import bpe, token_files
from channelyst.plans.storage import new_run_folder


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition()


def test_any_stretch_of_numbers_is_read_back():
    rng = np.random.default_rng(3)
    for top in (1, 5, 1000, 2 ** 40, 2 ** 64 - 1):
        for n in (0, 1, 3, 255, 256, 257, 1500):
            numbers = np.sort(rng.integers(0, top, n, np.uint64, endpoint=True))
            code = token_files.Increasing(token_files.pack_increasing(numbers))
            for first, last in [(0, n), *np.sort(rng.integers(0, n + 1, (20, 2)), axis=1)]:
                assert np.array_equal(code.select(int(first), int(last)), numbers[first:last])


def test_boundaries_take_little_space():
    starts = np.cumsum(np.random.default_rng(4).integers(1, 1000, 100_000))
    assert len(token_files.pack_increasing(starts)) * 8 < 12 * len(starts)  # log2(500) is 9


def test_files_hold_every_document_in_order(spark, docs, no_docs, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    folder = new_run_folder(spark, "tokens")
    token_files.write_tokens(docs, folder, definition)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == expected

    folder = new_run_folder(spark, "tokens")
    token_files.write_tokens(no_docs, folder, definition)
    assert token_files.read_tokens(spark, folder).count() == 0


def test_document_numbers_below_zero_and_large_end_ids(spark, definition):
    folder = new_run_folder(spark, "tokens")
    docs = spark.createDataFrame([(-2 ** 63, "a"), (2 ** 63 - 1, "b"), (-1, "a")], "doc_id long, text string")
    token_files.write_tokens(docs, folder, definition, end=70_000)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_tokens(spark, folder).collect()}
    assert got == {-2 ** 63: [64, 70_000], 2 ** 63 - 1: [65, 70_000], -1: [64, 70_000]}


def test_a_file_cut_short_is_refused():
    class Short(io.BytesIO):
        size = lambda self: len(self.getvalue())

    with pytest.raises(ValueError):
        token_files.TokenFile(Short(b"\0" * 100))
