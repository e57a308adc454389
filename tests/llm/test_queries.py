"""All columns of the text jobs against plain Python, on the tables with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from channelyst.llm import bpe, chat, queries
from channelyst.sources.tables import read_table

BLANK = " \t\n\v\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text or "") for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def encoded(texts):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(bpe.read_definition())
    known.no_truncation(), known.no_padding()
    ids = [e.ids for e in known.encode_batch([text for _, text in texts], add_special_tokens=False)]
    return [(doc, own, known.decode(own, skip_special_tokens=False)) for (doc, _), own in zip(texts, ids)]


def test_base_licence_phrases(spark, odd, texts):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    expected = Counter()
    for doc, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(FOLD))
        found = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
        places = [i for i, _ in found]
        expected[doc, len(words), len(found), min(places, default=None), max(places, default=None),
                 ",".join(sorted({label for _, label in found}))] += 1
    got = queries.license_notices(spark, odd)
    assert Counter(map(tuple, got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect())) == expected
    for row in got.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_token_round_trip(spark, odd, encoded):
    expected = Counter((doc, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), digest(text)) for doc, ids, text in encoded)
    assert Counter(map(tuple, queries.token_round_trip(spark, odd).collect())) == expected


def test_repeated_lines(spark, odd, texts):
    keys = [[line.strip(BLANK).translate(FOLD) for line in text.split("\n")] for _, text in texts]
    holders = defaultdict(set)
    for (doc, _), own in zip(texts, keys):
        for key in own:
            if len(key) >= 10:
                holders[key].add(doc)
    expected = Counter()
    for (doc, text), own in zip(texts, keys):
        kept = [line for line, key in zip(text.split("\n"), own) if len(holders.get(key, ())) < 2 or doc == min(holders[key])]
        expected[doc, len(own), len(own) - len(kept), digest("\n".join(kept))] += 1
    assert Counter(map(tuple, queries.repeated_lines(spark, odd).collect())) == expected


def test_packed_pieces(spark, odd, encoded):
    whole = {doc: np.array([*ids, 1], "<u4") for doc, ids, _ in encoded}
    assert len(whole) == len(encoded)
    pieces, fill = defaultdict(list), defaultdict(list)
    for p in queries.packed_documents(spark, odd).collect():
        assert p.ids_crc32 == crc32(whole[p.doc_id][p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(whole[p.doc_id])
        pieces[p.doc_id].append((p.start, p.length))
        fill[p.sequence_id].append((p.offset, p.length))
    assert pieces.keys() == whole.keys()
    for parts, total in [(pieces[d], len(ids)) for d, ids in whole.items()] + [(parts, None) for parts in fill.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end <= 2048 if total is None else end == total


def test_conversations(spark, odd):
    table = read_table(spark, odd, "conversations")
    said = defaultdict(list)
    for r in table.collect():
        said[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    expected = Counter()
    for conv, turns in said.items():
        turns = [t[2:] for t in sorted(turns)]
        trained = "".join(text for role, text in turns if role == "assistant")
        expected[conv, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(trained), digest(trained)] += 1
    got = chat.conversation_digests(chat.expand_replies(table))
    assert Counter(tuple(r)[:5] for r in got.collect()) == expected
