"""Finding licence notices in texts with a positional index of their words.

Every licence is known by its notices: short names, and the clauses of its full wording.  The
index maps a word to its postings: the notices that hold it and where.  A text is looked up by
its own rarest licence words (highest inverse document frequency among the notices, then fewest
places in the text).  A posting at word ``i`` for a word found at place ``p`` says that the
notice would begin at ``p - i``.  It counts when its key phrases stand whole in their places
there, and at least ``MIN_SHARE`` of all its words do.

A notice with enough words in place can have only so many distinct words out of place.  One more
of them than that is looked up, so at least one points to where the notice begins, and none is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes

# Letters a-z, digits and everything outside ASCII; texts are lower-cased (A-Z only) first.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIN_SHARE = 0.8


@dataclass(frozen=True)
class Notice:
    """A licence's wording. ``keys`` must be found whole, the wording itself if there are none; ``base`` marks the
    phrases counted in n_base."""

    label: str
    words: str
    keys: tuple[str, ...] = ()
    base: bool = False


def _gnu(label: str, name: str, version: str) -> Notice:
    """The notice that the GNU licences ask for at the head of a file."""
    return Notice(label, f"under the terms of the gnu {name} as published by the free software foundation either version "
                         f"{version} of the license or at your option any later version",
                  (f"gnu {name}", f"version {version} of the license"))


# Names and clauses of common licences, in lower case and without punctuation.
NOTICES = (
    Notice("cc-by", "cc by", base=True),
    Notice("gpl", "general public license", base=True),
    Notice("reserved", "all rights reserved", base=True),
    Notice("agpl", "gnu affero general public license", ("affero general public license",)),
    _gnu("agpl-3.0", "affero general public license", "3"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("apache-2.0", "spdx license identifier apache 2 0"),
    Notice("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
                         "distributed on an as is basis without warranties or conditions of any kind either express or implied",
           ("distributed on an as is basis",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior "
                           "written permission", ("endorse or promote products derived from this software",)),
    Notice("bsl-1.0", "boost software license version 1 0", ("boost software license",)),
    Notice("cc-by-4.0", "creative commons attribution 4 0 international"),
    Notice("cc-by-sa", "creative commons attribution sharealike", ("attribution sharealike",)),
    Notice("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international"),
    Notice("cc0", "creative commons zero"),
    Notice("epl-2.0", "eclipse public license v 2 0"),
    Notice("gpl-2.0", "gnu general public license version 2", ("general public license version 2",)),
    Notice("gpl-3.0", "gnu general public license version 3", ("general public license version 3",)),
    _gnu("gpl-2.0", "general public license", "2"),
    _gnu("gpl-3.0", "general public license", "3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted", ("with or without fee is hereby granted",)),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    _gnu("lgpl-2.1", "lesser general public license", "2 1"),
    _gnu("lgpl-3.0", "lesser general public license", "3"),
    Notice("mit", "under the mit license", ("mit license",)),
    Notice("mit", "spdx license identifier mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files", ("permission is hereby granted free of charge",)),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
           ("in no event will the authors be held liable",)),
)


class NoticeIndex:
    """Words of the notices, with their postings."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices
        self.wordings = [n.words.encode().split() for n in notices]
        self.keys = [[(_place(words, key.encode().split()), key.encode().split()) for key in n.keys or (n.words,)]
                     for n, words in zip(notices, self.wordings)]
        self.key_words = [frozenset(w for _, key in keys for w in key) for keys in self.keys]
        holders = Counter(w for words in self.wordings for w in set(words))
        self.rarity = {w: math.log(len(notices) / n) for w, n in holders.items()}
        self.postings: dict[bytes, dict[int, list[int]]] = {w: {} for w in holders}
        for k, words in enumerate(self.wordings):
            for at, word in enumerate(words):
                self.postings[word].setdefault(k, []).append(at)

    def find(self, words: list[bytes]) -> list[tuple[Notice, int, float]]:
        """(notice, word at which it begins, share of its words in place), in order of place."""
        present = self.rarity.keys() & set(words)
        possible = [k for k, needed in enumerate(self.key_words) if needed <= present]
        if not possible:
            return []
        places: dict[bytes, list[int]] = {w: [] for k in possible for w in self.wordings[k] if w in present}
        for place, word in enumerate(words):
            if word in places:
                places[word].append(place)
        rarest = sorted(places, key=lambda w: (-self.rarity[w], len(places[w]), w))
        found = []
        for k in possible:
            wording = self.wordings[k]
            out_of_place = len(wording) - math.ceil(MIN_SHARE * len(wording))
            looked_up = [w for w in rarest if k in self.postings[w]][:out_of_place + 1]
            starts = {place - at for w in looked_up for at in self.postings[w][k] for place in places[w]}
            for start in starts:
                if any(start + at < 0 or words[start + at:start + at + len(key)] != key for at, key in self.keys[k]):
                    continue
                here = words[max(0, start):start + len(wording)]
                share = sum(map(bytes.__eq__, here, wording[max(0, -start):])) / len(wording)
                if share >= MIN_SHARE:
                    found.append((self.notices[k], max(0, start), share))
        return sorted(found, key=lambda x: (x[1], x[0].label))


def _place(words: list[bytes], key: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


RESULT = ("struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: string, "
          "labels: string, score: double, notices: array<struct<label: string, word: bigint, share: double>>>")


def _describe(words: list[bytes], found: list[tuple[Notice, int, float]]) -> dict:
    base = [at for notice, at, _ in found if notice.base]
    return {
        "n_words": len(words), "n_base": len(base),
        "first_word": min(base, default=None), "last_word": max(base, default=None),
        "base_labels": ",".join(sorted({n.label for n, _, _ in found if n.base})),
        "labels": ",".join(sorted({n.label for n, _, _ in found})),
        "score": max((share for _, _, share in found), default=0.0),
        "notices": [{"label": n.label, "word": at, "share": share} for n, at, share in found],
    }


_ARROW = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64()),
                    ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())])))])


def _licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    index = NoticeIndex()
    for texts in batches:
        rows = []
        for text in texts:
            words = WORD.findall(text.as_buffer().to_pybytes().lower())
            rows.append(_describe(words, index.find(words)))
        yield pa.array(rows, _ARROW)


def find_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``into`` that tells which licence notices each whole text holds.

    Fields: n_words; n_base, first_word and last_word (places of the base phrases ``cc by``, ``general
    public license`` and ``all rights reserved``: how many, the first and the last, counted in words from
    0; null when there is none); base_labels and labels (distinct, sorted, joined by commas, empty when
    there is none); score (the best notice's share of words in place, 0 without a notice); notices (each
    one found, with its label, place and share).

    A null or empty text has no words and no notices.  Rows are judged one by one, so repeated rows get
    equal results.  Other columns stay; one already called ``into`` is replaced.
    """
    return docs.withColumn(into, F.arrow_udf(_licenses, RESULT)(as_bytes(text)))
