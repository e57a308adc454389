"""The licence index against holding every notice at every word of a text, and versions told apart."""

from __future__ import annotations

import random

from channelyst.llm.licenses import MIN_SHARE, NOTICES, WORD, NoticeIndex

INDEX = NoticeIndex()


def _everywhere(words):
    found = []
    for k, notice in enumerate(NOTICES):
        wording = INDEX.wordings[k]
        for start in range(-len(wording), len(words)):
            inside = [start + i >= 0 and words[start + i:start + i + 1] == [w] for i, w in enumerate(wording)]
            whole = all(all(inside[at:at + len(key)]) for at, key in INDEX.keys[k])
            if whole and sum(inside) / len(wording) >= MIN_SHARE:
                found.append((notice.label, max(0, start), sum(inside) / len(wording)))
    return sorted(found)


def test_no_notice_is_missed():
    rng = random.Random(5)
    filler = sorted(INDEX.rarity) + [b"other", b"words"] * 20
    some = 0
    for _ in range(300):
        words = rng.choices(filler, k=rng.randrange(20))
        for wording in rng.choices(INDEX.wordings, k=3):
            words += [w if rng.random() < 0.9 else rng.choice(filler) for w in wording[rng.choice([0, 0, 1, 3]):]]
            words += rng.choices(filler, k=rng.randrange(4))
        got = INDEX.find(words)
        assert sorted((n.label, at, share) for n, at, share in got) == _everywhere(words)
        some += bool(got)
    assert some > 200 and INDEX.find([]) == []


def _labels(text):
    return {notice.label for notice, _, _ in INDEX.find(WORD.findall(text.lower().encode()))}


def test_versions_are_told_apart():
    # The head of a file as the licences word it, with a made-up program name.
    head = ("Frobnicate is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
            "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    assert _labels(head.format("General Public License", "2")) == {"gpl", "gpl-2.0"}
    assert _labels(head.format("General Public License", "3")) == {"gpl", "gpl-3.0"}
    assert _labels(head.format("Lesser General Public License", "2.1")) == {"gpl", "lgpl", "lgpl-2.1"}
    assert _labels(head.format("Affero General Public License", "3")) == {"gpl", "agpl", "agpl-3.0"}
    assert _labels(head.format("General Public License", "2").replace("published by", "issued by")) == {"gpl", "gpl-2.0"}
    assert _labels("SPDX-License-Identifier: Apache-2.0") == {"apache-2.0"}
    assert _labels("Licensed under the Apache License, Version 1.1") == set()
    assert _labels("Creative Commons Attribution 4.0 International (CC BY 4.0)") == {"cc-by", "cc-by-4.0"}
