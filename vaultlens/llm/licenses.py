"""Find license notices in documents, also where words were changed, added or left out.

A notice's words are aligned with the text's by patience: words that occur once on both sides
anchor the alignment, the longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way. Coverage is the aligned share of the notice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.llm.decontamination import _WORD, normal_words

LEAST_COVERAGE = 0.8

_GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version"
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License identifiers with the wording of their usual notices.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", _BSD_CONDITIONS + "This software is provided by"),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + "This software is provided by"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("GPL-2.0", _GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU_HEADER.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License") for short, name in _CREATIVE_COMMONS.items()),
    *((f"CC-{short}-3.0", f"This work is licensed under a Creative Commons {name} 3.0 Unported License") for short, name in _CREATIVE_COMMONS.items()),
)


def align(text: list[bytes], notice: list[bytes]) -> list[tuple[int, int]]:
    """Pairs (index in text, index in notice) of aligned words, ascending in both."""
    pairs, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        count, place = Counter(text[a:a_end]), {word: i for i, word in enumerate(text[a:a_end], a)}
        once = Counter(notice[b:b_end])
        anchors = [(place[w], i) for i, w in enumerate(notice[b:b_end], b) if once[w] == 1 and count[w] == 1]
        kept = _rising(anchors)
        pairs += kept
        edges = [(a - 1, b - 1), *kept, (a_end, b_end)]
        if kept:
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (place, _) in enumerate(anchors):
        pile = bisect_left(tops, place)
        tops[pile : pile + 1] = [place]
        ends[pile : pile + 1] = [i]
        before.append(ends[pile - 1] if pile else -1)
    kept, at = [], ends[-1] if ends else -1
    while at >= 0:
        kept.append(anchors[at])
        at = before[at]
    return kept[::-1]


def align_copy(text: list[bytes], notice: list[bytes], at: int, low: int, high: int) -> list[tuple[int, int]]:
    """Like :func:`align`, for the copy of the notice around the word at ``at`` in ``text[low:high]``.

    Empty if the notice explains all occurrences of that word there. Otherwise there may be more
    copies, whose words anchor nothing as they repeat: the text is cut where the word comes too
    often for one copy, and both sides of it are aligned on their own.
    """
    word = text[at]
    own = [i for i, w in enumerate(notice) if w == word]
    before = [i for i in range(low, at) if text[i] == word]
    after = [i for i in range(at + 1, high) if text[i] == word]
    if len(before) + len(after) < len(own):
        return []
    best: list[tuple[int, int]] = []
    for k, place in enumerate(own):
        first = before[-k - 1] + 1 if len(before) > k else low
        rest = len(own) - k - 1
        last = after[rest] if len(after) > rest else high
        left = [(first + i, j) for i, j in align(text[first:at], notice[:place])]
        right = [(at + 1 + i, place + 1 + j) for i, j in align(text[at + 1 : last], notice[place + 1 :])]
        best = max(best, [*left, (at, place), *right], key=len)
    return best


def _telling_words(notice: list[bytes], coverage: float) -> set[bytes]:
    """Words of which any text that covers the notice has at least one: the longest ones."""
    needed = len(notice) - coverage * len(notice)
    telling: set[bytes] = set()
    for word in sorted(set(notice), key=lambda w: (-len(w), w)):
        telling.add(word)
        if sum(w in telling for w in notice) > needed + 1e-9:
            break
    return telling


def find_notices(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: tuple[tuple[str, str], ...] = NOTICES,
    coverage: float = LEAST_COVERAGE,
) -> DataFrame:
    """License notices in each document that cover at least ``coverage`` of a known notice.

    Returns one row per row of ``documents``: id and notices, an array of license, coverage,
    start and end (characters of the original text) in order of place. Each place gets the
    notice with the most aligned words after taking away those left over on both sides, so that a
    notice isn't taken for a relative that lacks or has a few words. NULL and empty texts have none; repeated rows give
    repeated results.
    """
    known = [(name, words, _telling_words(words, coverage)) for name, text in notices if (words := normal_words(text))]
    every = set().union(*(telling for _, _, telling in known))

    def look(text: str | None) -> list[dict]:
        words = normal_words(text)
        if every.isdisjoint(words):
            return []
        found = []
        hits = [i for i, word in enumerate(words) if word in every]
        for name, notice, telling in known:
            reach, needed = 2 * len(notice), coverage * len(notice)
            own = [hit for hit in hits if words[hit] in telling]
            copies, done = [], -1
            for hit in own:
                if hit > done:
                    pairs = align_copy(words, notice, hit, max(hit - reach, done + 1), min(hit + reach, len(words)))
                    if pairs and len(pairs) >= needed:
                        done = pairs[-1][0]
                        copies.append((pairs[0][0], done, len(pairs)))
            # What lies between these copies has no other copy close by.
            apart, done, passed = list(copies), -1, 0
            ends = [*(first for first, _, _ in apart), len(words)]
            for hit in own:
                while passed < len(apart) and hit > apart[passed][1]:
                    done, passed = max(done, apart[passed][1]), passed + 1
                if hit <= done or hit >= ends[passed]:
                    continue
                first = max(hit - reach, done + 1)
                pairs = align(words[first : min(hit + reach, ends[passed])], notice)
                if len(pairs) >= needed:
                    done = first + pairs[-1][0]
                    copies.append((first + pairs[0][0], done, len(pairs)))
            for first, last, n in copies:
                left_over = len(notice) - n + last - first + 1 - n
                found.append((left_over - n, -n / len(notice), first, last, name))
        if not found:
            return []
        taken: list[tuple] = []
        for one in sorted(found):
            if all(one[3] < other[2] or one[2] > other[3] for other in taken):
                taken.append(one)
        places = [m.span() for m in _WORD.finditer(text)]
        return [{"license": n, "coverage": -c, "start": places[a][0], "end": places[b][1]} for _, c, a, b, n in sorted(taken, key=lambda x: x[2])]

    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([look(t) for t in batch.column("text").to_pylist()], kind)], ["id", "notices"])

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {id_type}, notices array<struct<license:string,coverage:double,start:int,end:int>>").withColumnRenamed("id", id_column)
