"""Find license texts and notices in documents by patience alignment.

A license is recognised however its lines are wrapped and with words changed,
dropped or added.  Words that occur once in the text and once in the license are
anchors; the longest run of anchors in the same order aligns the two, and the
gaps between them are aligned in the same way.  The share of the license's words
that find a partner is its coverage.

Licenses often differ in a word or a number only.  The phrases that tell them apart must
be there exactly, and of passages that overlap only the one with most words counts.

Alignment is slow, so a count comes first: a passage can't cover a license unless
it holds enough words of the license's vocabulary.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pkgutil import get_data

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import batches_of_texts, find_words

#: Share of a license's words that a passage must have in order.
COVERAGE = 0.8
#: Words of a passage for each word of the license, to allow for additions.
STRETCH = 1.25

#: Licenses whose whole text is a file in ``license_texts``.
_WHOLE = ("Apache-2.0", "CC0-1.0", "MPL-2.0", "Unlicense")

#: Common licenses and notices: the name, then the text.
LICENSES = {
    "Reserved rights notice": "All rights reserved",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "MIT notice": "Released under the MIT License",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "GPL notice": "licensed under the GNU General Public License, version 3",
    "GPL header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "CC BY notice": "Licensed under CC BY 4.0",
    "CC BY-SA notice": "Licensed under CC BY-SA 4.0",
    "CC BY-NC notice": "Licensed under CC BY-NC 4.0",
    "CC BY header": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MPL header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    **{name: get_data(__package__, f"license_texts/{name}.txt").decode() for name in _WHOLE},
}

#: Phrases that tell a license from similar ones, and so must not be changed.
EXACT = {
    "Reserved rights notice": ["All rights reserved"],
    "Apache-2.0 notice": ["Apache License, Version 2.0"],
    "Apache-2.0 header": ["Apache License, Version 2.0"],
    "MIT notice": ["MIT License"],
    "GPL notice": ["GNU General Public License, version 3"],
    "GPL header": ["GNU General Public License", "version 3"],
    "CC BY notice": ["CC BY 4.0"],
    "CC BY-SA notice": ["CC BY-SA 4.0"],
    "CC BY-NC notice": ["CC BY-NC 4.0"],
    "CC BY header": ["Creative Commons Attribution 4.0 International"],
    "MPL header": ["Mozilla Public License, v. 2.0"],
}


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Matching positions of two lists of words, ascending in both.

    Equal words at both ends match first, then words that are unique on both
    sides and in the same order, then whatever lies between those.
    """
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = _ascending([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(pairs)


def _ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers ascend, by patience sorting."""
    tops: list[int] = []  # of each pile the second number on top
    piles: list[int] = []
    before: list[int] = []
    for i, (_, q) in enumerate(pairs):
        pile = bisect_left(tops, q)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile: pile + 1] = [q]
        piles[pile: pile + 1] = [i]
    chain = []
    i = piles[-1] if piles else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def _hashed(texts: list[str]) -> list[list]:
    """The word hashes of each text."""
    words = find_words(pa.array(texts, pa.string()))
    return [list(words.hashes()[a:b]) for a, b in zip(words.first, words.first[1:])]


def _holds(words: np.ndarray, phrases: list[list]) -> bool:
    """Whether each phrase stands somewhere among ``words`` as it is."""
    words = list(words)
    return all(any(words[i: i + len(p)] == p for i, w in enumerate(words) if w == p[0]) for p in phrases)


class Scanner:
    """Licenses ready to be looked for."""

    def __init__(self, licenses: dict[str, str], coverage: float, exact: dict[str, list[str]]):
        self.names = list(licenses)
        self.coverage = coverage
        self.templates = _hashed(list(licenses.values()))
        self.phrases = [_hashed(exact.get(name, [])) for name in licenses]
        self.vocabulary = np.unique(np.concatenate([np.array(t, np.uint64) for t in self.templates]))
        self.member = np.array([[*np.isin(self.vocabulary, t), False] for t in self.templates])

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        """Each license found in a text: the text's index, the license, its coverage
        and the passage's first and last character, plus one."""
        found: dict[int, list[tuple]] = {}
        for text, *match in self._matches(texts):
            found.setdefault(text, []).append(match)
        for text, matches in found.items():
            kept: list[tuple] = []
            for match in sorted(matches, key=lambda m: (-m[0], -m[2], m[3])):  # most words first
                if all(match[4] <= begin or end <= match[3] for *_, begin, end in kept):
                    kept.append(match)
            yield from ((text, *match[1:]) for match in sorted(kept, key=lambda m: m[3]))

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, int, str, float, int, int]]:
        """All passages, also such as overlap, with their number of words in common."""
        words = find_words(texts)
        h, owner = words.hashes(), words.text
        if not len(h):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, h), len(self.vocabulary) - 1)
        known = np.where(self.vocabulary[at] == h, at, len(self.vocabulary))
        chars = None
        for name, template, member, phrases in zip(self.names, self.templates, self.member, self.phrases):
            width = int(len(template) * STRETCH) + 1
            times = np.bincount(np.searchsorted(self.vocabulary, template), minlength=len(self.vocabulary) + 1)
            sums = np.concatenate([[0], np.cumsum(member[known])])
            ends = np.minimum(np.arange(len(h)) + width, words.first[owner + 1])
            held = sums[ends] - sums[:-1]
            open_ = np.flatnonzero((held >= self.coverage * len(template)) & member[known])
            tried = -1
            while len(open_):
                # of the passages that begin within a license's length, the fullest first
                near = open_[: np.searchsorted(open_, open_[0] + width)]
                start = int(near[held[near].argmax()]) if tried < near[0] else int(near[0])
                tried = int(near[-1])
                # words in common, however ordered; each step of the window adds one at most
                common = np.minimum(np.bincount(known[start: ends[start]], minlength=len(times)), times).sum()
                if common < self.coverage * len(template):
                    open_ = open_[(open_ < start) | (common + ends[open_] - ends[start] >= self.coverage * len(template))]
                    continue
                pairs = align(list(h[start: ends[start]]), template)
                share = len(pairs) / len(template)
                if share < self.coverage or not _holds(h[start + pairs[0][0]: start + pairs[-1][0] + 1], phrases):
                    open_ = open_[open_ != start]
                else:
                    # a window that begins with the passage may hold more of it
                    while pairs[0][0]:
                        again = start + pairs[0][0]
                        better = align(list(h[again: ends[again]]), template)
                        if len(better) <= len(pairs):
                            break
                        start, pairs = again, better
                    share = len(pairs) / len(template)
                    if chars is None:
                        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    text = int(owner[start])
                    begin = chars[words.offsets[text]]
                    yield text, len(pairs), name, share, int(chars[words.start[first]] - begin), int(chars[words.end[last]] - begin)
                    # what begins before the passage may be another one that ends there
                    low = max(0, first - width)
                    ends[low: first] = np.minimum(ends[low: first], first)
                    ends[first: last + 1] = first
                    held[low: last + 1] = sums[ends[low: last + 1]] - sums[low: last + 1]
                    before = low + np.flatnonzero((held[low: first] >= self.coverage * len(template)) & member[known[low: first]])
                    open_ = np.concatenate([open_[open_ < low], before, open_[open_ > last]])
                    tried = -1


def scan_licenses(documents: DataFrame, licenses: dict[str, str] | None = None, coverage: float = COVERAGE,
                  key: str = "doc_id", text: str = "text", exact: dict[str, list[str]] | None = None) -> DataFrame:
    """Every passage that has at least ``coverage`` of a license's words in order, and
    all of its ``exact`` phrases; of overlapping passages the one with most words.

    Returns ``key``, ``license``, ``coverage`` and the passage as character positions
    ``start`` and ``end``, a row for each passage.  Letter case and punctuation don't
    count.  A license found twice in a text gives two rows; null and empty texts
    and those without a license give none.  ``licenses`` maps names to texts
    (``LICENSES`` if None), and ``exact`` names to phrases.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(
        Scanner(licenses or LICENSES, coverage, exact or ({} if licenses else EXACT)))
    rows = documents.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("whole text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(first + i, *rest) for first, last in batches_of_texts(batch.column(1))
                     for i, *rest in scanner.value.scan(batch.column(1).slice(first, last - first))]
            index, *columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(index, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.int32(), pa.int32())))],
                names=[key, "license", "coverage", "start", "end"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, "
                                "license string, coverage double, start int, end int")
