"""Finds licence notices by patience alignment with templates.

Words that occur once in the text and once in the template are anchors.  The longest
run of anchors in the same order in both is kept, and the gaps between them are aligned in
the same way.  The share of a template's words that are matched is its coverage.
Alignment starts where a text has enough pairs of neighbouring words of a template.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from importlib.resources import files
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9]+(?:[.-][0-9a-z]+)*")

_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation; either version {} of the License, or"
    " (at your option) any later version."
)
_CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License"
_AS_IS = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED'
    " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
    " PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY"
    " DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER"
    " CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used"
    " to endorse or promote products derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
    " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
    " notice and this permission notice shall be included in all copies or substantial portions of the Software. THE"
    ' SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
    " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
    " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
    " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS"
    ' PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED'
    " WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,"
    " OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION"
    " OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS"
    " SOFTWARE."
)


def _full_texts() -> dict[str, str]:
    """The long licences, without the instructions that follow their terms."""
    names = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0")
    folder = files("issuelens.llm") / "licenses"
    texts = {f"{name} text": (folder / f"{name}.txt").read_text(encoding="utf-8") for name in names}
    return {name: text.split("END OF TERMS AND CONDITIONS")[0] for name, text in texts.items()}


TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files, to deal in the Software without restriction"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ),
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL header": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL header": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "GPL-2.0 header": _GNU.format("General", 2),
    "GPL-3.0 header": _GNU.format("General", 3),
    "LGPL-3.0 header": _GNU.format("Lesser General", 3),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"
    ),
    "CC-BY-4.0 header": _CREATIVE.format("Attribution"),
    "CC-BY-SA-4.0 header": _CREATIVE.format("Attribution-ShareAlike"),
    "CC-BY-NC-4.0 header": _CREATIVE.format("Attribution-NonCommercial"),
    "BSD-3-Clause conditions": _BSD,
    "BSD-3-Clause text": _BSD + _AS_IS,
    "MIT text": _MIT,
    "ISC text": _ISC,
    **_full_texts(),
}


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matching word places of both, in order; each gap is aligned on its own."""
    found = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place]
        kept = _longest_rise(anchors)
        if not kept:
            continue
        found += kept
        low, first = a, c
        for i, j in [*kept, (b, d)]:
            gaps.append((low, i, first, j))
            low, first = i + 1, j + 1
    return sorted(found)


def _longest_rise(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose places in the template rise, by patience sorting."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1], last[pile : pile + 1] = [j], [k]
    out = []
    k = last[-1] if last else -1
    while k >= 0:
        out.append(anchors[k])
        k = before[k]
    return out[::-1]


def _pairs(templates: dict[str, list[str]]) -> dict[tuple[str, str], list[str]]:
    """The templates that have each pair of neighbouring words."""
    out = defaultdict(list)
    for name, template in templates.items():
        for pair in set(zip(template, template[1:])):
            out[pair].append(name)
    return dict(out)


def _places(words: list[str], hits: list[int], template: list[str], coverage: float):
    """``(matched words, share of words, first, last)`` of a template's notices; ``hits`` are its pairs' places."""
    size = len(template)
    longest = ceil(size / coverage)
    # Each missing or added word parts two pairs at most, so a notice keeps this many.
    least = max(1, ceil((3 * coverage - 2) * size - 1))
    step = size // 20
    done = i = 0
    while i + least <= len(hits):
        at = hits[i]
        if at < done or hits[i + least - 1] - at > longest:
            i += 1
            continue
        low = max(done, at - size // 4 - 2)
        found = align(words[low : at + longest + step + 1], template)
        a, b = 0, len(found) - 1
        # Words matched by chance far from the others are no part of the notice.
        while b - a + 1 >= coverage * size and b - a + 1 < coverage * (found[b][0] - found[a][0] + 1):
            if found[a + 1][0] - found[a][0] > found[b][0] - found[b - 1][0]:
                a += 1
            else:
                b -= 1
        if b - a + 1 >= coverage * size:
            n, first, last = b - a + 1, low + found[a][0], low + found[b][0]
            tight = n / (last - first + 1)  # words in between count against a match
            yield n * tight, n / size * tight, first, last
            done = last + 1
        i = bisect_right(hits, at + step, i)


def notices(text: str | None, templates: dict[str, list[str]], coverage: float, pairs=None):
    """``(license, coverage, start, end)`` of the notices in a text, in order, none overlapping."""
    pairs = pairs or _pairs(templates)
    text = text or ""
    lower = text.lower()
    # A few capitals grow; then keep their places.
    same = len(lower) == len(text)
    words = WORD.findall(lower) if same else [w.lower() for w in re.findall(WORD.pattern, text, re.I)]
    hits = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        if pair in pairs:
            for name in pairs[pair]:
                hits[name].append(i)
    found = []
    for name, own in hits.items():
        for matched, share, first, last in _places(words, own, templates[name], coverage):
            found.append((round(share, 4), matched, name, first, last))
    if not found:
        return []
    spans = [m.span() for m in (WORD.finditer(lower) if same else re.finditer(WORD.pattern, text, re.I))]
    out, taken = [], set()
    for share, _, name, first, last in sorted(found, key=lambda x: (-x[1], -x[0], x[2], x[3])):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            out.append((name, share, spans[first][0], spans[last][1]))
    return sorted(out, key=lambda x: x[2])


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, license, coverage, start, end)`` for every notice; places count characters.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no notices; repeated documents give theirs again.
    """
    cut = {name: WORD.findall(text.lower()) for name, text in templates.items()}

    pairs = _pairs(cut)

    def run(batches):
        for batch in batches:
            rows = [
                (doc.as_py(), *notice)
                for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                for notice in notices(text.as_py(), cut, coverage, pairs)
            ]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            names = ["doc_id", "license", "coverage", "start", "end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
