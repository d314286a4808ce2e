"""Find licence notices in texts.

A passage is compared with licence templates by the Dice coefficient over word
bigrams: twice the shared bigrams, divided by the bigrams of both. For a wanted
coefficient that bounds how long a passage can be, so templates are only tried on
texts and passages of fitting size. Passages begin and end at bigrams of the
template, wherever they stand in a text. Licences share much of their wording, so of
passages that overlap the one stays that its template explains best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesmart.llm.tokens import ALNUM, Words, words_of

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met:")
_BSD_COPIES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization.")
_BSD_ENDORSING = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
              "hereby granted")
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE.")


def _gnu(title: str, version: str, publisher: str = "the Free Software Foundation") -> list[str]:
    """The usual notices that put a work under a version of a GNU licence."""
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return [f"This work is licensed under the {title}, version {version}.",
            f"{program} {title} as published by {publisher}, either version {version} of the License, or (at your "
            "option) any later version.",
            f"{program} {title} as published by {publisher}, version {version} of the License.",
            f"{program} {title} version {version} as published by {publisher}."]


def _whole(name: str) -> str:
    return (resources.files("salesmart.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")


# Notices by which texts are put under a licence, and whole licences.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"],
    "GPL-1.0": [*_gnu("GNU General Public License", "1"), _whole("GPL-1.0")],
    "GPL-2.0": [*_gnu("GNU General Public License", "2"), _whole("GPL-2.0")],
    "GPL-3.0": [*_gnu("GNU General Public License", "3"), _whole("GPL-3.0")],
    "LGPL-2.0": [*_gnu("GNU Library General Public License", "2"), *_gnu("GNU Lesser General Public License", "2"),
                 _whole("LGPL-2.0")],
    "LGPL-2.1": [*_gnu("GNU Lesser General Public License", "2.1"), _whole("LGPL-2.1")],
    "LGPL-3.0": [*_gnu("GNU Lesser General Public License", "3"), _whole("LGPL-3.0")],
    "AGPL-1.0": _gnu("Affero General Public License", "1", "Affero, Inc."),
    "AGPL-3.0": [*_gnu("GNU Affero General Public License", "3"), _whole("AGPL-3.0")],
    # The opening alone does not tell how many clauses follow.
    "BSD": [_BSD_OPENING],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.",
                     f"{_BSD_OPENING} {_BSD_COPIES} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     f"{_BSD_OPENING} {_BSD_COPIES} 3. {_BSD_ENDORSING} {_BSD_DISCLAIMER}"],
    "BSD-4-Clause": ["Licensed under the BSD 4-Clause License.",
                     f"{_BSD_OPENING} {_BSD_COPIES} {_BSD_ADVERTISING} 4. {_BSD_ENDORSING} {_BSD_DISCLAIMER}"],
    "ISC": ["Licensed under the ISC License.", _ISC_GRANT + _ISC_CONDITION,
            f"{_ISC_GRANT}{_ISC_CONDITION} {_ISC_DISCLAIMER}"],
    "0BSD": [f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
FOUND = "array<struct<license:string,dice:double,start:bigint,stop:bigint>>"
FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                                  ("start", pa.int64()), ("stop", pa.int64())]))

# Passages whose lengths differ by less are judged together before they are compared one by one.
LENGTHS_TOGETHER = 200


@dataclass
class Template:
    """Bigrams of a template: how many, and how often each of the known ones."""

    license: str
    size: int
    times: np.ndarray


def _lowest(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The lowest of ``values[begin:end]`` for each pair of bounds; of none, a number above all places."""
    lowest = np.full(len(begin), len(values))
    sizes, width = end - begin, 1
    while width <= sizes.max(initial=0):
        here = np.flatnonzero((sizes >= width) & (sizes < 2 * width))
        lowest[here] = np.minimum(values[begin[here]], values[end[here] - width])
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return lowest


class LicenseScanner:
    def __init__(self, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8):
        self.least = least
        named = []
        for name, texts in templates.items():
            for words in words_of(pa.array(texts, pa.string()), ALNUM):
                for begin, end in zip(words.first, words.first[1:]):
                    grams = words.windows(2)[0][begin:max(begin, end - 1)]
                    if len(grams):
                        named.append((name, grams))
        self.known = np.unique(np.concatenate([g for _, g in named]))
        self.templates = [Template(name, len(grams), np.bincount(np.searchsorted(self.known, grams), minlength=len(self.known)))
                          for name, grams in sorted(named, key=lambda n: -len(n[1]))]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True

    def scan(self, words: Words) -> list[list[dict]]:
        """Notices in each text, as word places; of overlapping ones the best explained."""
        grams, whole = words.windows(2)
        likely = np.flatnonzero(self.maybe[grams >> np.uint64(44)] & whole)
        which = np.minimum(np.searchsorted(self.known, grams[likely]), len(self.known) - 1)
        right = self.known[which] == grams[likely]
        hits, which = likely[right], which[right]
        bounds = np.searchsorted(hits, words.first)
        fitting: list[list[Template]] = [[] for _ in range(len(words))]
        for template in self.templates:
            so_far = np.concatenate([[0], np.cumsum(template.times[which] > 0)])
            for text in np.flatnonzero(np.diff(so_far[bounds]) >= self._fewest(template)).tolist():
                fitting[text].append(template)
        out: list[list[dict]] = [[] for _ in range(len(words))]
        for text, templates in enumerate(fitting):
            if templates:
                here = slice(bounds[text], bounds[text + 1])
                found = self._notices(which[here], hits[here] - words.first[text], templates)
                out[text] = sorted(found, key=lambda f: f["start"])
        return out

    def _fewest(self, template: Template) -> float:
        """Bigrams of the template that a passage similar enough has at least."""
        return self.least / (2 - self.least) * template.size

    def _longest(self, template: Template) -> int:
        """Bigrams that a passage similar enough has at most."""
        return int((2 - self.least) / self.least * template.size)

    def _notices(self, grams: np.ndarray, places: np.ndarray, templates: list[Template]) -> list[dict]:
        """Notices that do not overlap, among the known bigrams ``grams`` at ``places``.

        First comes the passage with the most bigrams shared with its template, less
        those that only one of them has. No passage reaches more than the size of its
        template, so the larger templates go first and the others are tried on what is
        left. What lies between notices is searched again, for passages that reached into
        them.
        """
        finds, best, settled = [], 0, 0
        for template in templates:
            if best >= template.size:
                settled = template.size
                break
            for dice, length, start in self._passages(grams, places, template):
                explained = (length + template.size) * (1.5 * dice - 1)
                finds.append((-explained, -dice, start, template.license, start + length + 1))
                best = max(best, explained)
        if not finds:
            return []
        free = np.ones(int(places[-1]) + 2, bool)
        found = []
        for explained, dice, start, name, stop in sorted(finds):
            if -explained >= settled and free[start:stop].all():
                free[start:stop] = False
                found.append({"license": name, "dice": float(-dice), "start": start, "stop": stop})
        if settled or len(found) < len(finds):
            taken = sorted((f["start"], f["stop"]) for f in found)
            for begin, end in zip([0] + [stop for _, stop in taken], [start for start, _ in taken] + [len(free)]):
                a, b = np.searchsorted(places, [begin, end - 1])
                if a < b:
                    found += self._notices(grams[a:b], places[a:b], templates)
        return found

    def _promising(self, places: np.ndarray, before: np.ndarray, template: Template) -> np.ndarray:
        """Whether a passage from each place may be similar enough.

        Passages of like length are judged together: none shares more bigrams than the
        longest of them, and none is shorter than the shortest.
        """
        count = len(places)
        possible = np.zeros(count, bool)
        limit = self._longest(template)
        for shortest in range(int(self._fewest(template)), limit + 1, LENGTHS_TOGETHER):
            longest = min(shortest + LENGTHS_TOGETHER - 1, limit)
            first = np.maximum(before + 1, np.searchsorted(places, places - longest + 1))
            shared = np.cumsum(np.bincount(first, minlength=count)) - np.arange(count)
            possible |= 2 * shared >= self.least * (shortest + template.size) - 1e-9
        return possible

    def _passages(self, grams: np.ndarray, places: np.ndarray, template: Template):
        """The best passage from each bigram of the template: (dice, bigrams, start).

        Left out are starts right after another bigram of the template when a passage
        that begins there is at least as similar.
        """
        mine = template.times[grams] > 0
        grams, places = grams[mine], places[mine]
        count = len(places)
        if count < self._fewest(template):
            return
        # A bigram counts as often as the template has it: each is tied to the one so
        # many occurrences before, and only one of the two counts in a passage.
        order = np.argsort(grams, kind="stable")
        later = np.arange(count)
        earlier = later - template.times[grams[order]]
        tied = (earlier >= 0) & (grams[order[earlier]] == grams[order])
        later, earlier = order[later[tied]], order[earlier[tied]]
        before, after = np.full(count, -1), np.full(count, count)
        before[later], after[earlier] = earlier, later
        ends = np.searchsorted(places, places + self._longest(template))
        starts = self._promising(places, before, template)
        # Where the bigram before a start comes again in the passage, the start is worth
        # trying only if more follows there that the passage does not have yet.
        again = after[:-1] + 1
        starts[1:] &= (places[1:] > places[:-1] + 1) | (_lowest(before, again, ends[1:]) < np.arange(1, count))
        for i in np.flatnonzero(starts).tolist():
            lengths = places[i:ends[i]] - places[i] + 1
            dice = 2 * np.cumsum(before[i:ends[i]] < i) / (lengths + template.size)
            best = int(dice.argmax())
            if dice[best] >= self.least:
                yield float(dice[best]), int(lengths[best]), int(places[i])


def find_licenses(docs: DataFrame, text_col: str = "text", templates: dict[str, list[str]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """``docs`` with a column ``licenses``: notices at least ``least`` similar to a template.

    Each has the licence's name, the coefficient, its first word and the word after its
    last, counted in words of letters and digits. Null and empty texts have none. A
    column of ``docs`` named ``licenses`` is overwritten.
    """

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates or TEMPLATES, least)
        for texts in batches:
            yield pa.array([found for words in words_of(texts, ALNUM) for found in scanner.scan(words)], FOUND_ARROW)

    return docs.withColumn("licenses", scan(F.col(text_col)))
