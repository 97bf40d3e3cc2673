"""Find licence notices: short names by phrase, and whole notices by templates with markup.

A template is the wording of a notice in which ``[ ... ]`` marks a region that may be missing and
``<name:N>`` one that any one to N words may replace, such as the copyright holder. It is compiled into
an automaton over words; a notice is accepted only if all other wording matches word for word.
Case and punctuation don't count.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parlake.llm.text import annotate

#: Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY <provider:20> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
             "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
             "SHALL <liable:20> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
             "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
             "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
             "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
             "DAMAGE")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: [<mark:1>] Redistributions of source code must retain the above copyright notice, this list of conditions "
        "and the following disclaimer. [<mark:1>] Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_ADVERTISING = ("[<mark:1>] All advertising materials mentioning features or use of this software must display the following "
                "acknowledgement: This product includes software developed by <developer:30>. ")
_ENDORSEMENT = ("[<mark:1>] Neither the name of <holder:20> nor the names of its contributors may be used to endorse or promote products "
                "derived from this software without specific prior written permission. ")

_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_NO_WARRANTY = (" THE SOFTWARE IS PROVIDED \"AS IS\" AND <provider:12> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
                "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <liable:12> BE LIABLE FOR ANY SPECIAL, DIRECT, "
                "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
                "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
                "THIS SOFTWARE")

#: Creative Commons licences: what their short names add to CC BY, and their long names.
_COMMONS = {"": "Attribution", "-nc": "Attribution NonCommercial", "-sa": "Attribution ShareAlike", "-nd": "Attribution NoDerivatives",
            "-nc-sa": "Attribution NonCommercial ShareAlike", "-nc-nd": "Attribution NonCommercial NoDerivatives"}


def _commons() -> dict[str, list[str]]:
    """Templates for short names, long names and both, of all versions; spellings of the long names differ."""
    found = {}
    for part, name in _COMMONS.items():
        names = [name]
        for joined, split in (("NonCommercial", "Non Commercial"), ("ShareAlike", "Share Alike"), ("NoDerivatives", "No Derivatives"),
                              ("NoDerivatives", "NoDerivs")):
            names += [x.replace(joined, split) for x in names if joined in x]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            short = f"CC BY{part} {version}"
            found[f"cc-by{part}-{version}"] = [f"Licensed under [a] [the] [Creative Commons] [{name}] {short}"] + [
                f"Licensed under [a] [the] [terms of the] Creative Commons {x} [License] [Licence] [Version] {version}" for x in names]
    return found


#: Notices as their licences word them, by label; any of several wordings will do.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0 [(the \"License\")]"],
    "bsd-2-clause": [_BSD + _WARRANTY],
    "bsd-3-clause": [_BSD + _ENDORSEMENT + _WARRANTY],
    "bsd-4-clause": [_BSD + _ADVERTISING + _ENDORSEMENT + _WARRANTY],
    **_commons(),
    "gpl-2.0": ["Licensed under the [terms of the] GNU General Public License, version 2"],
    "gpl-3.0": ["Licensed under the [terms of the] GNU General Public License, version 3"],
    "gpl-notice": ["This <program:6> is free software[;] you can redistribute it and/or modify it under the terms of the GNU "
                   "[Lesser] [Affero] General Public License as published by the Free Software Foundation"],
    "0bsd": [_ISC + _NO_WARRANTY],
    "isc": [_ISC + ", provided that the above copyright notice and this permission notice appear in all copies." + _NO_WARRANTY],
    "mit-notice": ["[Copyright <holder:12>] Permission is hereby granted, free of charge, to any person obtaining a copy of "
                   "<software:3> and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                   "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                   "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
                   "conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be included "
                   "in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
                   "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
                   "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <liable:12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
                   "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
                   "USE OR OTHER DEALINGS IN THE SOFTWARE"],
    "mit-release": ["Released under the [terms of the] MIT License"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: ASCII letters and digits and all bytes of other characters make words; A-Z become a-z.
FOLD = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
             for b in range(256))
MARKUP = re.compile(rb"\[|\]|<\w+:(\d+)>|[^\[\]<]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Automaton:
    """Word automaton of one template; sets of its places become states when a text first needs them."""

    def __init__(self, template: str):
        # From each place: (word, next place), any word as None, and places reached without a word.
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.needed: set[bytes] = set()
        opened = []
        for part in MARKUP.finditer(template.encode()):
            if part[0] == b"[":
                opened.append(len(self.steps) - 1)
            elif part[0] == b"]":
                self.skips[opened.pop()].append(len(self.steps) - 1)
            elif part[1]:
                begin, most = len(self.steps) - 1, int(part[1])
                for _ in range(most):
                    self._step(None)
                for k in range(1, most):
                    self.skips[begin + k].append(begin + most)
            else:
                for word in words_of(part[0]):
                    self._step(word)
                    if not opened:
                        self.needed.add(word)
        self.end = len(self.steps) - 1
        self.start = self._reach([0])
        self.first = {word for place in self.start for word, _ in self.steps[place]}
        self.known: dict[tuple[frozenset, bytes], frozenset] = {}

    def _step(self, word):
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.skips.append([])

    def _reach(self, places) -> frozenset:
        found, left = set(), list(places)
        while left:
            place = left.pop()
            if place not in found:
                found.add(place)
                left += self.skips[place]
        return frozenset(found)

    def accepts_from(self, words: list[bytes], at: int) -> bool:
        state = self.start
        while state:
            if self.end in state:
                return True
            if at == len(words):
                return False
            word = words[at]
            key = (state, word if word in self.needed or any(w == word for p in state for w, _ in self.steps[p]) else b"")
            following = self.known.get(key)
            if following is None:
                following = self._reach(to for place in state for w, to in self.steps[place] if w is None or w == word)
                self.known[key] = following
            state = following
            at += 1
        return False

    def found_in(self, words: list[bytes], present: set[bytes]) -> bool:
        if not self.needed <= present:
            return False
        anywhere = None in self.first
        return any((anywhere or word in self.first) and self.accepts_from(words, at) for at, word in enumerate(words))


@cache
def automata() -> list[tuple[str, Automaton]]:
    return [(label, Automaton(template)) for label, templates in TEMPLATES.items() for template in templates]


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Word position and label of every place where the words of one of ``PHRASES`` stand consecutively."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, counted, place = joined.find(wanted), 0, 0
        while at >= 0:
            place += joined.count(b" ", counted, at)
            found.append((place, label))
            counted, at = at, joined.find(wanted, at + 1)
    return found


def find_licenses(rows: DataFrame, text_column: str, keep: list[str]) -> DataFrame:
    """Add what each whole text says of licences; ``keep`` comes back in the struct ``kept``.

    n_words, n_base (places of phrases), first_word and last_word (their smallest and largest position,
    null without any), base_labels and labels (sorted, comma-joined; ``labels`` with those of accepted
    templates; empty without any), score (1 with an accepted notice, 0.5 with phrases only, else 0).
    A null text is an empty one.
    """
    long, text = T.LongType(), T.StringType()
    results = T.StructType([T.StructField(n, t) for n, t in (
        ("n_words", long), ("n_base", long), ("first_word", long), ("last_word", long), ("base_labels", text),
        ("labels", text), ("score", T.DoubleType()))])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def describe(document):
        words = words_of(document)
        places, present = phrase_places(words), set(words)
        base = {label for _, label in places}
        notices = {label for label, automaton in automata() if automaton.found_in(words, present)}
        at = [place for place, _ in places]
        return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | notices)), 1.0 if notices else 0.5 if base else 0.0)

    def start():
        return lambda texts: [pa.array(column, kind) for column, kind in zip(zip(*map(describe, texts)), kinds, strict=True)]

    return annotate(rows, text_column, keep, results, start)
