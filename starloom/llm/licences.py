"""Recognise licences in whole texts by the order of their sentences.

Comment marks are taken off, a text is split into sentences, each is
normalised, and known licence sentences are looked up wherever they begin and
end with sentences of the text, however the lines are wrapped. The resulting
sequence of sentence numbers is matched against rules: a licence is found where
its sentences follow one another in order, with at most ``MAX_GAP`` other
sentences between two of them.

Short statements, such as "licensed under the MIT License" or an SPDX
identifier, are known by the licence's name and may stand anywhere in a
sentence. They count where no longer notice holds them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_GAP = 2


def _notice(licence: str, *sentences: str, least: int = 1) -> list[tuple[str, list[str]]]:
    """Rules for a notice that may break off after its ``least`` sentences."""
    return [(licence, list(sentences[:n])) for n in range(least, len(sentences) + 1)]


def _gnu(name: str, title: str, version: str) -> list[tuple[str, list[str]]]:
    """The notices of a GNU licence, with and without later versions."""
    terms = f"... is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
    published = "as published by the Free Software Foundation"
    rest = [
        "... distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
        f"See the GNU {title} for more details",
    ]
    only = [f"{terms} version {version} {published}", f"{terms}, version {version}, {published}", f"{terms} {published}, version {version}", f"{terms} {published}, version {version} of the License"]
    return [
        *_notice(f"{name}-or-later", f"{terms} {published}, either version {version} ... or (at your option) any later version", *rest),
        *(rule for sentence in dict.fromkeys(only) for rule in _notice(f"{name}-only", sentence, *rest)),
    ]


_BSD = [
    "... Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "... Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
]
_BSD_ADVERTS = "... All advertising materials mentioning features or use of this software must display the following acknowledgement"
_BSD_NAMES = [
    "... Neither the name of ... may be used to endorse or promote products derived from this software without specific prior written permission",
    "... The name of ... may not be used to endorse or promote products derived from this software without specific prior written permission",
]
_MIT_GRANT = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'
_MIT = [
    "The above copyright notice and this permission notice ... shall be included in all copies or substantial portions of the Software",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "IN NO EVENT SHALL ... BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
]
_ISC = [
    "Permission to use, copy, modify, and ... distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    'THE SOFTWARE IS PROVIDED "AS IS" AND ... DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS',
]

# Licence and the sentences that state it, in order, in plain words; "..."
# stands for names and other words that differ from notice to notice.
LICENCE_RULES = [
    *_notice("MIT", *_MIT, least=2),
    *_notice("MIT", _MIT_GRANT, *_MIT, least=3),
    *_notice(
        "Apache-2.0",
        '... under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
        "You may obtain a copy of the License at ... apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    *_gnu("GPL-2.0", "General Public License", "2"),
    *_gnu("GPL-3.0", "General Public License", "3"),
    *_gnu("LGPL-2.0", "Library General Public License", "2"),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu("AGPL-3.0", "Affero General Public License", "3"),
    *(("BSD-4-Clause", [*_BSD, _BSD_ADVERTS, names]) for names in _BSD_NAMES),
    *(("BSD-3-Clause", [*_BSD, names]) for names in _BSD_NAMES),
    ("BSD-2-Clause", _BSD),
    *_notice("ISC", *_ISC),
    *_notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at ... mozilla.org/MPL/2.0/"),
]

_LICENCE = "licen[sc]e"
_V = "(?:version |v ?)?"


def _gnu_names(name: str, short: str, kind: str, version: str) -> list[tuple[str, str]]:
    title = rf"(?:gnu )?(?:{kind}general public {_LICENCE}(?: {short})?|{short})(?: {_LICENCE})? ?{_V}{version.replace('.', ' ').removesuffix(' 0')}(?: 0)?(?! [0-9])"
    return [(f"{name}-{version}-or-later", rf"{title}(?: or (?:at your option )?(?:any )?(?:later|newer))"), (f"{name}-{version}-only", f"{title} only"), (f"{name}-{version}", title)]


def _creative_commons_names() -> list[tuple[str, str]]:
    words = {"BY": "attribution", "NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s?(?: works)?"}
    names = []
    for parts in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY"):
        title = " ".join(words[part] for part in parts.split("-"))
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            number = version.replace(".", " ")
            names.append((f"CC-{parts}-{version}", rf"(?:(?:creative commons|cc) )(?:{title}|{parts.lower().replace('-', ' ')})(?: {_LICENCE})? {_V}{number}"))
    return names


# Licence and how people write its name, as a pattern over normalised words.
LICENCE_NAMES = [
    ("MIT", "(?:mit|expat)"),
    ("Apache-2.0", rf"apache (?:software )?(?:{_LICENCE} )?{_V}2(?: 0)?"),
    *(name for v in ("3.0", "2.0") for name in _gnu_names("GPL", "gpl", "", v)),
    *(name for v in ("3.0", "2.1") for name in _gnu_names("LGPL", "lgpl", "lesser ", v)),
    *_gnu_names("AGPL", "agpl", "affero ", "3.0"),
    ("BSD-3-Clause", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)"),
    ("BSD-2-Clause", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)"),
    ("ISC", "isc"),
    ("MPL-2.0", rf"(?:mozilla public {_LICENCE}(?: mpl)?|mpl) ?{_V}2(?: 0)?"),
    ("CC0-1.0", "(?:cc0|creative commons zero)(?: 1 0)?"),
    *_creative_commons_names(),
]
_NAMES = "(?:" + "|".join(f"({pattern})" for _, pattern in LICENCE_NAMES) + r")\b"
_UNDER = re.compile(rf"\bunder (?:(?:the|a|an|either|both|one|of|terms|and|conditions) )*{_NAMES}")
_IDENTIFIER = re.compile(rf"\bspdx {_LICENCE} identifier {_NAMES}")
_FURTHER = re.compile(rf"(?: {_LICENCE})?(?: or| and)(?: at your option)?(?: the)? {_NAMES}")
_GRANTED = re.compile(r"\b(?:(?:re|dual |multi |tri )?licen[sc]ed|released|distributed|published|available|provided|offered|shared|covered|open sourced|made public)\b")
_DENIED = re.compile(r"\b(?:not|never|no longer|[a-z]+n t)(?! only\b)(?: [a-z]+){0,2} $")

# A sentence ends at a line break that a blank line or a capitalised word follows, or at
# a stop before white space; line breaks inside a sentence are only spaces.
_SENTENCE_END = re.compile(r"(?<=[.;:!?])\s+|\n(?=\s*(?:\n|[A-Z][a-z]|[0-9*]))")
_NOT_WORD = re.compile(r"[\W_]+")
_BLOCK_COMMENT = re.compile(r"/\*.*?\*/", re.S)
_STARS = re.compile(r"^[ \t]*\*+", re.M)
_LINE_MARK = re.compile(r"^[ \t]*(?:[/#;%!>-]+|dnl\b|rem\b|REM\b)", re.M)


def normalise(sentence: str) -> str:
    """Small letters and digits, with one space for anything between them."""
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


def without_comment_marks(text: str) -> str:
    """The text without the marks that make its lines comments."""
    return _LINE_MARK.sub("", _BLOCK_COMMENT.sub(lambda m: _STARS.sub("", m[0]), text))


def _places(words: str, parts: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each place where the parts follow one another, with any
    words between two of them, beginning as late as possible."""
    words, parts = f" {words} ", [f" {part} " for part in parts]
    at = 0
    while True:
        for part in parts:
            start = words.find(part, at)
            if start < 0:
                return
            at = start + len(part) - 1
        for part in reversed(parts[:-1]):
            start = words.rfind(part, 0, start + 1)
        yield start, at - 1


def _statements(words: str, begins: list[int]) -> Iterator[tuple[int, str]]:
    """Where a short statement stands, and each licence it names."""
    found = []
    for match in _UNDER.finditer(words) if "under " in words else ():
        before = words[begins[bisect_right(begins, match.start()) - 1] : match.start()]
        granted = [*_GRANTED.finditer(before)]
        if granted and not _DENIED.search(before[: granted[-1].start()]) and not _DENIED.search(before[granted[-1].end() :]):
            found.append(match)
    found += _IDENTIFIER.finditer(words) if "spdx " in words else ()
    for match in found:
        start, name = match.start(), match
        while name:
            yield start, LICENCE_NAMES[name.lastindex - 1][0]
            name = _FURTHER.match(words, name.end())


class LicenceRules:
    """Licence sentences by number, and the rules as sequences of numbers."""

    def __init__(self, rules: list[tuple[str, list[str]]]):
        numbers: dict[str, int] = {}
        self.starting: dict[int, list[tuple[str, list[int]]]] = {}
        for licence, sentences in rules:
            ids = [numbers.setdefault(s, len(numbers)) for s in sentences]
            self.starting.setdefault(ids[0], []).append((licence, ids))
        self.sentences = []
        for sentence in numbers:
            parts = [normalise(p) for p in sentence.split("...")]
            fixed = [p for p in parts if p]
            self.sentences.append((max(fixed, key=len), fixed, not parts[0]))

    def _known(self, text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, str]]]:
        """(first sentence, last sentence, number) of the licence sentences, and
        (sentence, licence) of the short statements."""
        sentences = [(i, n) for i, s in enumerate(_SENTENCE_END.split(without_comment_marks(text))) if (n := normalise(s))]
        words = " ".join(n for _, n in sentences)
        wanted = [(k, *rule) for k, (longest, *rule) in enumerate(self.sentences) if longest in words]
        begins, ends, at = [], {}, 0
        for i, n in sentences:
            begins.append(at)
            ends[at + len(n)] = i
            at += len(n) + 1
        found = []
        for k, parts, open_start in wanted:
            for start, end in _places(words, parts):
                first = bisect_right(begins, start) - 1
                if end in ends and (open_start or start == begins[first]):
                    found.append((sentences[first][0], ends[end], k))
        return sorted(found), [(sentences[bisect_right(begins, start) - 1][0], licence) for start, licence in _statements(words, begins)]

    def recognise(self, text: str) -> list[tuple[str, int, int]]:
        """(licence, first sentence, last sentence) for every match in order;
        the longest match wins and no sentence serves two notices. A short
        statement may name several licences."""
        known, statements = self._known(text)
        matches, free, best = [], 0, None
        for k, (first, _, number) in enumerate(known):
            if first < free:
                continue
            for licence, ids in self.starting.get(number, []):
                last = known[k][1]
                for wanted in ids[1:]:
                    last = next((b for a, b, n in known[k + 1 :] if n == wanted and 0 < a - last <= MAX_GAP + 1), -1)
                    if last < 0:
                        break
                if last >= 0 and (best is None or (last, len(ids)) > best[0]):
                    best = ((last, len(ids)), licence)
            if best and (k + 1 == len(known) or known[k + 1][0] > first):
                matches.append((best[1], first, best[0][0]))
                free, best = best[0][0] + 1, None
        held = {i for _, first, last in matches for i in range(first, last + 1)}
        matches += dict.fromkeys((licence, i, i) for i, licence in statements if i not in held)
        return sorted(matches, key=lambda match: match[1])


def find_licences(df: DataFrame, rules: list[tuple[str, list[str]]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per licence statement: id, licence, first_sentence and
    last_sentence (numbered from 0 in the text).

    Rows without a licence statement, with a null or an empty text yield
    nothing; repeated rows yield their statements again.
    """
    rules = LICENCE_RULES if rules is None else rules

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = LicenceRules(rules)
        for batch in batches:
            found = [(i, *match) for i, text in zip(batch["id"], batch["text"], strict=True) for match in known.recognise(text)]
            yield pd.DataFrame(found, columns=["id", "licence", "first_sentence", "last_sentence"])

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(scan, f"id {kind}, licence string, first_sentence int, last_sentence int").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
