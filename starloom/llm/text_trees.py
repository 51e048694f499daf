"""Fingerprint documents with a Merkle tree, and find what differs from it.

Paragraphs (lines) are the tree's leaves. They make up sections, and sections
the text. A node's hash covers the hashes below it, so two texts are equal if
their roots are, and a comparison only opens branches whose hashes differ;
paragraphs without a match are compared phrase by phrase. A section ends where
a paragraph's hash says so, not after a fixed number of paragraphs, so a
paragraph put in or taken out changes one section and leaves the others whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

HASH_BYTES = 16
SECTION_PARAGRAPHS = 8  # in a section, on average
# Phrases end after punctuation, or after 16 characters without any.
_PHRASE = re.compile(r"[^,.;:!?\n]{1,16}(?:[,.;:!?\n]+\s?)?|[,.;:!?\n]+\s?")
_PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")

RUNS = T.ArrayType(T.StructType().add("start", "integer").add("length", "integer"))

Part = tuple[bytes, int, int]  # hash, start and length in characters


def _hash(kind: bytes, content: bytes) -> bytes:
    """Leaves and branches are hashed apart, so neither can pose as the other."""
    return blake2b(content, digest_size=HASH_BYTES, person=kind).digest()


class TextTree:
    """The hashes of a text, its sections and its paragraphs."""

    def __init__(self, text: str):
        self.text = text
        self.paragraphs: list[Part] = []
        self.sections: list[Part] = []
        self.inside: dict[int, list[Part]] = {}  # paragraphs by their section's start
        self.split: dict[int, list[str]] = {}
        start, first = 0, 0
        lines = _PARAGRAPH.findall(text)
        for i, line in enumerate(lines, 1):
            key = _hash(b"paragraph", line.encode("utf-8", "surrogatepass"))
            self.paragraphs.append((key, start, len(line)))
            start += len(line)
            if key[0] % SECTION_PARAGRAPHS == 0 or i == len(lines):
                own = self.paragraphs[first:]
                self.sections.append((_hash(b"section", b"".join([p[0] for p in own])), own[0][1], start - own[0][1]))
                self.inside[own[0][1]] = own
                first = i
        self.root = _hash(b"text", b"".join([s[0] for s in self.sections]))

    def phrases(self, paragraph: Part) -> list[str]:
        _, start, length = paragraph
        if start not in self.split:
            self.split[start] = _PHRASE.findall(self.text[start : start + length])
        return self.split[start]


def _unmatched(old: list[Part], new: list[Part]) -> tuple[list[Part], list[Part]]:
    """Branches of either side that have no equal on the other, repeats counted."""
    spare = Counter([part[0] for part in new])
    gone = []
    for part in old:
        if spare[part[0]]:
            spare[part[0]] -= 1
        else:
            gone.append(part)
    added = []
    for part in reversed(new):
        if spare[part[0]]:
            spare[part[0]] -= 1
            added.append(part)
    return gone, added[::-1]


def compare_trees(old: TextTree, new: TextTree) -> tuple[float, list[tuple[int, int]]]:
    """The share of characters in parts that both texts have, and the start and
    length of each run of the new text that the old one lacks."""
    if old.root == new.root:
        return 1.0, []
    gone, added = _unmatched(old.sections, new.sections)
    gone, added = _unmatched([p for s in gone for p in old.inside[s[1]]], [p for s in added for p in new.inside[s[1]]])
    spare = Counter(chain.from_iterable(map(old.phrases, gone)))
    differ = sum([p[2] for p in gone]) + sum([p[2] for p in added])
    starts, ends = [], [-1]
    for paragraph in added:
        at = paragraph[1]
        for phrase in new.phrases(paragraph):
            length = len(phrase)
            if spare.get(phrase):
                spare[phrase] -= 1
                differ -= 2 * length
            elif ends[-1] == at:
                ends[-1] = at + length
            else:
                starts.append(at)
                ends.append(at + length)
            at += length
    return 1 - differ / (len(old.text) + len(new.text)), [(start, end - start) for start, end in zip(starts, ends[1:], strict=True)]


def fingerprint_versions(df: DataFrame, others: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_chars and fingerprint of every row's text, and for each text
    column in ``others`` its ``<column>_fingerprint``, ``<column>_likeness`` to
    the row's text, and ``<column>_added``: start and length of the runs that
    the row's text lacks.

    Equal texts have equal fingerprints. Likeness is 1 for equal texts and 0
    for texts without a phrase in common; parts that only moved count as common.
    Null texts count as empty. Repeated and null ids keep their rows.
    """
    columns = [id_col, text_col, *others]
    source = df.select(F.col(id_col).alias("id"), *(F.coalesce(F.col(c), F.lit("")).alias(f"text {i}") for i, c in enumerate(columns[1:])))
    schema = T.StructType([source.schema["id"], *T.StructType.fromDDL("n_chars long, fingerprint string")])
    for i in range(len(others)):
        schema = schema.add(f"fingerprint {i}", "string").add(f"likeness {i}", "double").add(f"added {i}", RUNS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        tree_of = lru_cache(4)(TextTree)  # neighbouring rows may share versions
        for batch in batches:
            rows = []
            for key, *texts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = tree_of(texts[0])
                row = [key, len(texts[0]), own.root.hex()]
                for text in texts[1:]:
                    tree = tree_of(text)
                    likeness, added = compare_trees(own, tree)
                    row += [tree.root.hex(), likeness, [{"start": start, "length": length} for start, length in added]]
                rows.append(row)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    names = [id_col, "n_chars", "fingerprint", *(f"{c}_{kind}" for c in others for kind in ("fingerprint", "likeness", "added"))]
    return source.mapInArrow(compare, schema).toDF(*names)
