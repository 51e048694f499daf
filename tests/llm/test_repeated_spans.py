"""Repeated strings against a count of all 200-byte strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from starloom.llm.repeated_spans import LENGTH, remove_repeated
from tests.llm.conftest import made_up_text


def expected(rows):
    data = [(t or "").encode() for _, t in rows]
    counts = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    found = []
    for (key, _), d in zip(rows, data, strict=True):
        out = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if counts[d[i : i + LENGTH]] > 1:
                out[i : i + LENGTH] = True
        kept = bytes(b for b, o in zip(d, out, strict=False) if not o)
        found.append((key, len(d), int(out.sum()), int((np.diff(out.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def result(df):
    return sorted((tuple(r) for r in remove_repeated(df).select("doc_id", "repeats.*").collect()), key=str)


def test_edited_copies_passages_and_periodic_texts(spark):
    rng = random.Random(5)
    base = made_up_text(rng, 400).split()
    rows = []
    for k in range(40):
        words = list(base) if k % 3 else made_up_text(rng, 200).split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = rng.choice(["x", "yy"])
        start = rng.randrange(len(words) // 2)
        rows.append((k, " ".join(words[start : start + rng.randint(20, 400)])))
    rows += [(100, "a" * 1000), (101, "ab" * 300), (102, "b" + "ab" * 150), (103, "q" * 199), (104, "q" * 200), (105, "z" * 201)]
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_odd_rows(odd, odd_rows):
    assert result(odd) == expected([r[:2] for r in odd_rows])
    assert remove_repeated(odd).columns == [*odd.columns, "repeats"]


def test_empty_table(empty):
    assert remove_repeated(empty).count() == 0
