"""Fingerprints: equal for equal texts only, and edits are found where they are."""

from __future__ import annotations

import random

from starloom.llm.text_trees import TextTree, compare_trees, fingerprint_versions
from tests.llm.conftest import made_up_text


def paragraphs(rng, n):
    return "".join(f"{made_up_text(rng, 12)}, {made_up_text(rng, 5)}.\n" for _ in range(n))


def test_trees_cover_the_text_and_tell_texts_apart():
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b. ", "\n", "\n\n", ",", "\r", " ", "é", " "], k=rng.randint(0, 30))) for _ in range(3000)]
    roots = {}
    for text in texts:
        tree = TextTree(text)
        assert roots.setdefault(tree.root, text) == text
        for parts in (tree.paragraphs, tree.sections):
            assert "".join(text[start : start + length] for _, start, length in parts) == text
        assert "".join(phrase for paragraph in tree.paragraphs for phrase in tree.phrases(paragraph)) == text
    assert len(roots) == len(set(texts))


def test_edits_are_located_and_leave_other_branches_whole():
    rng = random.Random(2)
    text = paragraphs(rng, 400)
    for _ in range(20):
        at = text.index("\n", rng.randrange(len(text) - 200)) + 1
        new = f"{text[:at]}Quite another line.\n{text[at:]}"
        old_tree, new_tree = TextTree(text), TextTree(new)
        likeness, added = compare_trees(old_tree, new_tree)
        assert added == [(at, 20)]
        assert likeness == 1 - 20 / (len(text) + len(new))
        assert len({s[0] for s in new_tree.sections} - {s[0] for s in old_tree.sections}) <= 2


def test_half_replaced_texts_are_half_alike():
    rng = random.Random(3)
    a, b = paragraphs(rng, 50), paragraphs(rng, 50)
    mixed = a[: len(a) // 2] + b[: len(a) - len(a) // 2]
    assert 0.45 < compare_trees(TextTree(a), TextTree(mixed))[0] < 0.55
    assert compare_trees(TextTree(a), TextTree(b))[0] < 0.05


def test_odd_rows_and_empty_table(odd, odd_rows, empty):
    versions = odd.selectExpr("*", "concat(text, ' More.') as fingerprint", "cast(null as string) as added")
    rows = fingerprint_versions(versions, ["fingerprint", "added"]).collect()
    assert len(rows) == len(odd_rows)
    by_text = {}
    for row in rows:
        text = next((t or "" for i, t, *_ in odd_rows if i == row.doc_id and len(t or "") == row.n_chars))
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert row.added_likeness == (0 if text else 1) and row.added_added == []
        assert 0 <= row.fingerprint_likeness <= 1
    assert len(set(by_text.values())) == len(by_text)
    assert fingerprint_versions(empty, ["text"]).count() == 0
