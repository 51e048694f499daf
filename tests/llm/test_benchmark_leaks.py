"""Leaked benchmark items against plain edit distance."""

from __future__ import annotations

import random

from starloom.llm.benchmark_leaks import _best_end, find_leaks

ITEM = "The quick brown fox jumps over the lazy dog near the old river bank at dawn"


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(1000):
        pattern = "".join(rng.choices("ab c", k=rng.randint(1, 9)))
        text = "".join(rng.choices("ab c", k=rng.randint(0, 14)))
        assert _best_end(pattern, text) == plain_distance(pattern, text)


def test_edited_items_are_found_and_others_are_not(spark):
    texts = {
        1: f"before {ITEM} after",
        2: "x " + ITEM.upper().replace(" ", ",\n") + "!",
        3: "He said the quick brown fax jumps over the lazy dog near the old rivr bank at dawn again",
        4: "the quick brown fox met the lazy cat near another river bank at night and left",
        5: ITEM[:50],
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.edits, r.first_word, r.end_word) for r in find_leaks(docs, items).collect()}
    assert found == {1: (7, 0, 1, 17), 2: (7, 0, 1, 17), 3: (7, 2, 2, 18)}


def test_odd_rows_and_empty_tables(odd, odd_rows, empty):
    items = odd.selectExpr("doc_id as item_id", "substring(text, 1, 200) as text").where("doc_id = 8").distinct()
    assert [r.doc_id for r in find_leaks(odd, items).collect()] == [8, 8]
    assert find_leaks(empty, items).count() == 0
    assert find_leaks(odd, items.limit(0)).count() == 0


def test_short_items_are_found_word_for_word_and_marked(spark):
    texts = {1: "Ask: what is 12 + 30? Now.", 2: "what is 12 + 301", 3: "somewhat is 12 + 30", 4: "问题：中国的首都是哪里？北京", 5: "他问中国的首都是哪里呢", 6: f"x {ITEM}"}
    items = spark.createDataFrame([(1, "What is 12 + 30?"), (2, "中国的首都是哪里？"), (3, ITEM), (4, "?!")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0, 1, 5, True), (4, 2, 0, 1, 2, True), (5, 2, 0, 0, 1, True), (6, 3, 0, 1, 17, False)]
