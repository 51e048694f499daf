"""Near-copy components against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import near_copies as module
from starloom.llm.near_copies import near_copies
from starloom.session import new_work_dir


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1000), (5, 80, 15), (2, 60, 15)])
def test_groups_of_edited_copies(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(9001, None), (9002, ""), (9003, " \n"), (9004, "a"), (9005, "A "), (9006, "a b"), (9007, "a b c"), (9008, "a  B\tc")]
    for words in [2, 5, 9, 12, 25, 60, 60, 200, 400]:
        base = rng.choices(vocabulary, k=words)
        for _ in range(rng.choice([3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, words // 18))):
                copy[rng.randrange(words)] = rng.choice([*vocabulary, "Zz"])
            rows.append((3 * len(rows), " ".join(copy)))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected(rows, size, percent)


def test_odd_rows_and_empty_table(odd, odd_rows, empty):
    found = near_copies(odd).collect()
    assert len(found) == len(odd_rows)
    component = {r.doc_id: r.component_id for r in found}
    assert component[5] == 4 and component[7] == 6 and component[0] == 0 and component[1] == 1 and component[None] is None
    assert near_copies(empty).count() == 0


@pytest.mark.parametrize("unlinked", [3, 400])
def test_buckets_stay_small_for_a_large_group(spark, monkeypatch, unlinked):
    monkeypatch.setattr(module, "BLOCK", 20)
    monkeypatch.setattr(module, "BUCKET_ROWS", 400)
    path = new_work_dir(spark, "large-group")
    spark.range(400).selectExpr("7L as `group`", "id as doc", "9 as n", "400L as total", "array(id) as off", f"id >= {unlinked} as linked").write.parquet(path)
    asking, asked = (df.toPandas() for df in module._block_pairs(spark, path))
    met = asking.merge(asked, on=["group", "row_block", "column_block", "bucket"])
    assert len(met) == len(met[["doc_x", "doc_y"]].drop_duplicates()) == unlinked * 400
    assert len(asked) == 400 * -(-unlinked // 20)
    assert max(df.groupby("bucket").size().max() for df in (asking, asked)) <= 2 * 400


@pytest.mark.parametrize("percent", [10, 30, 50, 60, 66, 80])
def test_a_set_meets_the_largest_it_can_be_linked_to(percent):
    parts, rng = module.Parts(percent), np.random.default_rng(3)
    for n in range(parts.first, 200):
        large = rng.choice(2**63, 100 * n // percent).astype(np.uint64)
        found = [{h for _, hashes in parts.of(np.sort(tokens)) for h in hashes.tolist()} for tokens in (large, large[:n])]
        assert found[0] & found[1], n


def test_a_text_inside_a_much_longer_one(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:25])), (3, " ".join(words[:14]))]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 1, 60).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected(rows, 1, 60) == {1: (40, 1), 2: (25, 1), 3: (14, 3)}


def test_python_workers_get_few_texts_at_once(spark, monkeypatch):
    key, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    rows = spark.createDataFrame([(1, "a b c"), (2, "a b c")], "doc_id long, text string")
    before, to_python = spark.conf.get(key), type(rows).mapInPandas
    monkeypatch.setattr(type(rows), "mapInPandas", lambda self, *args: seen.append(spark.conf.get(key)) or to_python(self, *args))
    assert {r.component_id for r in near_copies(rows).collect()} == {1}
    assert seen[0] == str(module.TEXTS_AT_ONCE)
    assert spark.conf.get(key) == before
