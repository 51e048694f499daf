"""Jobs over the whole source read it few times and hold little of it."""

from __future__ import annotations

from datetime import datetime

from starloom.operators import facts
from starloom.plans import quality, repair
from starloom.schema import FACT_SALES, SOURCE_SCHEMA
from starloom.session import new_work_dir
from starloom.sources.landing import latest_deliveries, match_datasets
from starloom.sources.tables import LANDED_LINES_SCHEMA, SOURCE_DATASETS_SCHEMA
from starloom.sources.warehouse import Warehouse

ROW = ("B1", "D1", "Brand-K1", 5, 1, "DT20240101", 1, 1, 2024, "x", None)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_records_with_a_repeated_hash_are_compared(spark):
    # A hash leaves NULLs out, so the last two have the same one.
    rows = [ROW, ROW, ROW, (*ROW[:3], 6, *ROW[4:]), (*ROW[:9], None, "y"), (*ROW[:9], "y", None)]
    folder = new_work_dir(spark, "repeated")
    spark.createDataFrame(rows, SOURCE_SCHEMA).write.parquet(f"{folder}/cars_data.parquet")
    found = quality.duplicate_source_rows(spark, folder)
    assert [tuple(r) for r in found.collect()] == [(*ROW, 3)]
    assert "LeftSemi" in plan(found)


def test_spellings_of_all_ids_are_counted_in_one_pass(spark):
    folder = new_work_dir(spark, "spellings")
    ids = [("br1", "D1"), ("BR1", "d1"), ("BR1", "d1"), ("B2", None), ("b2", "D3")]
    spark.createDataFrame(ids, "branch_id string, dealer_id string").write.parquet(folder)
    found = repair.spellings_to_replace(spark.read.parquet(folder), ("branch_id", "dealer_id"))
    assert sorted(map(tuple, found.collect())) == [("branch_id", "b2", "B2"), ("branch_id", "br1", "BR1"), ("dealer_id", "D1", "d1")]
    assert plan(found).count("Relation [") == 1


def test_repeats_are_removed_after_the_shuffle_without_date_columns(spark, monkeypatch):
    folder, written, replace_all = new_work_dir(spark, "repeats"), {}, Warehouse.replace_all
    unnamed = (None, None, None, None, None, None, 2, 1, 2024, None, None)
    same_day = ("b1 ", *ROW[1:5], "no day", *ROW[6:])
    rows = [ROW, ROW, same_day, unnamed, unnamed, (*ROW[:9], None, "x"), (*ROW[:5], None, 31, 2, 2024, "x", None)]
    spark.createDataFrame(rows, SOURCE_SCHEMA).write.parquet(f"{folder}/cars_data.parquet")
    monkeypatch.setattr(Warehouse, "replace_all", lambda wh, tables: written.update(tables) or replace_all(wh, tables))
    clean = repair.clean_source_sales(spark, folder)
    expected = [ROW, (*unnamed[:5], "DT20240102", *unnamed[6:]), (*ROW[:9], None, "x")]
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, expected))
    removal = plan(written[repair.CLEAN_TABLE]).partition("Aggregate [")[2].splitlines()
    assert "date_id" not in removal[0].partition("]")[0] and "RepartitionByExpression" in removal[1]


def test_lines_are_not_read_again_for_what_is_known_by_file(spark):
    folder, day = new_work_dir(spark, "lines"), datetime(2024, 1, 1)
    lines = [("a/1", 1, "old", day), ("a/1", 1, "new", day.replace(day=2)), ("b/1", 1, "other", day), ("a/2", 1, None, None), (None, 1, "x", day)]
    spark.createDataFrame(lines, LANDED_LINES_SCHEMA).write.parquet(folder)
    datasets = spark.createDataFrame([("a", "a/", ",", False, ["branch_id"], True)], SOURCE_DATASETS_SCHEMA)
    latest = latest_deliveries(match_datasets(spark.read.parquet(folder), datasets))
    assert sorted(map(tuple, latest.select("line", "dataset_id").collect())) == [("new", "a"), ("other", None)]
    assert plan(latest).count("Relation [") == 1


def test_only_few_key_combinations_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(facts, "BROADCAST_COMBINATIONS", 2)
    stored = spark.createDataFrame([(1, 1, 1.0, 1, 1, None, 1), (2, 1, 2.0, 2, 1, 1, 1)], FACT_SALES.schema)
    row = (3, 1, 3.0, 1, 1, None, 1)
    for rows, broadcast in ((2, True), (3, False)):
        merged = facts.replace_grain(stored, spark.createDataFrame([row] * rows, FACT_SALES.schema), FACT_SALES)
        assert sorted(r.revenue for r in merged.collect()) == [2] + [3] * rows
        assert ("strategy=broadcast" in plan(merged)) == broadcast


def test_rows_are_dealt_to_buckets_without_sampling_them_first(spark):
    dealt = plan(facts.with_bucket(spark.createDataFrame([], FACT_SALES.schema), FACT_SALES))
    assert "RepartitionByExpression" not in dealt
