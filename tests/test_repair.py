"""Repairs done twice, and reports over empty tables."""

from __future__ import annotations

from starloom.plans import quality, repair
from starloom.plans.common import open_warehouse
from starloom.schema import DIM_BRANCH, DIMENSIONS, FACT_SALES, SOURCE_SCHEMA
from tests.compare import normalise


def test_members_keep_their_smallest_key(spark):
    rows = [("B1", "old", 7), ("B1", "new", 3), ("B1", "newer", 3), ("B2", None, None), (None, "x", 5), (None, "x", 5)]
    merged = repair.single_members(spark.createDataFrame(rows, DIM_BRANCH.schema), DIM_BRANCH)
    assert normalise(merged.collect()) == normalise([("B1", "newer", 3), ("B2", None, None), (None, "x", 5), (None, "x", 5)])


def test_merging_again_changes_nothing(spark, sf0001):
    wh = open_warehouse(spark, "merge_twice", sf0001)

    def tables():
        return [normalise(wh.read(t.table, t.schema).collect()) for t in (*DIMENSIONS, FACT_SALES)]

    repair.merge_members(wh)
    once = tables()
    repair.merge_members(wh)
    assert tables() == once


def test_reports_have_rows_for_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SOURCE_SCHEMA).write.parquet(f"{tmp_path}/cars_data.parquet")
    for d in DIMENSIONS:
        spark.createDataFrame([], d.schema).write.parquet(f"{tmp_path}/{d.table}.parquet")
    profile = quality.source_column_profile(spark, str(tmp_path)).collect()
    assert len(profile) == len(SOURCE_SCHEMA.fields) and {tuple(r)[1:] for r in profile} == {(0, 0, 0, None, None, None)}
    keys = quality.key_integrity_check(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in keys} == {(d.name, 0, 0, 0, 0, 0, None) for d in DIMENSIONS}
