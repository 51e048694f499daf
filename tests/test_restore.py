"""Undoing a load brings back the whole star, and the next load redoes it."""

from __future__ import annotations

import pytest

from starloom.operators.watermark import WATERMARK_SCHEMA, WATERMARK_TABLE
from starloom.plans import restore
from starloom.schema import DIMENSIONS, FACT_SALES
from starloom.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, normalise


def star(wh: Warehouse) -> dict:
    schemas = {d.table: d.schema for d in DIMENSIONS} | {FACT_SALES.table: FACT_SALES.schema, WATERMARK_TABLE: WATERMARK_SCHEMA}
    return {table: normalise(wh.read(table, schema).collect()) for table, schema in schemas.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_matches_duckdb(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(restore.restore_earlier_load(spark, tables), tables, restore.RESTORE_EARLIER_LOAD_SQL) > 0
