"""First loads are stored whole; later ones rewrite single parts of them."""

from __future__ import annotations

from datetime import datetime

from starloom.plans import landing
from starloom.plans.common import open_warehouse
from starloom.schema import INGESTED_TABLE
from starloom.sources.tables import LANDED_LINES_SCHEMA, SOURCE_DATASETS_SCHEMA


def sale(day, revenue, branch="B1"):
    return (branch, "D1", "Brand-K1", revenue, 1, f"DT202401{day:02d}", day, 1, 2024, "Branch", "Dealer")


def test_first_landed_files_are_stored_whole_and_a_new_delivery_replaces_its_own(spark):
    settings = [("a", "in/", ",", False, ["branch_id", "revenue"], True)]
    datasets = spark.createDataFrame(settings, SOURCE_DATASETS_SCHEMA)

    def delivery(path, day, *lines):
        return [(path, n, line, datetime(2024, 1, day)) for n, line in enumerate(lines, 1)]

    wh = open_warehouse(spark, "first-landed")
    first = delivery("in/1/a.csv", 1, "B1,1", "B2,2") + delivery("in/1/b.csv", 1, "B3,3") + delivery("in/2/c.csv", 1, "B4,4")
    landing.ingest_new_deliveries(wh, spark.createDataFrame(first, LANDED_LINES_SCHEMA), datasets)
    assert list(wh.parts(INGESTED_TABLE)) == [""]
    again = delivery("in/1/a.csv", 2, "B5,5") + delivery("in/2/c.csv", 2, "not a number,x")
    assert landing.ingest_new_deliveries(wh, spark.createDataFrame(again, LANDED_LINES_SCHEMA), datasets) == ["in/1", "in/2"]
    rows = landing.ingested_rows(wh).select("file_path", "branch_id", "revenue").collect()
    assert sorted(map(tuple, rows)) == [("in/1/a.csv", "B5", 5), ("in/1/b.csv", "B3", 3)]
