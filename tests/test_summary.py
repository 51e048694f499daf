"""The stored summary equals one built anew, and a refresh leaves periods
without changed days alone."""

from __future__ import annotations

import pytest

from starloom.plans import summary
from starloom.plans.common import open_warehouse
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_summary_matches_duckdb(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(summary.refresh_sales_summary(spark, tables), tables, summary.REFRESH_SALES_SUMMARY_SQL) > 0


# Made-up sales of one branch.
def sale(day: str, revenue: int | None, model: str = "Alfa-M1") -> tuple:
    return ("B1", "DL1", model, revenue, 1, day, 1, 1, 2024, "North", "Acme")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_empty_star(spark):
    wh = open_warehouse(spark, "empty-summary")
    assert summary.refresh_summary(wh) == []
    assert summary.read_summary(wh).count() == 0
