"""Queries whose results are stated in DuckDB SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starloom.plans import  silver
from tests.compare import assert_same_rows


def test_yearly_report_is_ordered(spark, sf0001):
    assert_same_rows(silver.branch_units_per_year(spark, sf0001), sf0001, silver.BRANCH_UNITS_PER_YEAR_SQL, ordered=True)
