"""Bronze to silver: four derived columns on every row.

Nothing is filtered, trimmed or deduplicated; the derived columns are one
projection over the scan, fused into a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from starloom.functions import date_label, first_token, nth_token, ratio
from starloom.schema import SILVER_COLUMNS, SOURCE_COLUMNS


def silver_columns(model_id: str = "model_id") -> dict[str, Column]:
    """The derived silver columns, by name."""
    return {
        "car_brand": first_token(model_id),
        "model_version": nth_token(model_id, 1),
        "date": date_label("year", "month", "day"),
        "rev_per_unit": ratio("revenue", "units_sold"),
    }


def build_silver(bronze: DataFrame) -> DataFrame:
    """Add car_brand, model_version, date and rev_per_unit to every bronze row."""
    return derive_columns(bronze.select(*SOURCE_COLUMNS), silver_columns()).select(*SILVER_COLUMNS)


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Append computed columns, keeping every input row and column."""
    return df.withColumns(exprs)


def first_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """A repeatable first ``n`` rows: a top-k over an explicit order."""
    return df.orderBy(*order).limit(n)

