"""The stored high-water mark that selects each increment.

The watermark is a one-row control table holding the greatest ``date_id``
already loaded. Bounds are collected as scalars and applied as literal
predicates, so they reach the Parquet scan (or the database) as pushed
filters instead of a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schema import CURSOR_COLUMN, WATERMARK_SCHEMA
from starloom.sources.warehouse import Warehouse

WATERMARK_TABLE = "load_watermark"
WATERMARK_COLUMN = "last_load_date"


@dataclass(frozen=True)
class Bounds:
    """An increment: ``low < cursor <= high``; no lower bound when ``low`` is None."""

    low: str | None
    high: str | None

    @property
    def empty(self) -> bool:
        return self.high is None or (self.low is not None and self.high <= self.low)


def greatest_value(df: DataFrame, column: str) -> str | None:
    """The greatest non-null value of a column (one scalar to the driver)."""
    return df.agg(F.max(column)).first()[0]


def smallest_value(df: DataFrame, column: str) -> str | None:
    return df.agg(F.min(column)).first()[0]


def read_watermark(wh: Warehouse) -> DataFrame:
    return wh.read(WATERMARK_TABLE, WATERMARK_SCHEMA)


def current_low(wh: Warehouse) -> str | None:
    """The greatest non-null stored watermark, None when there is none."""
    return greatest_value(read_watermark(wh), WATERMARK_COLUMN)


def cursor_filter(bounds: Bounds, column: str = CURSOR_COLUMN):
    cond = F.col(column) <= F.lit(bounds.high)
    if bounds.low is not None:
        cond = cond & (F.col(column) > F.lit(bounds.low))
    return cond


def extract_increment(source: DataFrame, bounds: Bounds, column: str = CURSOR_COLUMN) -> DataFrame:
    """Rows with ``low < cursor <= high``; NULL cursors are never extracted."""
    if bounds.high is None:
        return source.where(F.lit(False))
    return source.where(cursor_filter(bounds, column))


def null_cursor_rows(source: DataFrame, column: str = CURSOR_COLUMN) -> int:
    """Rows that no increment will ever take, reported by each load."""
    return source.where(F.col(column).isNull()).count()


def watermark_frame(spark: SparkSession, value: str | None) -> DataFrame:
    return spark.createDataFrame([(value,)], WATERMARK_SCHEMA)


def seed_watermark(wh: Warehouse, source: DataFrame, column: str = CURSOR_COLUMN) -> DataFrame:
    """Create the watermark from the source's smallest value unless one is stored.

    Seeding twice never adds a row: a table holding any row is left alone.
    """
    stored = read_watermark(wh)
    if not stored.isEmpty():
        return stored
    wh.replace(WATERMARK_TABLE, watermark_frame(wh.spark, smallest_value(source, column)))
    return read_watermark(wh)


def advance_watermark(wh: Warehouse, value: str | None) -> DataFrame:
    """Set the watermark to exactly one row holding ``value``.

    Direction is not checked: a smaller value moves the watermark back, which
    is how late rows are reloaded. The replacement is a single commit.
    """
    wh.replace(WATERMARK_TABLE, watermark_frame(wh.spark, value))
    return read_watermark(wh)
