"""Reading and checking the relational source before extraction.

``read_source_ranges`` splits a read of the source table into ranges of the
cursor column that together cover every row exactly once, NULL and malformed
cursors included, so a database table is read by many tasks in parallel.
``validate_source`` sets aside rows whose values break the declared lengths
of the source table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.common import open_warehouse
from starloom.plans.quality import oversized_column
from starloom.schema import CURSOR_COLUMN, SOURCE_COLUMNS, SOURCE_SCHEMA
from starloom.sources.tables import read_source, table_path
from starloom.sources.warehouse import WHOLE

# Characters of the cursor that name its day ('DTyyyymmdd').
DAY_PREFIX = 10
LEAST_RANGES = 8
RANGE_ROWS = 2_000_000  # read by one task, a few hundred megabytes


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def range_predicates(cuts: list[str], column: str = CURSOR_COLUMN) -> list[str]:
    """SQL predicates that split a table at ``cuts`` (sorted, distinct).

    Every non-null value falls in exactly one half-open range, and the last
    predicate takes the NULLs, so the ranges neither drop nor repeat a row.
    """
    bounds = [None, *cuts, None]
    preds = []
    for lo, hi in zip(bounds, bounds[1:]):
        parts = [f"{column} >= {_quote(lo)}" if lo is not None else None, f"{column} < {_quote(hi)}" if hi is not None else None]
        parts = [p for p in parts if p]
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def range_count(rows: int) -> int:
    """The number of ranges to read a table in: it grows with the table."""
    return max(LEAST_RANGES, -(-rows // RANGE_ROWS))


def balanced_cuts(day_counts: list[tuple[str | None, int]], ranges: int | None = None) -> list[str]:
    """Cut points between days so that each range holds about the same rows.

    ``day_counts`` has one (day prefix, rows) pair per day: a list sized by the
    calendar, not by the table.
    """
    days = sorted((day, n) for day, n in day_counts if day is not None)
    total = sum(n for _, n in days)
    ranges = range_count(total) if ranges is None else ranges
    if ranges <= 1 or total == 0:
        return []
    cuts, running, filled = [], 0, 0
    for day, n in days:
        if running * ranges // total > filled:
            filled = running * ranges // total
            cuts.append(day)
        running += n
    return cuts


def day_counts(df: DataFrame, column: str = CURSOR_COLUMN) -> list[tuple[str | None, int]]:
    """Rows per day prefix of the cursor (one row per day to the driver).
    Against a database, this is the one aggregate query run before the read."""
    rows = df.groupBy(F.substring(column, 1, DAY_PREFIX).alias("day")).count().collect()
    return [(r["day"], r["count"]) for r in rows]


def read_source_ranges(load: Callable[[str], DataFrame], predicates: list[str]) -> DataFrame:
    """One read per range predicate, combined; each range is its own scan,
    so the ranges are read in parallel and each prunes what it does not need
    (row-group statistics in Parquet, an index range in a database)."""
    frames = [load(p) for p in predicates]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields))


def read_jdbc_source(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], ranges: int | None = None
) -> DataFrame:
    """The source table of a database, read in parallel ranges of the cursor
    with its declared column types; one task per range."""
    counts_query = (
        f"(SELECT SUBSTRING({CURSOR_COLUMN}, 1, {DAY_PREFIX}) AS day_prefix, COUNT(*) AS n "
        f"FROM {table} GROUP BY SUBSTRING({CURSOR_COLUMN}, 1, {DAY_PREFIX})) day_counts"
    )
    counts = [(r["day_prefix"] if r["day_prefix"] is None else str(r["day_prefix"]), int(r["n"])) for r in spark.read.jdbc(url, counts_query, properties=properties).collect()]
    predicates = range_predicates(balanced_cuts(counts, ranges))
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields))


def read_source_partitioned(spark: SparkSession, tables_dir: str, ranges: int | None = None) -> DataFrame:
    """The whole source table read in ranges of its cursor.

    The source's Parquet copy stands in for the database here; the ranges and
    types are the ones ``read_jdbc_source`` uses against a database.
    """
    path = table_path(tables_dir, "cars_data")
    predicates = range_predicates(balanced_cuts(day_counts(read_source(spark, tables_dir)), ranges))
    return read_source_ranges(lambda p: spark.read.schema(SOURCE_SCHEMA).parquet(path).where(p), predicates)


READ_SOURCE_PARTITIONED_SQL = "SELECT " + ", ".join(SOURCE_COLUMNS) + " FROM cars_data"


# -- validate_source_schema ---------------------------------------------------
VALID_TABLE = "validated_source"
REJECTED_TABLE = "rejected_source"
REJECTED_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField("offending_column", T.StringType())])


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the declared lengths, and the others with the first
    offending column. Lengths count characters; NULL is valid."""
    flagged = df.select(*SOURCE_COLUMNS, oversized_column().alias("offending_column"))
    valid = flagged.where(F.col("offending_column").isNull()).select(*SOURCE_COLUMNS)
    invalid = flagged.where(F.col("offending_column").isNotNull())
    return valid, invalid


def validate_source_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass valid source rows on and quarantine the rest; returns the valid
    rows as stored."""
    wh = open_warehouse(spark, "validate_source_schema")
    valid, invalid = split_valid(read_source(spark, tables_dir))
    valid_version, valid_path = wh.stage(VALID_TABLE, valid)
    rejected_version, rejected_path = wh.stage(REJECTED_TABLE, invalid)
    wh.commit([(VALID_TABLE, WHOLE, valid_version, valid_path), (REJECTED_TABLE, WHOLE, rejected_version, rejected_path)])
    return wh.read(VALID_TABLE, SOURCE_SCHEMA)


VALIDATE_SOURCE_SCHEMA_SQL = (
    "SELECT " + ", ".join(SOURCE_COLUMNS) + " FROM cars_data WHERE "
    "coalesce(length(branch_id), 0) <= 200 AND coalesce(length(dealer_id), 0) <= 200 AND "
    "coalesce(length(model_id), 0) <= 200 AND coalesce(length(date_id), 0) <= 200 AND "
    "coalesce(length(branch_name), 0) <= 2000 AND coalesce(length(dealer_name), 0) <= 2000"
)
