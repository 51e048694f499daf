"""Silver layer jobs: the silver build, its preview and the yearly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.silver import build_silver as silver_rows
from starloom.operators.silver import first_rows
from starloom.plans.common import open_warehouse
from starloom.schema import SILVER_COLUMNS, SILVER_SCHEMA
from starloom.sources.tables import read_source

SILVER_TABLE = "silver"

# Silver over the source, as DuckDB SQL: brand up to the first hyphen, the
# second hyphen-separated token as the version, an unpadded date label and a
# NULL-safe revenue per unit.
SILVER_SQL = """
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name,
       string_split(model_id, '-')[1] AS car_brand,
       CASE WHEN len(string_split(model_id, '-')) >= 2 THEN string_split(model_id, '-')[2] END AS model_version,
       concat_ws('-', CAST(year AS VARCHAR), CAST(month AS VARCHAR), CAST(day AS VARCHAR)) AS date,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(units_sold AS DOUBLE), 0) AS rev_per_unit
FROM cars_data
"""


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows over the source, without writing them (for reports)."""
    return silver_rows(read_source(spark, tables_dir))


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from the whole source as bronze, replace the silver table
    and return it as read back."""
    wh = open_warehouse(spark, "build_silver")
    wh.replace(SILVER_TABLE, silver(spark, tables_dir))
    return wh.read(SILVER_TABLE, SILVER_SCHEMA)


def branch_units_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold under each branch name in each year.

    Branches sharing a name are pooled. Ordered by year (NULL first), units
    descending (NULL last), then name (NULL first). The aggregate runs
    partially on every task before the shuffle, so a hot branch costs no more
    than any other.
    """
    rows = read_source(spark, tables_dir).select("year", "branch_name", "units_sold")
    report = rows.groupBy("year", "branch_name").agg(F.sum("units_sold").alias("units_sold_per_year"))
    return report.orderBy(
        F.col("year").asc_nulls_first(),
        F.col("units_sold_per_year").desc_nulls_last(),
        F.col("branch_name").asc_nulls_first(),
    )


BRANCH_UNITS_PER_YEAR_SQL = """
SELECT year, branch_name, CAST(sum(units_sold) AS BIGINT) AS units_sold_per_year
FROM cars_data
GROUP BY year, branch_name
ORDER BY year ASC NULLS FIRST, units_sold_per_year DESC NULLS LAST, branch_name ASC NULLS FIRST
"""

PREVIEW_ROWS = 20


def preview_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable first twenty silver rows, ordered by every column.

    A top-k: each task keeps its own best twenty before one final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in SILVER_COLUMNS]
    return first_rows(silver(spark, tables_dir), PREVIEW_ROWS, order)


PREVIEW_SILVER_ROWS_SQL = (
    "SELECT * FROM (" + SILVER_SQL + ") ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_COLUMNS)
    + f" LIMIT {PREVIEW_ROWS}"
)
