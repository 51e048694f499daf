"""Undo loads: return the whole star to its state after an earlier load.

Each load publishes its tables one after another and the watermark last, and
the warehouse keeps every earlier version. Going back means publishing the
versions of one moment again, all in one commit, so no reader sees a fact and
dimensions of different loads. The next incremental load starts from the
restored watermark and brings the undone rows in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.watermark import WATERMARK_TABLE
from starloom.plans.common import open_warehouse
from starloom.plans.gold import LOAD_FACT_SALES_SQL, run_increment
from starloom.schema import DIMENSIONS, FACT_SALES
from starloom.sources.tables import read_source
from starloom.sources.warehouse import Warehouse

STAR_TABLES = [*(d.table for d in DIMENSIONS), FACT_SALES.table, WATERMARK_TABLE]
FIRST_LOAD_TO = "DT20240930"


def restore_star(wh: Warehouse, moment: int) -> list[str]:
    """Return the dimensions, the fact and the watermark to their state at a
    moment, such as ``wh.last_change()`` gave after a good load. Returns the
    tables that had changed since."""
    return wh.restore(STAR_TABLES, moment)


def restore_earlier_load(spark: SparkSession, tables_dir: str, first_high: str = FIRST_LOAD_TO) -> DataFrame:
    """Load up to ``first_high``, load the rest, then undo the second load;
    returns the fact afterwards."""
    wh = open_warehouse(spark, "restore_earlier_load", tables_dir)
    source = read_source(spark, tables_dir)
    run_increment(wh, source, high=first_high)
    moment = wh.last_change()
    run_increment(wh, source)
    if moment is not None:
        restore_star(wh, moment)
    return wh.read(FACT_SALES.table, FACT_SALES.schema)


RESTORE_EARLIER_LOAD_SQL = f"""
WITH cars_data AS (SELECT * FROM main.cars_data WHERE date_id <= '{FIRST_LOAD_TO}')
SELECT * FROM ({LOAD_FACT_SALES_SQL})
"""
