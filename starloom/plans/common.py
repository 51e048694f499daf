"""Helpers shared by the jobs: opening a warehouse over an input folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.session import new_work_dir
from starloom.sources.tables import path_exists, table_path
from starloom.sources.warehouse import Warehouse

STORED_TABLES = ("load_watermark", "dim_model", "dim_branch", "dim_dealer", "dim_date", "fact_sales")


def open_warehouse(spark: SparkSession, purpose: str, tables_dir: str | None = None, adopt=STORED_TABLES) -> Warehouse:
    """A new warehouse under the shared folder, starting from the stored tables.

    The stored tables are adopted in place: they are read but never written.
    """
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    if tables_dir is not None:
        paths = {name: table_path(tables_dir, name) for name in adopt}
        wh.adopt_all({name: path for name, path in paths.items() if path_exists(spark, path)})
    return wh
