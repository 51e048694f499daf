"""Reading the input tables of a warehouse folder.

Every reader passes an explicit schema, so Spark reads no footers to infer one
and column pruning reaches the scan (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.schema import FACT_SALES, SOURCE_SCHEMA, WATERMARK_SCHEMA, DIMENSIONS

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SOURCE_DATASETS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("path_prefix", T.StringType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("has_header", T.BooleanType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("enabled", T.BooleanType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "cars_data": SOURCE_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "source_datasets": SOURCE_DATASETS_SCHEMA,
    "load_watermark": WATERMARK_SCHEMA,
    FACT_SALES.table: FACT_SALES.schema,
    **{d.table: d.schema for d in DIMENSIONS},
}


def table_path(tables_dir: str, name: str) -> str:
    """Where a table of an input folder lives: ``<folder>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, with a fixed schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of an input folder with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name))


def read_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales source table ``cars_data``."""
    return read_table(spark, tables_dir, "cars_data")


def scan_path_sql(spark: SparkSession, path: str, columns: str = "*") -> DataFrame:
    """Query Parquet files in SQL without registering a table."""
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {columns} FROM parquet.`{escaped}`")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list Parquet data at ``path`` (no data is read).
    Any other failure than a missing path is raised."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.schema("x string").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
