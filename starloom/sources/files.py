"""Ingesting extract files of any format Spark reads into a warehouse table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schema import SOURCE_SCHEMA
from starloom.sources.warehouse import Warehouse, folder_name

LINE, REASON = "_line", "_reason"
REJECTED_SCHEMA = T.StructType([T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def _load(spark: SparkSession, path: str, fmt: str, options: dict[str, str], schema: T.StructType) -> DataFrame:
    """The files of one path with their own column names. Text formats are read
    as strings, so that no value is lost, and keep lines that don't parse."""
    reader = spark.read.format(fmt).options(**options)
    if fmt not in ("csv", "json"):
        return reader.load(path).withColumn(LINE, F.lit(None).cast("string"))
    has_header = fmt == "csv" and options.get("header", "false").lower() == "true"
    names = reader.load(path).columns if has_header else schema.names  # looks at one header
    strings = T.StructType([T.StructField(name, T.StringType()) for name in [*names, LINE]])
    # Files whose header differs from the first one's stop the read instead of
    # landing in the wrong columns.
    checked = {"columnNameOfCorruptRecord": LINE, "columnPruning": "false", **({"enforceSchema": "false"} if has_header else {})}
    return reader.options(**checked).schema(strings).load(path)


def read_files(
    spark: SparkSession, paths: list[str], fmt: str, options: dict[str, str] | None = None, schema: T.StructType = SOURCE_SCHEMA
) -> DataFrame:
    """Rows of some files in the columns of ``schema``, with two more: the line
    (if it didn't parse) and the reason why a row can't be taken, if any.

    Columns are matched by name, whatever their order and case, where the files
    name them, and by position in CSV files without a header. Missing columns
    are NULL and others are left out. Each path may have a layout of its own;
    the files under one path share one.
    """
    frames = []
    for path in paths:
        df = _load(spark, path, fmt, options or {}, schema)
        own = {name.lower(): name for name in df.columns}
        if not own.keys() & {name.lower() for name in schema.names}:
            raise ValueError(f"{path} has none of the columns {', '.join(schema.names)}")
        columns, reason = [], F.when(F.col(LINE).isNotNull(), "the line has another number of fields or can't be read")
        for field in schema.fields:
            value: Column = F.col(f"`{own[field.name.lower()]}`") if field.name.lower() in own else F.lit(None)
            typed = value.try_cast(field.dataType)
            columns.append(typed.alias(field.name))
            reason = reason.when(value.isNotNull() & typed.isNull(), F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), value.cast("string")))
        frames.append(df.select(*columns, LINE, reason.alias(REASON)))
    rows = frames[0]
    for df in frames[1:]:
        rows = rows.unionByName(df)
    return rows


def ingest_files(
    wh: Warehouse,
    table: str,
    label: str,
    paths: list[str],
    fmt: str,
    options: dict[str, str] | None = None,
    schema: T.StructType = SOURCE_SCHEMA,
) -> DataFrame:
    """Add the rows of ``paths`` to ``table`` as the part named ``label``.

    Each ingest run is its own part, so other runs stay untouched and a
    retry with the same label replaces its own rows instead of adding them
    twice. Rows that can't be taken go to ``<table>_rejected`` with the reason,
    in the same commit. Returns the table as stored afterwards.
    """
    rows, seen = read_files(wh.spark, paths, fmt, options, schema), Observation()
    rejected_table, part = rejected_name(table), f"part={folder_name(label)}"
    taken = rows.observe(seen, F.count(REASON).alias("rejected")).where(F.col(REASON).isNull())
    records = [(table, label, *wh.stage(table, taken.select(*schema.names), sub=part))]
    if seen.get["rejected"]:  # a second pass over the files, only where it is needed
        line = F.coalesce(F.col(LINE), F.to_json(F.struct(*schema.names)))
        rejected = rows.where(F.col(REASON).isNotNull()).select(line.alias("line"), F.col(REASON).alias("reason"))
        records.append((rejected_table, label, *wh.stage(rejected_table, rejected, sub=part)))
    elif label in wh.parts(rejected_table):
        records.append((rejected_table, label, wh.next_version(rejected_table), None))
    wh.commit(records)
    return wh.read(table, schema)


def rejected_name(table: str) -> str:
    """Where the rejected rows of a table are kept."""
    return f"{table}_rejected"
