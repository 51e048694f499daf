"""Landing-area jobs: ingesting extract files into source rows, auditing each
delivery, and measuring how late sales arrive.

The ingested table is stored in parts named by the folder of each file
(``landing/<dataset>/yyyy/mm/dd``), so a run rewrites only the folders it
received files for, and a file delivered again lands in the same part as
its first delivery, where it replaces that delivery's rows. The first run is
stored whole, because it may bring thousands of folders with few rows each;
folders rewritten later hide their rows in it. The quarantine
and the list of loaded deliveries are small and kept in one part per
dataset. All three are published together in one commit, so a rerun never
loads a delivery twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import date_from_id
from starloom.operators.joins import bounded_broadcast
from starloom.plans.common import STORED_TABLES, open_warehouse
from starloom.plans.gold import LoadReport, run_increment
from starloom.schema import FACT_SALES, FOLDER_SQL, INGESTED_TABLE, PART_EXPRESSIONS, SOURCE_COLUMNS, SOURCE_SCHEMA
from starloom.sources.landing import (
    ACCEPTED,
    BLANK,
    DELIVERY,
    REJECTED,
    dataset_delimiters,
    latest_deliveries,
    match_datasets,
    spread_lines,
    parse_lines,
    superseded_flags,
)
from starloom.sources.tables import read_table
from starloom.sources.warehouse import WHOLE, Warehouse

QUARANTINE_TABLE = "landed_quarantine"
DELIVERIES_TABLE = "landed_deliveries"
FOLDER = "_folder"

INGESTED_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields + [T.StructField("file_path", T.StringType()), T.StructField("line_number", T.LongType())]
)
INGESTED_COLUMNS = tuple(INGESTED_SCHEMA.fieldNames())
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
DATASET_PART = "_dataset"


def accepted_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parsed lines of the latest delivery of each path of an enabled dataset."""
    matched = match_datasets(spread_lines(lines), datasets).where(F.col("enabled"))
    return parse_lines(latest_deliveries(matched), dataset_delimiters(datasets))


def ingest_new_deliveries(wh: Warehouse, lines: DataFrame, datasets: DataFrame, continued: bool = False, table: str = INGESTED_TABLE) -> list[str]:
    """Load every delivery of ``lines`` newer than what the warehouse holds
    into ``table``, beside whatever else that table holds.

    Only the latest delivery of each path counts, and one already loaded (or
    older than one loaded) is skipped. With ``continued``, a delivery may come
    in several calls: further lines of the one already loaded are added, and a
    line that comes again replaces itself. Returns the folders rewritten.
    """
    matched = match_datasets(spread_lines(lines), datasets).where(F.col("enabled"))
    latest = latest_deliveries(matched)
    loaded = wh.read(DELIVERIES_TABLE, DELIVERIES_SCHEMA).groupBy("file_path").agg(
        F.max("landed_at").alias("_loaded_at")
    )
    # Broadcast, so that the lines are not shuffled to look up their file.
    fresh = latest.join(bounded_broadcast(loaded), "file_path", "left").where(
        F.col("_loaded_at").isNull()
        | (F.col("landed_at") > F.col("_loaded_at"))
        | (F.lit(continued) & (F.col("landed_at") == F.col("_loaded_at")))
    )
    fresh = fresh.withColumn("_goes_on", F.coalesce(F.col("landed_at") == F.col("_loaded_at"), F.lit(False))).drop("_loaded_at")
    parsed = parse_lines(fresh, dataset_delimiters(datasets)).withColumn(FOLDER, F.expr(FOLDER_SQL))
    parsed = parsed.checkpoint(eager=True)
    # One row per file: all that is known by file is read from here, not from the lines.
    files = parsed.select(FOLDER, *DELIVERIES_SCHEMA.fieldNames(), "_goes_on").distinct().checkpoint(eager=True)
    touched = files.select(FOLDER, "dataset_id").distinct().collect()
    if not touched:
        return []
    folders = sorted({r[FOLDER] for r in touched})
    dataset_parts = sorted({r["dataset_id"] for r in touched})
    new_paths = files.where(~F.col("_goes_on")).select("file_path")
    more_files = files.where("_goes_on").select("file_path")
    more_lines = parsed.where("_goes_on").select("file_path", "line_number").distinct()

    def merged(table: str, schema: T.StructType, new_rows: DataFrame, part: str, parts: list[str], part_of) -> DataFrame:
        rows = new_rows.select(*schema.fieldNames())
        if wh.exists(table):
            stored = wh.read_parts(table, schema, parts).join(bounded_broadcast(new_paths), "file_path", "left_anti")
            if continued:
                # Deliveries are listed by path, all else by line.
                again = more_lines if "line_number" in schema.fieldNames() else more_files
                stored = stored.join(again, again.columns, "left_anti")
            rows = stored.select(*schema.fieldNames()).unionByName(rows)
        return rows.withColumn(part, part_of).repartition(part)

    accepted = parsed.where(F.col("kind") == ACCEPTED)
    rejected = parsed.where(F.col("kind") == REJECTED)
    by_dataset = F.col("dataset_id")
    if table in PART_EXPRESSIONS and not wh.exists(table):
        records = [(table, WHOLE, *wh.stage(table, accepted.select(*INGESTED_COLUMNS)))]
    else:
        # A touched part left with no rows is retired in the same commit.
        records = wh.stage_parts(
            table, merged(table, INGESTED_SCHEMA, accepted, FOLDER, folders, F.expr(FOLDER_SQL)), FOLDER, folders
        )
    records += wh.stage_parts(
        QUARANTINE_TABLE,
        merged(QUARANTINE_TABLE, QUARANTINE_SCHEMA, rejected, DATASET_PART, dataset_parts, by_dataset),
        DATASET_PART,
        dataset_parts,
    )
    records += wh.stage_parts(
        DELIVERIES_TABLE,
        merged(DELIVERIES_TABLE, DELIVERIES_SCHEMA, files, DATASET_PART, dataset_parts, by_dataset),
        DATASET_PART,
        dataset_parts,
    )
    wh.commit(records)
    return folders


def ingested_rows(wh: Warehouse) -> DataFrame:
    return wh.read(INGESTED_TABLE, INGESTED_SCHEMA)


def quarantined_lines(wh: Warehouse) -> DataFrame:
    return wh.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA)


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landed delivery into source rows; returns the accepted rows
    as stored, each with its file path and line number."""
    wh = open_warehouse(spark, "ingest_landed_files")
    ingest_new_deliveries(wh, read_table(spark, tables_dir, "landed_lines"), read_table(spark, tables_dir, "source_datasets"))
    return ingested_rows(wh)


SOURCE_TABLE = "cars_data"


def load_landed(wh: Warehouse, lines: DataFrame, datasets: DataFrame) -> LoadReport:
    """Append new deliveries to the warehouse's source table, then load the
    star from it.

    The rows and the list of deliveries are published in one commit, so rows
    are appended once however often a load is stopped and rerun. Rows at or
    below the watermark, or without a ``date_id``, stay in the source table.
    """
    ingest_new_deliveries(wh, lines, datasets, table=SOURCE_TABLE)
    return run_increment(wh, wh.read(SOURCE_TABLE, SOURCE_SCHEMA))


def load_landed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry landed extract files into the source table and on into the star;
    returns the fact afterwards."""
    wh = open_warehouse(spark, "load_landed_sales", tables_dir, adopt=(*STORED_TABLES, SOURCE_TABLE))
    load_landed(wh, read_table(spark, tables_dir, "landed_lines"), read_table(spark, tables_dir, "source_datasets"))
    return wh.read(FACT_SALES.table, FACT_SALES.schema)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: its dataset, line counts by kind, and whether a later
    delivery of the same path supersedes it.

    Every line is classified in one pass and counted per delivery with a
    partial aggregate, so one huge file is split over many tasks.
    """
    lines = read_table(spark, tables_dir, "landed_lines")
    datasets = read_table(spark, tables_dir, "source_datasets")
    parsed = parse_lines(match_datasets(spread_lines(lines), datasets), dataset_delimiters(datasets))
    known = F.max(F.col("dataset_id").isNotNull())
    counts = parsed.groupBy(*DELIVERY).agg(
        F.max("dataset_id").alias("dataset_id"),
        F.max("enabled").alias("enabled"),
        F.count(F.lit(1)).alias("total_lines"),
        F.when(F.max("has_header"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("header_lines"),
        F.count(F.when(F.col("kind") == BLANK, 1)).alias("blank_lines"),
        F.when(known, F.count(F.when(F.col("kind") == ACCEPTED, 1))).alias("accepted_lines"),
        F.when(known, F.count(F.when(F.col("kind") == REJECTED, 1))).alias("rejected_lines"),
    )
    return counts.join(superseded_flags(lines), list(DELIVERY)).select(
        "file_path",
        "landed_at",
        "dataset_id",
        "enabled",
        "total_lines",
        "header_lines",
        "blank_lines",
        "accepted_lines",
        "rejected_lines",
        "superseded",
    )


LATE_AFTER_DAYS = 7


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals_by_dataset(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Days between sale day and landing per dataset: rows, late rows, the
    worst and the mean lateness, over accepted rows with a real sale day.

    The lateness is NULL for lines not counted and the aggregates skip NULLs,
    so no row filter follows the parse: a filter would be pushed below it and
    copy the whole parse expression into the filter.
    """
    parsed = accepted_lines(read_table(spark, tables_dir, "landed_lines"), read_table(spark, tables_dir, "source_datasets"))
    lateness = F.datediff(utc_date(F.col("landed_at")), date_from_id("date_id"))
    late = parsed.select("dataset_id", F.when(F.col("kind") == ACCEPTED, lateness).alias("_late"))
    per_dataset = late.groupBy("dataset_id").agg(
        F.count("_late").alias("accepted_rows"),
        F.count(F.when(F.col("_late") > late_after_days, 1)).alias("late_rows"),
        F.max("_late").cast("int").alias("max_lateness_days"),
        F.avg("_late").cast("double").alias("avg_lateness_days"),
    )
    return per_dataset.where(F.col("accepted_rows") > 0)


__all__ = [
    "INGESTED_COLUMNS",
    "SOURCE_COLUMNS",
    "accepted_lines",
    "ingest_new_deliveries",
    "ingested_rows",
    "quarantined_lines",
]
