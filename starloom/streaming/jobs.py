"""Streaming jobs over the sales source and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import bounded_broadcast
from starloom.operators.silver import build_silver
from starloom.operators.watermark import advance_watermark
from starloom.plans import gold, landing
from starloom.plans.common import open_warehouse
from starloom.schema import DIMENSIONS, FACT_SALES, SOURCE_SCHEMA
from starloom.sources.landing import match_datasets
from starloom.sources.tables import LANDED_LINES_SCHEMA, SOURCE_DATASETS_SCHEMA, table_path
from starloom.sources.warehouse import Warehouse

# Most bytes of new files that one micro-batch takes. Its jobs, state commits
# and published tables cost much the same for one small file as for hundreds.
BATCH_BYTES = 4 * 1024**3

UNITS_TABLE = "branch_units_per_year"
VOLUME_TABLE = "landing_volume_per_hour"

UNITS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("units_sold_per_year", T.LongType()),
    ]
)
VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("files", T.LongType()),
    ]
)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream, ``files_per_batch`` new
    files per micro-batch or, by default, as many as ``BATCH_BYTES`` hold."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table of a folder, whether it is stored as
    one file or as a folder of files; a file stream needs a glob or folder."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def checkpoint_of(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_streams/{name}"


def run_until_caught_up(stream: DataFrame, checkpoint: str, publish, output_mode: str = "append") -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- units per branch name and year -------------------------------------------
def maintain_units_per_year(wh: Warehouse, source_path: str, files_per_batch: int | None = None) -> None:
    """Keep the yearly units report current over a stream of source files.

    The running sums live in the checkpointed state store, one row per
    (year, branch name); each micro-batch republishes the complete result.
    """
    spark = wh.spark
    stream = file_stream(spark, source_path, SOURCE_SCHEMA, files_per_batch)
    sums = stream.groupBy("year", "branch_name").agg(F.sum("units_sold").alias("units_sold_per_year"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(UNITS_TABLE, batch.select(*UNITS_SCHEMA.fieldNames()))

    run_until_caught_up(sums, checkpoint_of(wh, UNITS_TABLE), publish, "complete")


def streaming_branch_units_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly units report maintained over the source read as a stream,
    started twice to show the restart adds nothing."""
    wh = open_warehouse(spark, "streaming_branch_units_per_year")
    for _ in range(2):
        maintain_units_per_year(wh, stream_path(tables_dir, "cars_data"))
    return wh.read(UNITS_TABLE, UNITS_SCHEMA)


# -- landed files --------------------------------------------------------------
def ingest_landing_stream(wh: Warehouse, landing_path: str, datasets_path: str, files_per_batch: int | None = None) -> None:
    """Ingest landed lines as their files arrive.

    Each micro-batch goes through the batch ingest. The lines of a delivery
    may be spread over micro-batches; a replayed line replaces itself, and a
    later delivery of a path replaces the rows of earlier ones.
    """
    stream = file_stream(wh.spark, landing_path, LANDED_LINES_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        datasets = batch.sparkSession.read.schema(SOURCE_DATASETS_SCHEMA).parquet(datasets_path)
        # Kept, because finding new deliveries reads the lines more than once.
        lines = batch.persist()
        landing.ingest_new_deliveries(wh, lines, datasets, continued=True)
        lines.unpersist()

    run_until_caught_up(stream, checkpoint_of(wh, "landed_files"), publish)


def stream_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files ingested as a stream; returns the ingested rows."""
    wh = open_warehouse(spark, "stream_landed_files")
    for _ in range(2):
        ingest_landing_stream(wh, stream_path(tables_dir, "landed_lines"), table_path(tables_dir, "source_datasets"))
    return landing.ingested_rows(wh)


# -- star load -----------------------------------------------------------------
def load_star_stream(wh: Warehouse, source_path: str, files_per_batch: int | None = None) -> None:
    """Load the star from source files arriving in any order.

    Each micro-batch is kept as a bronze part of its own. The days it touches
    are then loaded again from all of bronze, so it does not matter how a day
    is spread over files, and a replayed micro-batch changes nothing. Member
    names also come from all of bronze: a late file can't bring back an older
    one. Rows without a date_id are never loaded.
    """
    stream = file_stream(wh.spark, source_path, SOURCE_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        part = f"stream-{batch_id:09d}"
        wh.replace_part(gold.BRONZE_TABLE, part, batch.where(F.col("date_id").isNotNull()))
        new_days = wh.read(gold.BRONZE_TABLE, SOURCE_SCHEMA, parts=[part]).select("date_id").distinct().persist()
        high = new_days.agg(F.max("date_id")).first()[0]
        if high is None:
            return
        bronze = wh.read(gold.BRONZE_TABLE, SOURCE_SCHEMA)
        gold.load_dimensions(wh, build_silver(bronze), DIMENSIONS)
        # Broadcast, so that bronze is not shuffled to find the rows of few days.
        touched = bronze.join(bounded_broadcast(new_days), "date_id", "left_semi").select(*SOURCE_SCHEMA.fieldNames())
        gold.load_fact(wh, build_silver(touched))
        new_days.unpersist()
        advance_watermark(wh, max(high, gold.current_low(wh) or high))

    run_until_caught_up(stream, checkpoint_of(wh, "star"), publish)


def streaming_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star loaded from the source read as a stream into an empty
    warehouse; the fact with keys turned back into natural ids."""
    wh = open_warehouse(spark, "streaming_star_load")
    load_star_stream(wh, stream_path(tables_dir, "cars_data"))
    return gold.fact_with_natural_ids(wh, FACT_SALES)


# -- landing volume per hour ----------------------------------------------------
def maintain_landing_volume(wh: Warehouse, landing_path: str, datasets_path: str, files_per_batch: int | None = None) -> None:
    """Lines and files landed per dataset per UTC hour, kept current.

    The state holds one count per (hour, file), which no watermark expires,
    so a late line still counts. Each micro-batch folds the complete state
    into per-dataset hours: the dataset match runs once per file, not per line.
    """
    stream = file_stream(wh.spark, landing_path, LANDED_LINES_SCHEMA, files_per_batch)
    per_file = stream.groupBy(F.window("landed_at", "1 hour").start.alias("window_start"), "file_path").agg(
        F.count(F.lit(1)).alias("lines")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        datasets = batch.sparkSession.read.schema(SOURCE_DATASETS_SCHEMA).parquet(datasets_path)
        # Kept, because the match reads the counts more than once.
        counts = batch.persist()
        matched = match_datasets(counts, datasets)
        volume = matched.groupBy("dataset_id", "window_start").agg(
            F.sum("lines").cast("bigint").alias("lines"), F.countDistinct("file_path").alias("files")
        )
        wh.replace(VOLUME_TABLE, volume)
        counts.unpersist()

    run_until_caught_up(per_file, checkpoint_of(wh, VOLUME_TABLE), publish, "complete")


def landing_volume_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = open_warehouse(spark, "landing_volume_per_hour")
    maintain_landing_volume(wh, stream_path(tables_dir, "landed_lines"), table_path(tables_dir, "source_datasets"))
    return wh.read(VOLUME_TABLE, VOLUME_SCHEMA)


# Loading every micro-batch into an empty warehouse gives the star of one
# full load; surrogate values may differ, natural ids may not.
STREAMING_STAR_LOAD_SQL = gold.natural_ids_sql("CAST(NULL AS VARCHAR)", empty_warehouse=True)

LANDING_VOLUME_PER_HOUR_SQL = """
WITH d AS (
  SELECT f.file_path, arg_max(s.dataset_id, length(s.path_prefix)) AS dataset_id
  FROM (SELECT DISTINCT file_path FROM landed_lines) f
  LEFT JOIN source_datasets s ON starts_with(f.file_path, s.path_prefix)
  GROUP BY f.file_path)
SELECT d.dataset_id, date_trunc('hour', l.landed_at) AS window_start, count(*) AS lines,
       count(DISTINCT l.file_path) AS files
FROM landed_lines l JOIN d ON l.file_path = d.file_path
GROUP BY d.dataset_id, date_trunc('hour', l.landed_at)
"""
