"""Streaming jobs over several files and restarts equal their batch results."""

from __future__ import annotations

import collections

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans import landing, silver
from starloom.plans.common import open_warehouse
from starloom.session import new_work_dir
from starloom.sources.tables import read_table, table_path
from starloom.streaming import jobs


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def split_into_files(spark, df, order_column, pieces, whole=None):
    """Write ``df`` as several files, one after another in ``order_column``
    order, so a file stream sees them arrive in that order. Rows equal in the
    ``whole`` columns stay in one file."""
    folder = new_work_dir(spark, "stream-input")
    if whole:
        units = df.select(*whole).distinct().withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_column)))
        ranked = df.join(units, list(whole))
    else:
        ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_column)))
    for piece in range(1, pieces + 1):
        ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_yearly_units_over_several_micro_batches_and_a_restart(spark, sf0001):
    source = read_table(spark, sf0001, "cars_data")
    folder = split_into_files(spark, source, F.col("date_id").asc_nulls_first(), 3)
    wh = open_warehouse(spark, "stream-units")
    jobs.maintain_units_per_year(wh, folder, files_per_batch=1)
    jobs.maintain_units_per_year(wh, folder, files_per_batch=1)
    assert rows(wh.read(jobs.UNITS_TABLE, jobs.UNITS_SCHEMA)) == rows(silver.branch_units_per_year(spark, sf0001))


def test_landed_files_stream_equals_the_batch_ingest(spark, sf0001):
    lines = read_table(spark, sf0001, "landed_lines")
    folder = split_into_files(spark, lines, F.col("landed_at"), 3, whole=("file_path", "landed_at"))
    wh = open_warehouse(spark, "stream-landing")
    datasets = table_path(sf0001, "source_datasets")
    jobs.ingest_landing_stream(wh, folder, datasets, files_per_batch=1)
    jobs.ingest_landing_stream(wh, folder, datasets, files_per_batch=1)
    assert rows(landing.ingested_rows(wh)) == rows(landing.ingest_landed_files(spark, sf0001))


def in_stored_order(spark, df, pieces):
    """The rows cut into files in stored order, so that files end in the
    middle of a day or a delivery."""
    return split_into_files(spark, df.coalesce(1).withColumn("_order", F.monotonically_increasing_id()), F.col("_order"), pieces)


def test_landed_deliveries_cut_across_files(spark, sf0001):
    folder = in_stored_order(spark, read_table(spark, sf0001, "landed_lines"), 3)
    wh = open_warehouse(spark, "stream-landing-cut")
    for _ in range(2):
        jobs.ingest_landing_stream(wh, folder, table_path(sf0001, "source_datasets"), files_per_batch=1)
    assert rows(landing.ingested_rows(wh)) == rows(landing.ingest_landed_files(spark, sf0001))


def micro_batches(spark, wh, name):
    """How many micro-batches a stream has committed."""
    return spark.read.text(f"{jobs.checkpoint_of(wh, name)}/commits/*").select("_metadata.file_path").distinct().count()


def test_small_source_files_share_a_micro_batch(spark, sf0001):
    source = read_table(spark, sf0001, "cars_data")
    folder = split_into_files(spark, source, F.col("date_id"), 3)
    wh = open_warehouse(spark, "stream-units-together")
    jobs.maintain_units_per_year(wh, folder)
    assert micro_batches(spark, wh, jobs.UNITS_TABLE) == 1
    assert rows(wh.read(jobs.UNITS_TABLE, jobs.UNITS_SCHEMA)) == rows(silver.branch_units_per_year(spark, sf0001))


def test_small_landed_files_share_a_micro_batch(spark, sf0001):
    folder = in_stored_order(spark, read_table(spark, sf0001, "landed_lines"), 3)
    wh = open_warehouse(spark, "stream-volume-together")
    jobs.maintain_landing_volume(wh, folder, table_path(sf0001, "source_datasets"))
    assert micro_batches(spark, wh, jobs.VOLUME_TABLE) == 1
    assert rows(wh.read(jobs.VOLUME_TABLE, jobs.VOLUME_SCHEMA)) == rows(jobs.landing_volume_per_hour(spark, sf0001))


def test_landed_deliveries_of_small_files_share_a_micro_batch(spark, sf0001):
    folder = in_stored_order(spark, read_table(spark, sf0001, "landed_lines"), 3)
    wh = open_warehouse(spark, "stream-landing-together")
    jobs.ingest_landing_stream(wh, folder, table_path(sf0001, "source_datasets"))
    assert micro_batches(spark, wh, "landed_files") == 1
    assert rows(landing.ingested_rows(wh)) == rows(landing.ingest_landed_files(spark, sf0001))
