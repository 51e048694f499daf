"""File ingest in any format, table registration, and ranged reads that
cover every row once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.common import open_warehouse
from starloom.plans.intake import balanced_cuts, day_counts, range_count, range_predicates
from starloom.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from starloom.session import new_work_dir
from starloom.sources.files import REASON, REJECTED_SCHEMA, ingest_files, read_files, rejected_name
from starloom.sources.tables import read_source


def test_csv_files_ingest_once_per_label_and_register(spark, sf0001):
    source = read_source(spark, sf0001).limit(500)
    folder = new_work_dir(spark, "csv-input")
    source.write.option("header", True).csv(folder)
    wh = open_warehouse(spark, "file-ingest")
    for _ in range(2):
        ingest_files(wh, "source", "run-1", [folder], "csv", {"header": "true"})
    ingest_files(wh, "source", "run-2", [folder], "csv", {"header": "true"})
    wh.register("source", SOURCE_SCHEMA)
    assert spark.sql("SELECT count(*) FROM source").first()[0] == 2 * source.count()


def test_columns_are_matched_by_header_and_bad_rows_set_aside(spark, tmp_path):
    # Made-up extracts: one with its columns in another order, one in capitals.
    (tmp_path / "a.csv").write_text("units_sold,branch_id,extra,revenue\n2,B1,x,10\nN/A,B2,x,20\n3,B3\n,B4,x,\n")
    (tmp_path / "b.csv").write_text("REVENUE,BRANCH_ID\n30,B5\n")
    paths, wh = [str(tmp_path / name) for name in ("a.csv", "b.csv")], open_warehouse(spark, "by-header")
    rows = ingest_files(wh, "source", "run-1", paths, "csv", {"header": "true"})
    found = sorted((r.branch_id, r.revenue, r.units_sold, r.date_id) for r in rows.collect())
    assert found == [("B1", 10, 2, None), ("B4", None, None, None), ("B5", 30, None, None)]
    rejected = {r.reason: r.line for r in wh.read(rejected_name("source"), REJECTED_SCHEMA).collect()}
    assert rejected["the line has another number of fields or can't be read"] == "3,B3"
    assert '"branch_id":"B2"' in rejected["units_sold is no bigint: N/A"]
    # The corrected file replaces the rows of both tables.
    (tmp_path / "c.csv").write_text("branch_id,units_sold\nB2,4\n")
    rows = ingest_files(wh, "source", "run-1", [str(tmp_path / "c.csv")], "csv", {"header": "true"})
    assert [(r.branch_id, r.units_sold) for r in rows.collect()] == [("B2", 4)]
    assert wh.read(rejected_name("source"), REJECTED_SCHEMA).isEmpty()
    with pytest.raises(ValueError, match="none of the columns"):
        read_files(spark, [str(tmp_path / "c.csv")], "csv", {"header": "true"}, T.StructType([T.StructField("other", T.StringType())]))


def test_other_formats_are_matched_by_name(spark, tmp_path):
    spark.createDataFrame([("5", "B1")], "units_sold string, branch_id string").write.parquet(str(tmp_path / "p"))
    (tmp_path / "j.json").write_text('{"branch_id": "B2", "units_sold": 6}\n{"branch_id": "B3", "units_sold": "many"}\n{"branch_id\n')
    for path, fmt, wanted, bad in (("p", "parquet", ("B1", 5), 0), ("j.json", "json", ("B2", 6), 2)):
        rows = read_files(spark, [str(tmp_path / path)], fmt).collect()
        assert [(r.branch_id, r.units_sold) for r in rows if r[REASON] is None] == [wanted]
        assert len(rows) == 1 + bad


def test_range_predicates_cover_every_row_once(spark, data_root):
    for folder in ("sf0.001", "odd"):
        source = read_source(spark, f"{data_root}/{folder}")
        predicates = range_predicates(balanced_cuts(day_counts(source), 5))
        assert len(predicates) >= 2 and predicates[-1] == "date_id IS NULL"
        parts = [source.where(p) for p in predicates]
        assert sum(p.count() for p in parts) == source.count()
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        key = F.sha2(F.to_json(F.struct(*SOURCE_COLUMNS)), 256)
        assert union.groupBy(key).count().exceptAll(source.groupBy(key).count()).isEmpty()


def test_path_query_reads_the_same_rows(spark, sf0001):
    from starloom.sources.tables import scan_path_sql, table_path

    by_path = scan_path_sql(spark, table_path(sf0001, "cars_data"), "count(*) AS n, sum(units_sold) AS units")
    direct = read_source(spark, sf0001).agg(F.count(F.lit(1)).alias("n"), F.sum("units_sold").alias("units"))
    assert by_path.collect() == direct.collect()


def test_ranges_are_even_and_grow_in_number_with_the_table():
    days = [(f"DT2024{m:02}{d:02}", 90 + d) for m in range(1, 13) for d in range(1, 29)]
    for times in (1, 1_000, 100_000):
        counts = [(day, n * times) for day, n in days]
        total = sum(n for _, n in counts)
        ranges = range_count(total)
        bounds = ["", *balanced_cuts(counts, ranges), "~"]
        sizes = [sum(n for day, n in counts if low <= day < high) for low, high in zip(bounds, bounds[1:], strict=False)]
        assert max(sizes) <= total / ranges + 2 * max(n for _, n in counts)
        assert len(sizes) >= min(ranges, len(days)) / 2
