"""Landed-line parsing against a plain character-by-character parser."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans import landing
from starloom.plans.common import open_warehouse
from starloom.schema import SOURCE_COLUMNS
from starloom.sources.landing import ACCEPTED, BLANK, HEADER, REJECTED, match_datasets, parse_lines
from starloom.sources.tables import LANDED_LINES_SCHEMA, SOURCE_DATASETS_SCHEMA

INT_LIMITS = {"revenue": 2**63, "units_sold": 2**63, "day": 2**31, "month": 2**31, "year": 2**31}
LENGTH_LIMITS = {"branch_id": 200, "dealer_id": 200, "model_id": 200, "date_id": 200, "branch_name": 2000, "dealer_name": 2000}


def split_quoted(text: str, delimiter: str) -> list[str]:
    """RFC 4180 splitting: a quote opens a quoted field only at its start."""
    fields, field, quoted, at_start, i = [], [], False, True, 0
    while i < len(text):
        c = text[i]
        if quoted:
            if c == '"' and text[i + 1 : i + 2] == '"':
                field.append('"')
                i += 1
            elif c == '"':
                quoted = False
            else:
                field.append(c)
        elif c == delimiter:
            fields.append("".join(field))
            field, at_start = [], True
            i += 1
            continue
        elif c == '"' and at_start:
            quoted = True
        else:
            field.append(c)
        at_start = False
        i += 1
    fields.append("".join(field))
    return fields


def expected_rows(lines, datasets):
    latest = {}
    for line in lines:
        latest[line["file_path"]] = max(latest.get(line["file_path"], line["landed_at"]), line["landed_at"])
    out = collections.Counter()
    for line in lines:
        matches = [d for d in datasets if line["file_path"].startswith(d["path_prefix"])]
        if not matches:
            continue
        ds = max(matches, key=lambda d: len(d["path_prefix"]))
        if not ds["enabled"] or line["landed_at"] != latest[line["file_path"]]:
            continue
        text = line["line"].removeprefix("﻿")
        text = text[:-1] if text.endswith("\r") else text
        if (ds["has_header"] and line["line_number"] == 1) or text == "":
            continue
        fields = split_quoted(text, ds["delimiter"])
        if len(fields) != len(ds["columns"]):
            continue
        row, ok = {}, True
        for name, value in zip(ds["columns"], fields):
            if name not in SOURCE_COLUMNS:
                continue
            value = None if value == "" else value
            if value is not None and name in INT_LIMITS:
                limit = INT_LIMITS[name]
                if not re.fullmatch(r"[+-]?[0-9]+", value) or not -limit <= int(value) < limit:
                    ok = False
                    break
                value = int(value)
            elif value is not None and len(value) > LENGTH_LIMITS.get(name, 10**9):
                ok = False
                break
            row[name] = value
        if ok:
            out[tuple(row.get(c) for c in SOURCE_COLUMNS) + (line["file_path"], line["line_number"])] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_a_plain_parser(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = pq.read_table(f"{tables}/landed_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{tables}/source_datasets.parquet").to_pylist()
    got = collections.Counter(tuple(r) for r in landing.ingest_landed_files(spark, tables).collect())
    assert got == expected_rows(lines, datasets)


def made_up_lines(spark):
    # Made-up extract lines covering each rule: BOM, CR, header, blank,
    # quoted delimiter and quote, short line, bad number, oversized id.
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    header = "branch_id,dealer_id,model_id,revenue,units_sold,date_id,day,month,year,branch_name,dealer_name"
    rows = [
        ("in/a.csv", 1, "﻿" + header, t),
        ("in/a.csv", 2, 'B1,D1,M-1,10,2,DT20240101,1,1,2024,"North, ""Old"" Town",Acme\r', t),
        ("in/a.csv", 3, "", t),
        ("in/a.csv", 4, "B1,D1,M-1,N/A,2,DT20240101,1,1,2024,North,Acme", t),
        ("in/a.csv", 5, "B1,D1,M-1,10,2,DT20240101", t),
        ("in/a.csv", 6, "B1,,M-1,+7,-1,DT20240101,1,1,2024, North ,", t),
        ("in/a.csv", 7, "X" * 201 + ",D1,M-1,10,2,DT20240101,1,1,2024,North,Acme", t),
        ("in/a.csv", 8, "B1,D1,M-1,99999999999999999999,2,DT20240101,1,1,2024,North,Acme", t),
        ("other/b.csv", 1, "whatever", t),
    ]
    settings = [("a", "in/", ",", True, header.split(","), True)]
    return spark.createDataFrame(rows, LANDED_LINES_SCHEMA), spark.createDataFrame(settings, SOURCE_DATASETS_SCHEMA)


def test_line_kinds_and_values(spark):
    lines, datasets = made_up_lines(spark)
    parsed = {r["line_number"]: r for r in parse_lines(match_datasets(lines, datasets).where(F.col("file_path") == "in/a.csv"), [","]).collect()}
    assert parsed[1]["kind"] == HEADER
    assert parsed[2]["kind"] == ACCEPTED and parsed[2]["branch_name"] == 'North, "Old" Town' and parsed[2]["dealer_name"] == "Acme"
    assert parsed[3]["kind"] == BLANK
    assert parsed[4]["kind"] == REJECTED and "revenue" in parsed[4]["reason"]
    assert parsed[5]["kind"] == REJECTED and parsed[5]["reason"] == "field count"
    row6 = parsed[6]
    assert row6["kind"] == ACCEPTED and row6["dealer_id"] is None and row6["revenue"] == 7 and row6["units_sold"] == -1
    assert row6["branch_name"] == " North " and row6["dealer_name"] is None
    assert parsed[7]["kind"] == REJECTED and "branch_id" in parsed[7]["reason"]
    assert parsed[8]["kind"] == REJECTED and "revenue" in parsed[8]["reason"]


def test_a_later_delivery_replaces_the_earlier_and_a_rerun_loads_nothing(spark):
    lines, datasets = made_up_lines(spark)
    wh = open_warehouse(spark, "redelivery")
    assert landing.ingest_new_deliveries(wh, lines, datasets) == ["in"]
    assert landing.ingest_new_deliveries(wh, lines, datasets) == []
    later = lines.where(F.col("line_number") <= 2).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
    landing.ingest_new_deliveries(wh, lines.unionByName(later), datasets)
    rows = landing.ingested_rows(wh).collect()
    assert [(r["file_path"], r["line_number"]) for r in rows] == [("in/a.csv", 2)]
    assert landing.quarantined_lines(wh).count() == 0


def classify(line, ds):
    """header, blank, accepted or rejected, by the rules of the ingest."""
    text = line["line"].removeprefix("﻿")
    text = text[:-1] if text.endswith("\r") else text
    if ds["has_header"] and line["line_number"] == 1:
        return "header", None
    if text == "":
        return "blank", None
    fields = split_quoted(text, ds["delimiter"])
    if len(fields) != len(ds["columns"]):
        return "rejected", None
    row = {}
    for name, value in zip(ds["columns"], fields):
        if name not in SOURCE_COLUMNS:
            continue
        value = None if value == "" else value
        if value is not None and name in INT_LIMITS:
            if not re.fullmatch(r"[+-]?[0-9]+", value) or not -INT_LIMITS[name] <= int(value) < INT_LIMITS[name]:
                return "rejected", None
            value = int(value)
        elif value is not None and len(value) > LENGTH_LIMITS.get(name, 10**9):
            return "rejected", None
        row[name] = value
    return "accepted", row


def dataset_of(path, datasets):
    matches = [d for d in datasets if path.startswith(d["path_prefix"])]
    return max(matches, key=lambda d: len(d["path_prefix"])) if matches else None


def test_delivery_audit_matches_a_plain_count(spark, sf0001):
    lines = pq.read_table(f"{sf0001}/landed_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{sf0001}/source_datasets.parquet").to_pylist()
    expected = {}
    latest = collections.defaultdict(lambda: dt.datetime.min.replace(tzinfo=dt.timezone.utc))
    for line in lines:
        latest[line["file_path"]] = max(latest[line["file_path"]], line["landed_at"])
    for line in lines:
        key = (line["file_path"], line["landed_at"])
        ds = dataset_of(line["file_path"], datasets)
        e = expected.setdefault(key, {"total": 0, "blank": 0, "accepted": 0, "rejected": 0, "ds": ds})
        e["total"] += 1
        if ds is None:
            text = line["line"].removeprefix("﻿")
            e["blank"] += (text[:-1] if text.endswith("\r") else text) == ""
            continue
        kind, _ = classify(line, ds)
        if kind in e:
            e[kind] += 1
    got = {(r["file_path"], r["landed_at"].replace(tzinfo=dt.timezone.utc)): r for r in landing.landing_file_audit(spark, sf0001).collect()}
    assert len(got) == len(expected)
    for (path, landed), e in expected.items():
        r = got[(path, landed.astimezone(dt.timezone.utc))]
        ds = e["ds"]
        assert r["dataset_id"] == (ds and ds["dataset_id"])
        assert r["total_lines"] == e["total"] and r["blank_lines"] == e["blank"]
        assert r["header_lines"] == (1 if ds and ds["has_header"] else 0)
        assert (r["accepted_lines"], r["rejected_lines"]) == ((e["accepted"], e["rejected"]) if ds else (None, None))
        assert r["superseded"] == (landed < latest[path])


def test_lateness_matches_a_plain_computation(spark, sf0001):
    lines = pq.read_table(f"{sf0001}/landed_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{sf0001}/source_datasets.parquet").to_pylist()
    latest = {}
    for line in lines:
        latest[line["file_path"]] = max(latest.get(line["file_path"], line["landed_at"]), line["landed_at"])
    per = collections.defaultdict(list)
    for line in lines:
        ds = dataset_of(line["file_path"], datasets)
        if ds is None or not ds["enabled"] or line["landed_at"] != latest[line["file_path"]]:
            continue
        kind, row = classify(line, ds)
        if kind != "accepted" or row.get("date_id") is None or not re.fullmatch(r"DT[0-9]{8}", row["date_id"]):
            continue
        try:
            sale = dt.datetime.strptime(row["date_id"][2:], "%Y%m%d").date()
        except ValueError:
            continue
        per[ds["dataset_id"]].append((line["landed_at"].astimezone(dt.timezone.utc).date() - sale).days)
    got = {r["dataset_id"]: r for r in landing.late_arrivals_by_dataset(spark, sf0001).collect()}
    assert set(got) == set(per)
    for ds, days in per.items():
        r = got[ds]
        assert r["accepted_rows"] == len(days)
        assert r["late_rows"] == sum(d > 7 for d in days)
        assert r["max_lateness_days"] == max(days)
        assert abs(r["avg_lateness_days"] - sum(days) / len(days)) < 1e-9
