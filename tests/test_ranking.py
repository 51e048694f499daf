"""Global positions and exact medians without single-task windows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.dimensions import assign_keys
from starloom.operators.ranking import POSITION, exact_median, global_positions


def test_positions_match_a_global_row_number_for_any_partition_count(spark):
    ids = [f"id{random.Random(7).randint(0, 10**9) + i:012d}" for i in range(3000)]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    expected = {r["k"]: r["rn"] - 1 for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("rn")).collect()}
    for parts in ("1", "3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r["k"]: r[POSITION] for r in global_positions(df.repartition(5), [F.col("k")]).collect()}
        assert got == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keys_start_above_the_base_in_binary_order(spark):
    # 'B' < 'a' in binary order; a case-folding sort would put 'a' first.
    df = spark.createDataFrame([("a",), ("B",), (" c",)], "id string")
    keys = {r["id"]: r["k"] for r in assign_keys(df, "id", "k", 41).collect()}
    assert keys == {" c": 42, "B": 43, "a": 44}


def test_exact_median_with_a_hot_group_and_a_null_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(4001)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [(None, 5.0), (None, 7.0), ("nulls", None), ("one", 9.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, "g", "v").collect()}
    assert got["hot"] == (4001, statistics.median(v for g, v in rows if g == "hot"))
    assert got["even"] == (4, 2.5)
    assert got[None] == (2, 6.0)
    assert got["one"] == (1, 9.5)
    assert "nulls" not in got
