"""Global row positions and exact order statistics without a single-task step.

A window over the whole table, or over one hot group, runs in one task. Here
rows are range-partitioned by the sort order instead, so a group holding a
third of all rows is spread over many tasks; each partition is sorted, its
size (one row per partition) gives its first position, and each row adds its
place inside the partition. The sorted partitions are checkpointed first, so
the sampled range boundaries, and so the positions, stay fixed if a task is
retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

POSITION = "_pos"


def global_positions(df: DataFrame, order: list[Column], position: str = POSITION) -> DataFrame:
    """Add the 0-based position of each row in ``order`` across the whole table.

    Rows that tie in ``order`` get distinct, consecutive positions in an
    arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    # monotonically_increasing_id is (partition index << 33) + place in it.
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*", F.shiftright("_mid", 33).alias("_pid"), F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_in_part")
    )
    sizes = sorted(
        (r["_pid"], r["n"]) for r in numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_pid long, _offset long")
    return (
        numbered.join(F.broadcast(offset_df), "_pid")
        .withColumn(position, F.col("_offset") + F.col("_in_part"))
        .drop("_mid", "_pid", "_in_part", "_offset")
    )


def exact_median(df: DataFrame, group: str, value: str, n_name: str = "n", median_name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (NULL group included; NULL
    values ignored): the middle value, or the mean of the two middle values
    for an even count.

    Rows are ranked globally by (group, value); each group's first position
    and size name its middle positions, and the values at those positions are
    found with an equi-join on the position, which is unique.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, value)
    ranked = global_positions(rows, [F.col(group).asc_nulls_first(), F.col(value).asc()])
    spans = ranked.groupBy(group).agg(F.min(POSITION).alias("_start"), F.count(F.lit(1)).alias(n_name))
    middles = spans.select(
        group,
        n_name,
        F.explode(
            F.array_distinct(
                F.array(
                    F.col("_start") + F.floor((F.col(n_name) - 1) / 2).cast("long"),
                    F.col("_start") + F.floor(F.col(n_name) / 2).cast("long"),
                )
            )
        ).alias(POSITION),
    )
    picked = ranked.select(POSITION, F.col(value).alias("_v")).join(middles, POSITION)
    return picked.groupBy(group, n_name).agg(F.avg("_v").alias(median_name))
