"""A stored monthly summary of the star, kept current with each load.

The summary has one part per period. It is stored together with the version of
the fact that it was made from, so a refresh learns from the warehouse's commit
log which days have been rewritten since, however many loads that took, and
rebuilds the periods of those days only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import first_token
from starloom.operators.facts import date_bucket
from starloom.operators.joins import attribute_lookup, bounded_broadcast
from starloom.plans.common import open_warehouse
from starloom.plans.gold import natural_ids_sql, run_increment
from starloom.schema import DIM_BRANCH, DIM_DATE, DIM_MODEL, FACT_SALES
from starloom.sources.tables import read_source
from starloom.sources.warehouse import WHOLE, Warehouse

SUMMARY_TABLE = "sales_summary"
STATE_TABLE = "sales_summary_state"
PERIOD_CHARS = 8  # of a date_id: DTyyyymm
PART = "_period"
NO_PERIOD = "none"
DIMENSIONS = (DIM_MODEL, DIM_BRANCH, DIM_DATE)

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("period", "branch_id", "car_brand")] + [T.StructField(c, T.LongType()) for c in ("revenue", "units_sold", "records")]
)
# loose_keys: the fact holds keys above all of a dimension's, so members that
# come later may give old rows an id.
STATE_SCHEMA = T.StructType([T.StructField("fact_version", T.LongType()), T.StructField("loose_keys", T.BooleanType())])


def period_of(date_id: Column) -> Column:
    return F.substring(date_id, 1, PERIOD_CHARS)


def part_of(period: str | None) -> str:
    """The name of a period's part; a period may be missing or empty."""
    return NO_PERIOD if period is None else f"p{period}"


def summarise(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Revenue, units and records per period, branch and brand.

    Rows are added up by their keys before ids are looked up, so the joins see
    one row per day, branch and model.
    """
    keys = [d.surrogate_key for d in DIMENSIONS]
    sums = [F.sum(c).alias(c) for c in ("revenue", "units_sold")]
    rows = fact.groupBy(*keys).agg(*sums, F.count(F.lit(1)).alias("records"))
    for d in DIMENSIONS:
        rows = rows.join(bounded_broadcast(attribute_lookup(wh.read(d.table, d.schema), d.surrogate_key, d.natural_key)), d.surrogate_key, "left")
    rows = rows.withColumn("period", period_of(F.col(DIM_DATE.natural_key))).withColumn("car_brand", first_token(DIM_MODEL.natural_key))
    return rows.groupBy("period", DIM_BRANCH.natural_key, "car_brand").agg(*sums, F.sum("records").alias("records"))


def _stale_rows(wh: Warehouse, changed: list[str]) -> tuple[DataFrame, set[str]]:
    """Fact rows of every period that has a rewritten day, and those periods'
    parts. The date dimension has one row per day, so it fits the driver."""
    dates = attribute_lookup(wh.read(DIM_DATE.table, DIM_DATE.schema), DIM_DATE.surrogate_key, DIM_DATE.natural_key)
    days = dates.select(DIM_DATE.surrogate_key, date_bucket(FACT_SALES).alias("bucket"), period_of(F.col(DIM_DATE.natural_key)).alias("period")).collect()
    buckets = set(changed)
    periods = {r.period for r in days if str(r.bucket) in buckets}
    if buckets - {str(r.bucket) for r in days}:  # days without a known date
        periods.add(None)
    key = F.col(DIM_DATE.surrogate_key)
    stale = [r for r in days if r.period in periods]
    condition = key.isin([r[DIM_DATE.surrogate_key] for r in stale])
    parts = [WHOLE, *sorted({str(r.bucket) for r in stale})]
    if None in periods:
        known = [r[DIM_DATE.surrogate_key] for r in days if r.period is not None]
        condition = key.isNull() | ~key.isin(known)
        condition |= key.isin([r[DIM_DATE.surrogate_key] for r in stale])
        parts = None
    return wh.read(FACT_SALES.table, FACT_SALES.schema, parts=parts).where(condition), {part_of(p) for p in periods}


def refresh_summary(wh: Warehouse) -> list[str]:
    """Bring the stored summary up to date with the fact, building it if there
    is none. Returns the parts that were written or removed."""
    version = wh.version(FACT_SALES.table)
    state = wh.read(STATE_TABLE, STATE_SCHEMA).first()
    changed = wh.changed_since(FACT_SALES.table, state.fact_version if state else -1)
    if state and not changed:
        return []
    if state and not state.loose_keys and WHOLE not in changed:
        rows, stale = _stale_rows(wh, changed)
        loose = False
    else:
        rows, stale = wh.read(FACT_SALES.table, FACT_SALES.schema), set(wh.parts(SUMMARY_TABLE))
        greatest = rows.agg(*(F.max(d.surrogate_key) for d in DIMENSIONS)).first()
        stored = [wh.read(d.table, d.schema).agg(F.max(d.surrogate_key)).first()[0] for d in DIMENSIONS]
        loose = any(key is not None and key > (last or 0) for key, last in zip(greatest, stored, strict=True))
    part = F.coalesce(F.concat(F.lit("p"), F.col("period")), F.lit(NO_PERIOD))
    summary = summarise(wh, rows).select(*SUMMARY_SCHEMA.fieldNames()).withColumn(PART, part).repartition(PART)
    records = wh.stage_parts(SUMMARY_TABLE, summary, PART, retire=sorted(stale))
    state_version, path = wh.stage(STATE_TABLE, wh.spark.createDataFrame([(version, loose)], STATE_SCHEMA))
    wh.commit([*records, (STATE_TABLE, WHOLE, state_version, path)])
    return sorted(r[1] for r in records)


def read_summary(wh: Warehouse) -> DataFrame:
    return wh.read(SUMMARY_TABLE, SUMMARY_SCHEMA)


def refresh_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the summary of the stored star, load one increment and bring the
    summary up to date; returns it afterwards."""
    wh = open_warehouse(spark, "refresh_sales_summary", tables_dir)
    refresh_summary(wh)
    run_increment(wh, read_source(spark, tables_dir))
    refresh_summary(wh)
    return read_summary(wh)


REFRESH_SALES_SUMMARY_SQL = f"""
SELECT substr(date_id, 1, {PERIOD_CHARS}) AS period, branch_id, string_split(model_id, '-')[1] AS car_brand,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units_sold, count(*) AS records
FROM ({natural_ids_sql()})
GROUP BY 1, 2, 3
"""
