"""Data-quality checks and audits of the source and the stored star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import date_from_id, date_from_parts
from starloom.operators.joins import attribute_lookup, bounded_broadcast
from starloom.operators.watermark import Bounds, WATERMARK_COLUMN, extract_increment, greatest_value
from starloom.schema import (
    COLUMN_MAX_LENGTH,
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    DIMENSIONS,
    FACT_SALES,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
)
from starloom.sources.tables import read_source, read_table
from starloom.plans.sales_reports import latest_name


def _stack(df: DataFrame, items: list[tuple[str, list]], names: list[str]) -> DataFrame:
    """Unpivot: one output row per item, each a list of column expressions."""
    arr = F.array(*(F.struct(F.lit(tag).alias(names[0]), *(e.alias(n) for e, n in zip(exprs, names[1:]))) for tag, exprs in items))
    return df.select(F.explode(arr).alias("_s")).select("_s.*")


# -- source_column_profile ----------------------------------------------------
def source_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, null and distinct counts, extremes and longest text per source column.

    The table is unpivoted to (column, value) and reduced to distinct values
    per task before the shuffle, then profiled per column. This costs one
    shuffle for all eleven columns instead of one distinct aggregate each.
    """
    src = read_source(spark, tables_dir)
    numeric = {f.name for f in SOURCE_SCHEMA.fields if f.dataType.typeName() in ("long", "integer")}
    items = [
        (c, [F.col(c).cast("string"), F.col(c).cast("long") if c in numeric else F.lit(None).cast("long")])
        for c in SOURCE_COLUMNS
    ]
    long_form = _stack(src, items, ["column_name", "text", "number"])
    values = long_form.groupBy("column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    is_num = F.col("column_name").isin(*numeric)
    profile = values.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
        F.max(F.length("text")).alias("max_len"),
    )
    # An empty source still has its columns.
    names = spark.createDataFrame([(c,) for c in SOURCE_COLUMNS], "column_name string")
    profile = names.join(profile, "column_name", "left").fillna(0, ["total_rows", "nulls", "distinct_values"])
    return profile.select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        "nulls",
        "distinct_values",
        F.when(is_num, F.col("min_number").cast("string")).otherwise(F.col("min_text")).alias("min_value"),
        F.when(is_num, F.col("max_number").cast("string")).otherwise(F.col("max_text")).alias("max_value"),
        F.when(is_num, F.lit(None)).otherwise(F.col("max_len")).cast("int").alias("max_length"),
    )


def _profile_sql() -> str:
    parts = []
    for f in SOURCE_SCHEMA.fields:
        c = f.name
        num = f.dataType.typeName() in ("long", "integer")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value, "
            + ("CAST(NULL AS INTEGER)" if num else f"CAST(max(length({c})) AS INTEGER)")
            + " AS max_length FROM cars_data"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_COLUMN_PROFILE_SQL = _profile_sql()


# -- duplicate_source_rows ----------------------------------------------------
MOST_HASHES = 5_000_000  # that a task looks up in memory, a number each


def duplicate_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source records occurring more than once, NULL equal to NULL.

    Few records do. Counting hashes first finds them without holding or moving
    whole records; only records with a repeated hash are then compared.
    """
    source = read_source(spark, tables_dir).withColumn("_hash", F.xxhash64(*SOURCE_COLUMNS))
    repeated = source.groupBy("_hash").count().where("count > 1").select("_hash").checkpoint(eager=True)
    candidates = source.join(bounded_broadcast(repeated, MOST_HASHES), "_hash", "left_semi")
    counted = candidates.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


DUPLICATE_SOURCE_ROWS_SQL = (
    f"SELECT {', '.join(SOURCE_COLUMNS)}, count(*) AS copies FROM cars_data "
    f"GROUP BY ALL HAVING count(*) >= 2"
)


# -- member names -------------------------------------------------------------
def _member_rows(src: DataFrame) -> DataFrame:
    """(kind, member_id, name, date_id) for branches and dealers with an id."""
    kinds = [("branch", "branch_id", "branch_name"), ("dealer", "dealer_id", "dealer_name")]
    rows = [
        src.where(F.col(i).isNotNull()).select(
            F.lit(k).alias("kind"), F.col(i).alias("member_id"), F.col(n).alias("name"), "date_id"
        )
        for k, i, n in kinds
    ]
    return reduce(DataFrame.unionByName, rows)


def member_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each branch and dealer carried, with first and last day seen."""
    return (
        _member_rows(read_source(spark, tables_dir))
        .groupBy("kind", "member_id", "name")
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


MEMBER_NAME_HISTORY_SQL = """
WITH m AS (SELECT 'branch' AS kind, branch_id AS member_id, branch_name AS name, date_id FROM cars_data WHERE branch_id IS NOT NULL
           UNION ALL
           SELECT 'dealer', dealer_id, dealer_name, date_id FROM cars_data WHERE dealer_id IS NOT NULL)
SELECT kind, member_id, name, min(date_id) AS first_date_id, max(date_id) AS last_date_id, count(*) AS row_count
FROM m GROUP BY 1, 2, 3
"""


def conflicting_member_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose id carries two or more names, with the name a Type-1 load keeps.

    Names are first reduced per (member, name), so the second aggregate sees
    one row per name however many sales a member has.
    """
    per_name = (
        _member_rows(read_source(spark, tables_dir))
        .groupBy("kind", "member_id", "name")
        .agg(F.max("date_id").alias("last_date_id"))
    )
    per_member = per_name.groupBy("kind", "member_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        latest_name("name", "last_date_id").alias("kept_name"),
    )
    return per_member.where(F.col("name_count") >= 2)


CONFLICTING_MEMBER_NAMES_SQL = """
WITH m AS (SELECT 'branch' AS kind, branch_id AS member_id, branch_name AS name, date_id FROM cars_data WHERE branch_id IS NOT NULL
           UNION ALL
           SELECT 'dealer', dealer_id, dealer_name, date_id FROM cars_data WHERE dealer_id IS NOT NULL),
c AS (SELECT kind, member_id, count(DISTINCT coalesce(name, chr(0) || 'null')) AS name_count FROM m GROUP BY 1, 2),
k AS (SELECT kind, member_id, name AS kept_name FROM (
        SELECT kind, member_id, name, row_number() OVER (PARTITION BY kind, member_id
               ORDER BY date_id DESC NULLS LAST, name DESC NULLS LAST) AS r FROM m) WHERE r = 1)
SELECT kind, member_id, name_count, kept_name FROM c JOIN k USING (kind, member_id) WHERE name_count >= 2
"""


# -- date_parts_mismatch ------------------------------------------------------
def date_parts_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose date_id and day/month/year are missing, malformed, impossible
    or disagree, counted per distinct (date_id, year, month, day)."""
    groups = (
        read_source(spark, tables_dir)
        .groupBy("date_id", "year", "month", "day")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    id_day = date_from_id("date_id")
    parts_day = date_from_parts("year", "month", "day")
    issue = (
        F.when(F.col("date_id").isNull(), "missing_date_id")
        .when(id_day.isNull(), "malformed_date_id")
        .when(F.col("day").isNull() | F.col("month").isNull() | F.col("year").isNull(), "missing_parts")
        .when(parts_day.isNull(), "impossible_parts")
        .when(parts_day != id_day, "parts_disagree")
    )
    return (
        groups.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("date_id", "year", "month", "day", "issue", "row_count")
    )


def _well_formed_sql(c: str) -> str:
    return (
        f"(regexp_full_match({c}, 'DT[0-9]{{8}}') AND substr({c}, 3, 4) <> '0000' "
        f"AND try_strptime(substr({c}, 3), '%Y%m%d') IS NOT NULL)"
    )


DATE_PARTS_MISMATCH_SQL = f"""
WITH g AS (SELECT date_id, year, month, day, count(*) AS row_count FROM cars_data GROUP BY ALL),
c AS (SELECT *, CASE
   WHEN date_id IS NULL THEN 'missing_date_id'
   WHEN NOT {_well_formed_sql('date_id')} THEN 'malformed_date_id'
   WHEN day IS NULL OR month IS NULL OR year IS NULL THEN 'missing_parts'
   WHEN year < 1 OR year > 9999 OR try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') IS NULL
        THEN 'impossible_parts'
   WHEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE)
        <> CAST(strptime(substr(date_id, 3), '%Y%m%d') AS DATE) THEN 'parts_disagree'
   END AS issue FROM g)
SELECT date_id, year, month, day, issue, row_count FROM c WHERE issue IS NOT NULL
"""


# -- key_integrity_check ------------------------------------------------------
def key_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or repeated natural ids and surrogate keys per stored dimension.

    All four dimensions are unpivoted into (dimension, id-or-key, value) and
    counted per value in one aggregate, then summarised per dimension in a
    second: two shuffles in all and no join.
    """
    long_forms = []
    for spec in DIMENSIONS:
        dim = read_table(spark, tables_dir, spec.table)
        items = [
            ("id", [F.col(spec.natural_key).cast("string"), F.lit(None).cast("long")]),
            ("key", [F.col(spec.surrogate_key).cast("string"), F.col(spec.surrogate_key)]),
        ]
        long_forms.append(_stack(dim, items, ["what", "value", "key"]).withColumn("dimension", F.lit(spec.name)))
    values = (
        reduce(DataFrame.unionByName, long_forms)
        .groupBy("dimension", "what", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("key").alias("key"))
    )
    is_id, is_key = F.col("what") == "id", F.col("what") == "key"
    missing, repeated = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("n") > 1)
    zero = F.lit(0).cast("bigint")
    stats = values.groupBy("dimension").agg(
        F.coalesce(F.sum(F.when(is_id, F.col("n"))), zero).alias("total_rows"),
        F.coalesce(F.sum(F.when(is_id & missing, F.col("n"))), zero).alias("null_ids"),
        F.count(F.when(is_id & repeated, 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(is_key & missing, F.col("n"))), zero).alias("null_keys"),
        F.count(F.when(is_key & repeated, 1)).alias("repeated_keys"),
        F.max("key").alias("max_key"),
    )
    # An empty dimension still has its row.
    names = spark.createDataFrame([(d.name,) for d in DIMENSIONS], "dimension string")
    stats = names.join(stats, "dimension", "left").fillna(0, [c for c in stats.columns if c not in ("dimension", "max_key")])
    return stats.select(
        "dimension",
        *(F.col(c).cast("bigint").alias(c) for c in ("total_rows", "null_ids", "repeated_ids", "null_keys", "repeated_keys", "max_key")),
    )


KEY_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.name}' AS dimension, (SELECT count(*) FROM {d.table}) AS total_rows,
       (SELECT count(*) FROM {d.table} WHERE {d.natural_key} IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT {d.natural_key} FROM {d.table} WHERE {d.natural_key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM {d.table} WHERE {d.surrogate_key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {d.surrogate_key} FROM {d.table} WHERE {d.surrogate_key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT max({d.surrogate_key}) FROM {d.table}) AS max_key"""
    for d in DIMENSIONS
)


# -- unmatched_fact_keys ------------------------------------------------------
def unmatched_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per dimension whose key is NULL or matches no stored row.

    One scan of the fact: each dimension's distinct keys are joined on with a
    found flag (broadcast when their count allows), then a single aggregate
    counts all four dimensions.
    """
    fact = read_table(spark, tables_dir, FACT_SALES.table).select(*FACT_SALES.keys)
    for spec in DIMENSIONS:
        keys = (
            read_table(spark, tables_dir, spec.table)
            .where(F.col(spec.surrogate_key).isNotNull())
            .select(spec.surrogate_key)
            .distinct()
            .withColumn(f"_found_{spec.name}", F.lit(True))
        )
        fact = fact.join(bounded_broadcast(keys), spec.surrogate_key, "left")
    aggs = [F.count(F.lit(1)).alias("fact_rows")]
    for spec in DIMENSIONS:
        k = F.col(spec.surrogate_key)
        aggs.append(F.count(F.when(k.isNull(), 1)).alias(f"null_{spec.name}"))
        aggs.append(F.count(F.when(k.isNotNull() & F.col(f"_found_{spec.name}").isNull(), 1)).alias(f"dangling_{spec.name}"))
    totals = fact.agg(*aggs)
    items = [(s.name, [F.col("fact_rows"), F.col(f"null_{s.name}"), F.col(f"dangling_{s.name}")]) for s in DIMENSIONS]
    return _stack(totals, items, ["dimension", "fact_rows", "null_keys", "dangling_keys"])


UNMATCHED_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.name}' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.{d.surrogate_key} IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.{d.surrogate_key} IS NOT NULL AND f.{d.surrogate_key} NOT IN
                        (SELECT {d.surrogate_key} FROM {d.table} WHERE {d.surrogate_key} IS NOT NULL)) AS dangling_keys
FROM fact_sales f"""
    for d in DIMENSIONS
)


# -- denormalised_sales -------------------------------------------------------
def denormalised_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows with their stored dimension attributes.

    Left joins keep every fact row; a key stored twice in a dimension repeats
    the row, as a join does. Dimensions are broadcast when their size allows;
    a hot key (branch 1 holds a tenth of the fact) then costs nothing extra.
    """
    fact = read_table(spark, tables_dir, FACT_SALES.table)
    out = fact
    for spec in DIMENSIONS:
        dim = read_table(spark, tables_dir, spec.table).where(F.col(spec.surrogate_key).isNotNull())
        out = out.join(bounded_broadcast(dim), spec.surrogate_key, "left")
    return out.select(
        "revenue", "units_sold", "rev_per_unit",
        "dim_model_key", "model_id", "car_brand",
        "dim_branch_key", "branch_id", "branch_name",
        "dim_dealer_key", "dealer_id", "dealer_name",
        "dim_date_key", "date_id",
    )


DENORMALISED_SALES_SQL = """
SELECT f.revenue, f.units_sold, f.rev_per_unit,
       f.dim_model_key, m.model_id, m.car_brand,
       f.dim_branch_key, b.branch_id, b.branch_name,
       f.dim_dealer_key, d.dealer_id, d.dealer_name,
       f.dim_date_key, t.date_id
FROM fact_sales f
LEFT JOIN dim_model m ON f.dim_model_key = m.dim_model_key
LEFT JOIN dim_branch b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN dim_dealer d ON f.dim_dealer_key = d.dim_dealer_key
LEFT JOIN dim_date t ON f.dim_date_key = t.dim_date_key
"""


# -- reconcile_source_fact ----------------------------------------------------
def reconcile_source_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded date: source and fact row counts, revenue and units."""
    watermark = greatest_value(read_table(spark, tables_dir, "load_watermark"), WATERMARK_COLUMN)
    src = read_source(spark, tables_dir)
    if watermark is None:
        src = src.where(F.lit(False))
    else:
        src = src.where(F.col("date_id").isNotNull() & (F.col("date_id") <= F.lit(watermark)))
    source_side = src.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum("revenue").alias("source_revenue"),
        F.sum("units_sold").alias("source_units"),
    )
    dates = attribute_lookup(read_table(spark, tables_dir, DIM_DATE.table), DIM_DATE.surrogate_key, DIM_DATE.natural_key)
    fact = read_table(spark, tables_dir, FACT_SALES.table).select("revenue", "units_sold", DIM_DATE.surrogate_key)
    fact_side = (
        fact.join(bounded_broadcast(dates), DIM_DATE.surrogate_key, "inner")
        .groupBy("date_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("revenue").alias("fact_revenue"),
            F.sum("units_sold").alias("fact_units"),
        )
    )
    both = source_side.join(fact_side, "date_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    both = both.withColumns(
        {"source_rows": F.coalesce("source_rows", zero), "fact_rows": F.coalesce("fact_rows", zero)}
    )
    matches = (
        (F.col("source_rows") == F.col("fact_rows"))
        & F.col("source_revenue").eqNullSafe(F.col("fact_revenue"))
        & F.col("source_units").eqNullSafe(F.col("fact_units"))
    )
    return both.select(
        "date_id", "source_rows", "fact_rows", "source_revenue", "fact_revenue",
        "source_units", "fact_units", matches.alias("matches"),
    )


RECONCILE_SOURCE_FACT_SQL = """
WITH w AS (SELECT max(last_load_date) AS wm FROM load_watermark),
s AS (SELECT date_id, count(*) AS source_rows, CAST(sum(revenue) AS BIGINT) AS source_revenue,
             CAST(sum(units_sold) AS BIGINT) AS source_units
      FROM cars_data, w WHERE date_id IS NOT NULL AND date_id <= w.wm GROUP BY 1),
k AS (SELECT dim_date_key, min(date_id) AS date_id FROM dim_date WHERE dim_date_key IS NOT NULL GROUP BY 1),
f AS (SELECT k.date_id, count(*) AS fact_rows, CAST(sum(revenue) AS BIGINT) AS fact_revenue,
             CAST(sum(units_sold) AS BIGINT) AS fact_units
      FROM fact_sales JOIN k USING (dim_date_key) GROUP BY 1)
SELECT coalesce(s.date_id, f.date_id) AS date_id, coalesce(source_rows, 0) AS source_rows,
       coalesce(fact_rows, 0) AS fact_rows, source_revenue, fact_revenue, source_units, fact_units,
       coalesce(source_rows, 0) = coalesce(fact_rows, 0)
         AND source_revenue IS NOT DISTINCT FROM fact_revenue
         AND source_units IS NOT DISTINCT FROM fact_units AS matches
FROM s FULL OUTER JOIN f ON s.date_id = f.date_id
"""


# -- pending_increment_summary ------------------------------------------------
def pending_increment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next incremental load would take, in one row.

    The bounds are two scalars; the counts are one conditional aggregate
    over the source.
    """
    src = read_source(spark, tables_dir)
    low = greatest_value(read_table(spark, tables_dir, "load_watermark"), WATERMARK_COLUMN)
    high = greatest_value(src, "date_id")
    d = F.col("date_id")
    pending = d.isNotNull() & (d <= F.lit(high)) if high is not None else F.lit(False)
    if low is not None:
        pending = pending & (d > F.lit(low))
    below = (d.isNotNull() & (d <= F.lit(low))) if low is not None else F.lit(False)
    return src.agg(
        F.lit(low).cast("string").alias("low"),
        F.lit(high).cast("string").alias("high"),
        F.count(F.when(pending, 1)).alias("pending_rows"),
        F.countDistinct(F.when(pending, d)).alias("pending_dates"),
        F.count(F.when(d.isNull(), 1)).alias("null_date_rows"),
        F.count(F.when(below, 1)).alias("at_or_below_rows"),
    )


PENDING_INCREMENT_SUMMARY_SQL = """
WITH w AS (SELECT max(last_load_date) AS low FROM load_watermark),
h AS (SELECT max(date_id) AS high FROM cars_data)
SELECT w.low, h.high,
       count(*) FILTER (WHERE date_id IS NOT NULL AND date_id <= h.high AND (w.low IS NULL OR date_id > w.low)) AS pending_rows,
       count(DISTINCT date_id) FILTER (WHERE date_id IS NOT NULL AND date_id <= h.high AND (w.low IS NULL OR date_id > w.low)) AS pending_dates,
       count(*) FILTER (WHERE date_id IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE w.low IS NOT NULL AND date_id <= w.low) AS at_or_below_rows
FROM cars_data, w, h GROUP BY w.low, h.high
"""


# -- dimension_change_set -----------------------------------------------------
def _pending_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_source(spark, tables_dir)
    low = greatest_value(read_table(spark, tables_dir, "load_watermark"), WATERMARK_COLUMN)
    return extract_increment(src, Bounds(low, greatest_value(src, "date_id")))


def dimension_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches and dealers the pending increment inserts, renames, keeps or
    leaves absent, with old and new names."""
    batch = _pending_batch(spark, tables_dir)
    out = []
    for spec in (DIM_BRANCH, DIM_DEALER):
        key, name = spec.natural_key, spec.attributes[0]
        members = (
            batch.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(latest_name(name).alias("new_name"))
            .withColumn("_member", F.lit(True))
        )
        stored = (
            read_table(spark, tables_dir, spec.table)
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.min(F.struct(F.col(spec.surrogate_key).isNull(), F.col(spec.surrogate_key), F.col(name)))[name].alias("old_name")
            )
            .withColumn("_stored", F.lit(True))
        )
        both = members.join(stored, key, "full_outer")
        change = (
            F.when(F.col("_stored").isNull(), "inserted")
            .when(F.col("_member").isNull(), "absent")
            .when(F.col("old_name").eqNullSafe(F.col("new_name")), "unchanged")
            .otherwise("renamed")
        )
        out.append(
            both.select(
                F.lit(spec.name).alias("kind"), F.col(key).alias("member_id"), change.alias("change"), "old_name", "new_name"
            )
        )
    return reduce(DataFrame.unionByName, out)


def _change_set_sql() -> str:
    parts = []
    for kind, key, name, table, sk in (
        ("branch", "branch_id", "branch_name", "dim_branch", "dim_branch_key"),
        ("dealer", "dealer_id", "dealer_name", "dim_dealer", "dim_dealer_key"),
    ):
        parts.append(f"""
SELECT '{kind}' AS kind, coalesce(m.id, s.id) AS member_id,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN m.id IS NULL THEN 'absent'
            WHEN s.old_name IS NOT DISTINCT FROM m.new_name THEN 'unchanged' ELSE 'renamed' END AS change,
       s.old_name, m.new_name
FROM (SELECT id, new_name FROM (
        SELECT {key} AS id, {name} AS new_name, row_number() OVER (PARTITION BY {key}
               ORDER BY date_id DESC NULLS LAST, {name} DESC NULLS LAST) AS r
        FROM cars_data, w, h WHERE {key} IS NOT NULL AND date_id <= h.high AND (w.low IS NULL OR date_id > w.low))
      WHERE r = 1) m
FULL OUTER JOIN (SELECT id, old_name FROM (
        SELECT {key} AS id, {name} AS old_name, row_number() OVER (PARTITION BY {key}
               ORDER BY {sk} ASC NULLS LAST, {name} ASC NULLS FIRST) AS r
        FROM {table} WHERE {key} IS NOT NULL) WHERE r = 1) s ON m.id = s.id""")
    return (
        "WITH w AS (SELECT max(last_load_date) AS low FROM load_watermark), "
        "h AS (SELECT max(date_id) AS high FROM cars_data)\n" + "\nUNION ALL\n".join(parts)
    )


DIMENSION_CHANGE_SET_SQL = _change_set_sql()


# -- validate_source_schema ---------------------------------------------------
def oversized_column(columns=COLUMN_MAX_LENGTH):
    """The first column whose value exceeds its declared length, else NULL."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        expr = F.when(F.length(c) > columns[c], F.lit(c)).otherwise(expr)
    return expr
