"""Repairs: a clean copy of the source for analysis, and one dimension row and
key per member of the stored star."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import date_from_id, date_from_parts
from starloom.operators.joins import bounded_broadcast
from starloom.plans.common import open_warehouse
from starloom.plans.intake import VALIDATE_SOURCE_SCHEMA_SQL, split_valid
from starloom.schema import DIMENSIONS, FACT_SALES, SOURCE_COLUMNS, SOURCE_SCHEMA, DimensionSpec
from starloom.sources.tables import read_source
from starloom.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_sales"
UNUSABLE_TABLE = "unusable_sales"
ID_COLUMNS = ("branch_id", "dealer_id", "model_id")
DATE_COLUMNS = ("date_id", "day", "month", "year")
TEXT_COLUMNS = tuple(f.name for f in SOURCE_SCHEMA.fields if f.dataType.typeName() == "string")


# -- clean_source_sales --------------------------------------------------------
def spellings_to_replace(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Spellings of ids (_column, _spelling, _best) that give way to the most
    frequent one among those of their column that differ only in the case of
    ASCII letters, ties going to the smallest. All columns are counted in one
    pass over the rows."""
    ids = F.explode(F.array(*(F.struct(F.lit(c).alias("_column"), F.col(c).alias("_spelling")) for c in columns)))
    spellings = df.select(ids.alias("_id")).select("_id.*").where("_spelling is not null").groupBy("_column", "_spelling").count()
    alike = Window.partitionBy("_column", F.translate("_spelling", ascii_uppercase, ascii_lowercase))
    best = F.first("_spelling").over(alike.orderBy(F.desc("count"), "_spelling"))
    return spellings.select("_column", "_spelling", best.alias("_best")).where("_spelling <> _best")


def without_repeats(records: DataFrame) -> DataFrame:
    """Equal records once, NULL equal to NULL.

    Few records repeat, so removing repeats before the shuffle as well would make
    each task hold nearly all records of its input and save little. Records are
    dealt out by their values first; a task then holds only those of its partition.
    """
    return records.repartition(*records.columns).distinct()


def clean_source_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows fit for analysis: trimmed texts, one spelling per id, date
    columns that agree, and no repeated record. Rows with oversized values or
    without a real sale day are set aside with the reason."""
    wh = open_warehouse(spark, "clean_source_sales", adopt=())
    valid, oversized = split_valid(read_source(spark, tables_dir))
    trimmed = valid.select(*(F.trim(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in SOURCE_COLUMNS))
    dated = trimmed.withColumn("_day", F.coalesce(date_from_id("date_id"), date_from_parts("year", "month", "day")))
    undated = dated.where("_day is null").select(*SOURCE_COLUMNS, F.lit("no real sale day").alias("reason"))
    too_long = oversized.select(*SOURCE_COLUMNS, F.concat(F.lit("oversized "), "offending_column").alias("reason"))

    # The date columns follow from the day, so they are added last and no step holds them.
    rows = dated.where("_day is not null").drop(*DATE_COLUMNS)
    clean, replaced = rows, spellings_to_replace(rows, ID_COLUMNS).checkpoint(eager=True)
    for column in ID_COLUMNS:
        own = replaced.where(F.col("_column") == column).select(F.col("_spelling").alias(column), "_best")
        clean = clean.join(bounded_broadcast(own), column, "left")
        clean = clean.withColumn(column, F.coalesce("_best", column)).drop("_best")
    clean = without_repeats(clean).withColumns(
        {
            "date_id": F.concat(F.lit("DT"), F.date_format("_day", "yyyyMMdd")),
            "year": F.year("_day"),
            "month": F.month("_day"),
            "day": F.dayofmonth("_day"),
        }
    )
    wh.replace_all({CLEAN_TABLE: clean.select(*SOURCE_COLUMNS), UNUSABLE_TABLE: undated.unionByName(too_long)})
    return wh.read(CLEAN_TABLE, SOURCE_SCHEMA)


# -- merge_duplicate_members ---------------------------------------------------
def single_members(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per natural id: the one with the smallest key, and of several
    with that key the one with the greatest attribute. Rows without an id stay."""
    # The complement turns the order of keys round and leaves NULL lowest.
    first = F.max(F.struct(F.bitwise_not(spec.surrogate_key).alias("_order"), *spec.attributes, spec.surrogate_key))
    members = stored.where(F.col(spec.natural_key).isNotNull()).groupBy(spec.natural_key).agg(first.alias("_row"))
    members = members.select(spec.natural_key, *(f"_row.{c}" for c in (*spec.attributes, spec.surrogate_key)))
    return members.unionByName(stored.where(F.col(spec.natural_key).isNull()).select(*spec.columns))


def moved_keys(stored: DataFrame, merged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys that give way to another key of their member: old key, new key. A
    key of several members belongs to the one with the smallest id."""
    key, natural = spec.surrogate_key, spec.natural_key
    owners = stored.where(F.col(key).isNotNull() & F.col(natural).isNotNull()).groupBy(key).agg(F.min(natural).alias(natural))
    kept = merged.where(F.col(natural).isNotNull()).select(natural, F.col(key).alias("_new"))
    return owners.join(kept, natural).where(F.col(key) != F.col("_new")).select(key, "_new")


def merge_members(wh: Warehouse) -> None:
    """Keep one row and key per member in every dimension and repoint the
    fact. All five tables are published in one commit, so a run that stops
    earlier has changed nothing and can be started again."""
    fact = wh.read(FACT_SALES.table, FACT_SALES.schema)
    tables = {}
    for spec in DIMENSIONS:
        stored = wh.read(spec.table, spec.schema)
        tables[spec.table] = single_members(stored, spec)
        fact = fact.join(moved_keys(stored, tables[spec.table], spec), spec.surrogate_key, "left")
        fact = fact.withColumn(spec.surrogate_key, F.coalesce("_new", spec.surrogate_key)).drop("_new")
    wh.replace_all(tables | {FACT_SALES.table: fact.select(*FACT_SALES.columns)})


def merge_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after every dimension member has been reduced to one key."""
    wh = open_warehouse(spark, "merge_duplicate_members", tables_dir)
    merge_members(wh)
    return wh.read(FACT_SALES.table, FACT_SALES.schema)


# -- the same results as DuckDB SQL --------------------------------------------
def _spelling_sql(column: str) -> str:
    folded = f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        f"(SELECT {folded} AS folded, {column} AS best FROM dated WHERE {column} IS NOT NULL GROUP BY {column} "
        f"QUALIFY row_number() OVER (PARTITION BY {folded} ORDER BY count(*) DESC, {column}) = 1) s_{column} "
        f"ON translate(d.{column}, '{ascii_uppercase}', '{ascii_lowercase}') = s_{column}.folded"
    )


CLEAN_SOURCE_SALES_SQL = f"""
WITH valid AS ({VALIDATE_SOURCE_SCHEMA_SQL}),
trimmed AS (SELECT * REPLACE ({", ".join(f"trim({c}, ' ') AS {c}" for c in TEXT_COLUMNS)}) FROM valid),
dated AS (
    SELECT *, coalesce(
        CASE WHEN regexp_full_match(date_id, 'DT[0-9]{{8}}') AND substr(date_id, 3, 4) <> '0000'
             THEN CAST(try_strptime(substr(date_id, 3), '%Y%m%d') AS DATE) END,
        CASE WHEN year BETWEEN 1 AND 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END
    ) AS sale_day FROM trimmed WHERE sale_day IS NOT NULL)
SELECT DISTINCT s_branch_id.best AS branch_id, s_dealer_id.best AS dealer_id, s_model_id.best AS model_id,
       revenue, units_sold, 'DT' || strftime(sale_day, '%Y%m%d') AS date_id, CAST(day(sale_day) AS INT) AS day,
       CAST(month(sale_day) AS INT) AS month, CAST(year(sale_day) AS INT) AS year, branch_name, dealer_name
FROM dated d LEFT JOIN {" LEFT JOIN ".join(_spelling_sql(c) for c in ID_COLUMNS)}
"""


def _merged_key_sql(spec: DimensionSpec) -> str:
    key, natural = spec.surrogate_key, spec.natural_key
    return (
        f"LEFT JOIN (SELECT o.{key}, k.kept FROM "
        f"(SELECT {key}, min({natural}) AS id FROM {spec.table} WHERE {natural} IS NOT NULL GROUP BY 1) o JOIN "
        f"(SELECT {natural} AS id, min({key}) AS kept FROM {spec.table} GROUP BY 1) k USING (id)) m_{spec.name} "
        f"ON f.{key} = m_{spec.name}.{key}"
    )


MERGE_DUPLICATE_MEMBERS_SQL = (
    "SELECT revenue, units_sold, rev_per_unit, "
    + ", ".join(f"coalesce(m_{d.name}.kept, f.{d.surrogate_key}) AS {d.surrogate_key}" for d in DIMENSIONS)
    + " FROM fact_sales f "
    + " ".join(_merged_key_sql(d) for d in DIMENSIONS)
)
