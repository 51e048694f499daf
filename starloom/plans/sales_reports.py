"""Sales reports over the source table, as silver sees it.

Every report aggregates before it windows or ranks: each task combines its
own rows first (partial aggregation), so a branch or brand holding a large
share of all rows shuffles one row per task, and windows then run over the
small aggregated table, whose size is bounded by the number of members and
days, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import date_from_id, first_token, nth_token
from starloom.operators.joins import bounded_broadcast
from starloom.sources.tables import read_source, read_table

# The sale years of the pivoted revenue report.
PIVOT_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir)


def latest_name(name: str, order: str = "date_id"):
    """The name on the row with the greatest ``order`` (NULL lowest), ties to
    the greatest name (NULL lowest): one struct maximum, combinable per task."""
    return F.max(F.struct(F.col(order), F.col(name)))[name]


# -- revenue_by_brand_month ---------------------------------------------------
def revenue_by_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sales records per car brand per calendar month."""
    src = _source(spark, tables_dir).select(
        first_token("model_id").alias("car_brand"), "year", "month", "revenue", "units_sold"
    )
    return src.groupBy("car_brand", "year", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
        F.count(F.lit(1)).alias("records"),
    )


REVENUE_BY_BRAND_MONTH_SQL = """
SELECT string_split(model_id, '-')[1] AS car_brand, year, month,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       count(*) AS records
FROM cars_data GROUP BY 1, 2, 3
"""


# -- top_dealers_by_revenue ---------------------------------------------------
TOP_DEALERS = 10


def top_dealers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten dealers with the largest total revenue (NULL revenue last,
    ties by dealer_id), with the dealer's latest name."""
    per_dealer = (
        _source(spark, tables_dir)
        .where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            latest_name("dealer_name").alias("dealer_name"),
        )
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("dealer_id").asc()]
    # orderBy + limit is a top-k: each task keeps its best ten, one task merges.
    top = per_dealer.orderBy(*order).limit(TOP_DEALERS)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "dealer_id", "dealer_name", "revenue", "units_sold")


TOP_DEALERS_BY_REVENUE_SQL = """
WITH d AS (
  SELECT dealer_id, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units_sold
  FROM cars_data WHERE dealer_id IS NOT NULL GROUP BY dealer_id),
n AS (
  SELECT dealer_id, dealer_name FROM (
    SELECT dealer_id, dealer_name, row_number() OVER (PARTITION BY dealer_id
           ORDER BY date_id DESC NULLS LAST, dealer_name DESC NULLS LAST) AS r
    FROM cars_data WHERE dealer_id IS NOT NULL) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, dealer_id) AS INTEGER) AS rank,
       dealer_id, n.dealer_name, revenue, units_sold
FROM d JOIN n USING (dealer_id) ORDER BY revenue DESC NULLS LAST, dealer_id LIMIT 10
"""


# -- top_models_per_branch ----------------------------------------------------
TOP_MODELS = 3


def top_models_per_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling models by units in each branch."""
    per_model = (
        _source(spark, tables_dir)
        .where(F.col("branch_id").isNotNull() & F.col("model_id").isNotNull())
        .groupBy("branch_id", "model_id")
        .agg(F.sum("units_sold").alias("units"))
    )
    w = Window.partitionBy("branch_id").orderBy(F.col("units").desc_nulls_last(), F.col("model_id").asc())
    return (
        per_model.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_MODELS)
        .select("branch_id", "rank", "model_id", "units")
    )


TOP_MODELS_PER_BRANCH_SQL = """
SELECT branch_id, CAST(rank AS INTEGER) AS rank, model_id, units FROM (
  SELECT branch_id, model_id, units,
         row_number() OVER (PARTITION BY branch_id ORDER BY units DESC NULLS LAST, model_id) AS rank
  FROM (SELECT branch_id, model_id, CAST(sum(units_sold) AS BIGINT) AS units FROM cars_data
        WHERE branch_id IS NOT NULL AND model_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


# -- branch_revenue_share_per_year --------------------------------------------
def branch_revenue_share_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's revenue in a year and its share of the year's total.

    The yearly totals are a second aggregate of the per-branch sums (one row
    per year, so broadcast), not a window over the year: a window would hold
    every branch of a year in one task.
    """
    per_branch = (
        _source(spark, tables_dir)
        .where(F.col("year").isNotNull() & F.col("branch_id").isNotNull())
        .groupBy("year", "branch_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    totals = per_branch.groupBy("year").agg(F.sum("revenue").alias("_total"))
    total = F.col("_total")
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    joined = per_branch.join(bounded_broadcast(totals), "year")
    return joined.withColumn("share", share).select("year", "branch_id", "revenue", "share")


BRANCH_REVENUE_SHARE_PER_YEAR_SQL = """
WITH b AS (SELECT year, branch_id, CAST(sum(revenue) AS BIGINT) AS revenue FROM cars_data
           WHERE year IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2)
SELECT year, branch_id, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM b
"""


# -- running_revenue_by_branch ------------------------------------------------
def running_revenue_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per branch and its running total through each day."""
    daily = (
        _source(spark, tables_dir)
        .where(F.col("branch_id").isNotNull() & F.col("date_id").isNotNull())
        .groupBy("branch_id", "date_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("day_revenue"))
    )
    w = (
        Window.partitionBy("branch_id")
        .orderBy("date_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(w))


RUNNING_REVENUE_BY_BRANCH_SQL = """
WITH d AS (SELECT branch_id, date_id, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS day_revenue
           FROM cars_data WHERE branch_id IS NOT NULL AND date_id IS NOT NULL GROUP BY 1, 2)
SELECT branch_id, date_id, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY branch_id ORDER BY date_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM d
"""


# -- yoy_units_growth_per_branch ----------------------------------------------
def yoy_units_growth_per_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per branch per year against the previous calendar year."""
    yearly = (
        _source(spark, tables_dir)
        .where(F.col("branch_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("branch_id", "year")
        .agg(F.coalesce(F.sum("units_sold"), F.lit(0).cast("bigint")).alias("units"))
    )
    w = Window.partitionBy("branch_id").orderBy("year")
    # The previous row is the previous calendar year only when the years touch.
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("units").over(w))
    growth = F.when(F.col("prev_units") != 0, F.col("units") / F.col("prev_units") - 1)
    return yearly.withColumn("prev_units", prev).withColumn("growth", growth.cast("double"))


YOY_UNITS_GROWTH_PER_BRANCH_SQL = """
WITH y AS (SELECT branch_id, year, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
           FROM cars_data WHERE branch_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT a.branch_id, a.year, a.units, b.units AS prev_units,
       CASE WHEN b.units <> 0 THEN CAST(a.units AS DOUBLE) / b.units - 1 END AS growth
FROM y a LEFT JOIN y b ON a.branch_id = b.branch_id AND b.year = a.year - 1
"""


# -- units_rollup_year_month_brand --------------------------------------------
def units_rollup_year_month_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units rolled up by year, month and brand with subtotals and a total.

    level counts the rolled-up columns: 0 for full detail, 3 for the total.
    """
    src = _source(spark, tables_dir).select(
        "year", "month", first_token("model_id").alias("car_brand"), "units_sold"
    )
    level = (F.grouping("year") + F.grouping("month") + F.grouping("car_brand")).cast("int")
    return src.rollup("year", "month", "car_brand").agg(
        level.alias("level"), F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("records")
    ).select("level", "year", "month", "car_brand", "units", "records")


UNITS_ROLLUP_YEAR_MONTH_BRAND_SQL = """
SELECT CAST(grouping(year) + grouping(month) + grouping(car_brand) AS INTEGER) AS level,
       year, month, car_brand, CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS records
FROM (SELECT year, month, string_split(model_id, '-')[1] AS car_brand, units_sold FROM cars_data)
GROUP BY ROLLUP (year, month, car_brand)
"""


# -- brand_revenue_pivot_by_year ----------------------------------------------
def brand_revenue_pivot_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per car brand with one column per sale year, 2019 to 2024.

    The pivot values are given, so Spark needs no extra job to find them.
    """
    src = _source(spark, tables_dir).select(first_token("model_id").alias("car_brand"), "year", "revenue")
    pivoted = src.groupBy("car_brand").pivot("year", list(PIVOT_YEARS)).agg(F.sum("revenue"))
    return pivoted.select("car_brand", *(F.col(str(y)).alias(f"y{y}") for y in PIVOT_YEARS))


BRAND_REVENUE_PIVOT_BY_YEAR_SQL = (
    "SELECT string_split(model_id, '-')[1] AS car_brand, "
    + ", ".join(f"CAST(sum(CASE WHEN year = {y} THEN revenue END) AS BIGINT) AS y{y}" for y in PIVOT_YEARS)
    + " FROM cars_data GROUP BY 1"
)


# -- dealer_brand_revenue_cube ------------------------------------------------
def dealer_brand_revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue for every dealer and brand, with per-dealer, per-brand and grand totals."""
    src = _source(spark, tables_dir).select("dealer_id", first_token("model_id").alias("car_brand"), "revenue")
    return src.cube("dealer_id", "car_brand").agg(
        (F.grouping("dealer_id") == 1).alias("all_dealers"),
        (F.grouping("car_brand") == 1).alias("all_brands"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("records"),
    ).select("all_dealers", "all_brands", "dealer_id", "car_brand", "revenue", "records")


DEALER_BRAND_REVENUE_CUBE_SQL = """
SELECT grouping(dealer_id) = 1 AS all_dealers, grouping(car_brand) = 1 AS all_brands,
       dealer_id, car_brand, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS records
FROM (SELECT dealer_id, string_split(model_id, '-')[1] AS car_brand, revenue FROM cars_data)
GROUP BY CUBE (dealer_id, car_brand)
"""


# -- dealer_brand_mix ---------------------------------------------------------
def dealer_brand_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dealer's units by brand and the brand's share of them."""
    per_brand = (
        _source(spark, tables_dir)
        .where(F.col("dealer_id").isNotNull())
        .select("dealer_id", first_token("model_id").alias("car_brand"), "units_sold")
        .groupBy("dealer_id", "car_brand")
        .agg(F.coalesce(F.sum("units_sold"), F.lit(0).cast("bigint")).alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy("dealer_id"))
    share = F.when(total != 0, F.col("units").cast("double") / total.cast("double"))
    return per_brand.withColumn("share", share)


DEALER_BRAND_MIX_SQL = """
WITH b AS (SELECT dealer_id, string_split(model_id, '-')[1] AS car_brand,
                  CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
           FROM cars_data WHERE dealer_id IS NOT NULL GROUP BY 1, 2)
SELECT dealer_id, car_brand, units,
       CASE WHEN sum(units) OVER (PARTITION BY dealer_id) <> 0
            THEN CAST(units AS DOUBLE) / CAST(sum(units) OVER (PARTITION BY dealer_id) AS DOUBLE) END AS share
FROM b
"""


# -- model_version_breakdown --------------------------------------------------
def model_version_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, records and models per brand and model version."""
    src = _source(spark, tables_dir).select(
        first_token("model_id").alias("car_brand"),
        nth_token("model_id", 1).alias("model_version"),
        "model_id",
        "units_sold",
    )
    return src.groupBy("car_brand", "model_version").agg(
        F.sum("units_sold").alias("units"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("model_id").alias("models"),
    )


MODEL_VERSION_BREAKDOWN_SQL = """
SELECT string_split(model_id, '-')[1] AS car_brand,
       CASE WHEN len(string_split(model_id, '-')) >= 2 THEN string_split(model_id, '-')[2] END AS model_version,
       CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS records, count(DISTINCT model_id) AS models
FROM cars_data GROUP BY 1, 2
"""


# -- new_models_per_month -----------------------------------------------------
def new_models_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many models first appear in the source in each month."""
    first_day = (
        _source(spark, tables_dir)
        .where(F.col("model_id").isNotNull() & date_from_id("date_id").isNotNull())
        .groupBy("model_id")
        .agg(F.min("date_id").alias("first_date_id"))
    )
    month = F.concat(F.substring("first_date_id", 3, 4), F.lit("-"), F.substring("first_date_id", 7, 2))
    return first_day.groupBy(month.alias("first_month")).agg(F.count(F.lit(1)).alias("new_models"))


WELL_FORMED_DATE_SQL = (
    "(regexp_full_match({c}, 'DT[0-9]{{8}}') AND substr({c}, 3, 4) <> '0000' "
    "AND try_strptime(substr({c}, 3), '%Y%m%d') IS NOT NULL)"
)

NEW_MODELS_PER_MONTH_SQL = f"""
SELECT substr(d, 3, 4) || '-' || substr(d, 7, 2) AS first_month, count(*) AS new_models
FROM (SELECT model_id, min(date_id) AS d FROM cars_data
      WHERE model_id IS NOT NULL AND {WELL_FORMED_DATE_SQL.format(c='date_id')} GROUP BY 1)
GROUP BY 1
"""


# -- daily_revenue_moving_average ---------------------------------------------
def daily_revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar day, days without sales included, and its
    trailing seven-day mean.

    The calendar and the window hold one row per day between the first and
    last sale, a size set by the date span and not by the data volume.
    """
    daily = (
        _source(spark, tables_dir)
        .select(date_from_id("date_id").alias("day"), "revenue")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0).cast("bigint")).alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return filled.withColumn("avg7", F.avg("revenue").over(w))


DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT CAST(strptime(substr(date_id, 3), '%Y%m%d') AS DATE) AS day, revenue FROM cars_data
           WHERE {WELL_FORMED_DATE_SQL.format(c='date_id')}),
     s AS (SELECT day, sum(revenue) AS revenue FROM d GROUP BY day),
     c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
     f AS (SELECT c.day, CAST(coalesce(s.revenue, 0) AS BIGINT) AS revenue FROM c LEFT JOIN s USING (day))
SELECT day, revenue, avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7 FROM f
"""


# -- branch_activity_span -----------------------------------------------------
def branch_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale day, active days, records and units per branch."""
    return (
        _source(spark, tables_dir)
        .where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            F.countDistinct("date_id").alias("active_days"),
            F.count(F.lit(1)).alias("records"),
            F.sum("units_sold").alias("units"),
        )
    )


BRANCH_ACTIVITY_SPAN_SQL = """
SELECT branch_id, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
       count(DISTINCT date_id) AS active_days, count(*) AS records, CAST(sum(units_sold) AS BIGINT) AS units
FROM cars_data WHERE branch_id IS NOT NULL GROUP BY 1
"""


# -- dormant_branches ---------------------------------------------------------
DORMANT_CUTOFF = "DT20240331"


def dormant_branches(spark: SparkSession, tables_dir: str, cutoff: str = DORMANT_CUTOFF) -> DataFrame:
    """Stored branches with no sale after ``cutoff``, with their last sale day."""
    last_sale = (
        _source(spark, tables_dir)
        .where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.max("date_id").alias("last_date_id"))
    )
    dim = read_table(spark, tables_dir, "dim_branch").where(F.col("branch_id").isNotNull())
    joined = dim.join(last_sale, "branch_id", "left")
    dormant = F.col("last_date_id").isNull() | (F.col("last_date_id") <= F.lit(cutoff))
    return joined.where(dormant).select("branch_id", "branch_name", "dim_branch_key", "last_date_id")


DORMANT_BRANCHES_SQL = f"""
SELECT d.branch_id, d.branch_name, d.dim_branch_key, s.last_date_id
FROM dim_branch d LEFT JOIN (SELECT branch_id, max(date_id) AS last_date_id FROM cars_data
                             WHERE branch_id IS NOT NULL GROUP BY 1) s USING (branch_id)
WHERE d.branch_id IS NOT NULL AND (s.last_date_id IS NULL OR s.last_date_id <= '{DORMANT_CUTOFF}')
"""
