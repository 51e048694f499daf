"""Statistics of prices and volumes: exact and approximate order statistics,
spread, regression fits and outliers.

Every aggregate here either combines partially on each task before the
shuffle (counts, sums, moments, sketches) or uses the global ranking of
``starloom.operators.ranking``; none gathers a group's values into one task,
so a model or brand holding a third of all rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ranking import exact_median
from starloom.operators.silver import build_silver
from starloom.sources.tables import read_source
from starloom.plans.silver import SILVER_SQL


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_silver(read_source(spark, tables_dir))


# -- median_rev_per_unit_by_brand ---------------------------------------------
def median_rev_per_unit_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median revenue per unit for each car brand (NULL brand included)."""
    rows = _silver(spark, tables_dir).select("car_brand", "rev_per_unit")
    return exact_median(rows, "car_brand", "rev_per_unit", "n", "median_rpu").select(
        "car_brand", "n", "median_rpu"
    )


MEDIAN_REV_PER_UNIT_BY_BRAND_SQL = f"""
SELECT car_brand, count(*) AS n, median(rev_per_unit) AS median_rpu
FROM ({SILVER_SQL}) WHERE rev_per_unit IS NOT NULL GROUP BY car_brand
"""


# -- rev_per_unit_stats_by_model ----------------------------------------------
def rev_per_unit_stats_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, extremes and sample standard deviation of revenue per unit
    per model; NULL statistics where a model has no value (or one, for the
    deviation)."""
    rows = _silver(spark, tables_dir).where(F.col("model_id").isNotNull())
    rpu = F.col("rev_per_unit")
    return rows.groupBy("model_id").agg(
        F.count(rpu).alias("n"),
        F.avg(rpu).alias("mean_rpu"),
        F.min(rpu).alias("min_rpu"),
        F.max(rpu).alias("max_rpu"),
        F.stddev_samp(rpu).alias("stddev_rpu"),
    )


REV_PER_UNIT_STATS_BY_MODEL_SQL = f"""
SELECT model_id, count(rev_per_unit) AS n, avg(rev_per_unit) AS mean_rpu, min(rev_per_unit) AS min_rpu,
       max(rev_per_unit) AS max_rpu, stddev_samp(rev_per_unit) AS stddev_rpu
FROM ({SILVER_SQL}) WHERE model_id IS NOT NULL GROUP BY model_id
"""


# -- approx_distinct_models_per_branch ----------------------------------------
# Relative standard deviation of the HyperLogLog++ sketch per branch: about
# 13 KB of registers per group, and estimates well inside 10% of the count.
DISTINCT_MODELS_RSD = 0.01


def approx_distinct_models_per_branch(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_MODELS_RSD) -> DataFrame:
    """Estimated distinct models per branch from a fixed-size sketch per group."""
    rows = read_source(spark, tables_dir).where(F.col("branch_id").isNotNull() & F.col("model_id").isNotNull())
    return rows.groupBy("branch_id").agg(F.approx_count_distinct("model_id", rsd).cast("bigint").alias("est_models"))


# -- approx_rev_per_unit_quantiles --------------------------------------------
QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Rank error of the quantile sketch is n / accuracy: 0.01% of the rows.
QUANTILE_ACCURACY = 10_000


def approx_rev_per_unit_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and the 90th percentile of revenue per unit per brand.

    Each is a value of the data whose rank is within n / accuracy of the exact
    one; the sketch per group has bounded size and merges across tasks.
    """
    rows = _silver(spark, tables_dir).where(F.col("rev_per_unit").isNotNull())
    q = F.percentile_approx("rev_per_unit", list(QUANTILES), accuracy)
    agg = rows.groupBy("car_brand").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "car_brand", "n", *(F.col("_q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(QUANTILES))
    )


# -- approx_top_models --------------------------------------------------------
TOP_MODEL_SHARE = 0.01


def approx_top_models(spark: SparkSession, tables_dir: str, share: float = TOP_MODEL_SHARE) -> DataFrame:
    """Models selling at least ``share`` of all units.

    Per-model unit sums combine on every task before the shuffle, so the
    counts are exact at the cost of one row per model per task; the total is
    one more scalar aggregate of the same scan.
    """
    rows = read_source(spark, tables_dir).where(F.col("model_id").isNotNull() & (F.col("units_sold") > 0))
    per_model = rows.groupBy("model_id").agg(F.sum("units_sold").alias("est_units"))
    total = rows.agg(F.sum("units_sold").alias("_total"))
    return (
        per_model.crossJoin(F.broadcast(total))
        .where(F.col("est_units") >= F.col("_total") * F.lit(share))
        .select("model_id", F.col("est_units").cast("bigint").alias("est_units"))
    )


APPROX_TOP_MODELS_SQL = f"""
WITH r AS (SELECT model_id, units_sold FROM cars_data WHERE model_id IS NOT NULL AND units_sold > 0),
t AS (SELECT sum(units_sold) AS total FROM r)
SELECT model_id, CAST(sum(units_sold) AS BIGINT) AS est_units FROM r GROUP BY model_id
HAVING sum(units_sold) >= (SELECT total FROM t) * {TOP_MODEL_SHARE}
"""


# -- unit_price_fit_per_model -------------------------------------------------
def unit_price_fit_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of revenue on units per model: the unit price
    (slope), the fixed part (intercept) and the coefficient of determination.

    Built from population moments that merge across tasks: slope =
    cov(x, y) / var(x), intercept = mean(y) - slope * mean(x), r2 = corr^2.
    """
    x, y = F.col("units_sold").cast("double"), F.col("revenue").cast("double")
    rows = read_source(spark, tables_dir).where(
        F.col("model_id").isNotNull() & F.col("revenue").isNotNull() & F.col("units_sold").isNotNull()
    )
    m = rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        (F.min(x) < F.max(x)).alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    # Rounding can leave a tiny variance of equal values, so ask the values.
    fits = (F.col("n") >= 2) & F.col("_x_varies")
    slope = F.when(fits, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(fits & F.col("_y_varies"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return m.select(
        "model_id",
        "n",
        slope.alias("slope"),
        F.when(fits, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


UNIT_PRICE_FIT_PER_MODEL_SQL = """
SELECT model_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(units_sold) > 0 THEN regr_slope(revenue, units_sold) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(units_sold) > 0 THEN regr_intercept(revenue, units_sold) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(units_sold) > 0 AND var_pop(revenue) > 0
            THEN regr_r2(revenue, units_sold) END AS r2
FROM cars_data
WHERE model_id IS NOT NULL AND revenue IS NOT NULL AND units_sold IS NOT NULL
GROUP BY model_id
"""


# -- rev_per_unit_outliers ----------------------------------------------------
OUTLIER_THRESHOLD = 5.0


def rev_per_unit_outliers(spark: SparkSession, tables_dir: str, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Sales whose revenue per unit lies more than ``threshold`` median
    absolute deviations from their model's median.

    Two exact medians per model (of the values, then of the deviations), each
    from the global ranking, so no model's rows are held by one task.
    """
    rows = _silver(spark, tables_dir).where(F.col("model_id").isNotNull() & F.col("rev_per_unit").isNotNull())
    rows = rows.select("branch_id", "dealer_id", "model_id", "date_id", "revenue", "units_sold", "rev_per_unit")
    medians = exact_median(rows, "model_id", "rev_per_unit", "_n", "model_median").drop("_n")
    with_median = rows.join(medians, "model_id")
    deviation = F.abs(F.col("rev_per_unit") - F.col("model_median"))
    mads = exact_median(with_median.withColumn("_dev", deviation), "model_id", "_dev", "_n", "_mad").drop("_n")
    scored = with_median.join(mads, "model_id").withColumn("_d", deviation)
    return scored.where((F.col("_mad") > 0) & (F.col("_d") > F.lit(threshold) * F.col("_mad"))).select(
        "branch_id",
        "dealer_id",
        "model_id",
        "date_id",
        "revenue",
        "units_sold",
        "rev_per_unit",
        "model_median",
        (F.col("_d") / F.col("_mad")).alias("score"),
    )


REV_PER_UNIT_OUTLIERS_SQL = f"""
WITH r AS (SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, rev_per_unit
           FROM ({SILVER_SQL}) WHERE model_id IS NOT NULL AND rev_per_unit IS NOT NULL),
m AS (SELECT model_id, median(rev_per_unit) AS model_median FROM r GROUP BY model_id),
d AS (SELECT r.model_id, median(abs(r.rev_per_unit - m.model_median)) AS mad
      FROM r JOIN m ON r.model_id = m.model_id GROUP BY r.model_id)
SELECT r.branch_id, r.dealer_id, r.model_id, r.date_id, r.revenue, r.units_sold, r.rev_per_unit, m.model_median,
       abs(r.rev_per_unit - m.model_median) / d.mad AS score
FROM r JOIN m ON r.model_id = m.model_id JOIN d ON r.model_id = d.model_id
WHERE d.mad > 0 AND abs(r.rev_per_unit - m.model_median) > {OUTLIER_THRESHOLD} * d.mad
"""
