"""Branch segments and unit forecasts from the sales history.

Both reduce the source to small per-branch tables with partial aggregates
first; the clustering then runs on one feature vector per branch with
Spark ML, and the forecast shares the company's recent level out to branches.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import date_from_id, first_token
from starloom.sources.tables import read_source

SEGMENTS = 4
SEED = 7
PRICE_LEVELS = (0.25, 0.5, 0.75)


def branch_profiles(source: DataFrame) -> DataFrame:
    """One row per branch: its units, revenue and the shares of its units by
    car brand, calendar month and price level (quartile band of revenue per
    unit over all sales).

    The shares of a branch with few sales are mostly chance, so every branch's
    are drawn towards those of all branches, as if it had sold as many units
    more as the mean branch did, spread like everyone's.
    """
    rows = source.where(F.col("branch_id").isNotNull() & (F.col("units_sold") > 0)).select(
        "branch_id",
        "units_sold",
        "revenue",
        first_token("model_id").alias("brand"),
        date_from_id("date_id").alias("day"),
        (F.col("revenue") / F.col("units_sold")).alias("rpu"),
    )
    cuts = rows.agg(F.percentile_approx("rpu", list(PRICE_LEVELS), 10_000).alias("q")).first()["q"]
    level = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        level = F.when(F.col("rpu") <= F.lit(cuts[i]), F.lit(i)).otherwise(level)
    rows = rows.withColumn("level", level).withColumn("month", F.month("day"))
    # Brands form a short, bounded list (one row per brand to the driver).
    brands = sorted(r["brand"] for r in rows.select("brand").where(F.col("brand").isNotNull()).distinct().collect())
    # Pivot on a brand's position in the list: column names ignore case, and
    # brands differing only in case are distinct.
    rows = rows.withColumn("brand", F.array_position(F.array(*(F.lit(b) for b in brands)), F.col("brand")).cast("int"))
    totals = rows.groupBy("branch_id").agg(
        F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue")
    )
    shares = {
        "brand": (list(range(1, len(brands) + 1)), "brand"),
        "month": (list(range(1, 13)), "month"),
        "level": (list(range(len(cuts) + 1)), "level"),
    }
    profile = totals
    for prefix, (values, column) in shares.items():
        wide = rows.groupBy("branch_id").pivot(column, values).agg(F.sum("units_sold"))
        wide = wide.select("branch_id", *(F.coalesce(F.col(f"`{v}`"), F.lit(0)).alias(f"{prefix}_{v}") for v in values))
        profile = profile.join(wide, "branch_id")
    share_cols = [c for c in profile.columns if c.split("_", 1)[0] in shares]
    overall = profile.agg(F.avg("units").alias("units"), *(F.avg(c).alias(c) for c in share_cols)).first()
    drawn = [((F.col(c) + F.lit(overall[c])) / (F.col("units") + F.lit(overall["units"]))).alias(c) for c in share_cols]
    return profile.select("branch_id", "units", "revenue", *drawn)


def branch_sales_segments(spark: SparkSession, tables_dir: str, segments: int = SEGMENTS) -> DataFrame:
    """Branches grouped by k-means over their sales profiles.

    Brands, months and price levels count alike: each kind of share is scaled
    to the same total spread. Output: branch_id, segment, units, revenue, and
    each branch's distance to its segment centre in these units.
    """
    profiles = branch_profiles(read_source(spark, tables_dir)).checkpoint(eager=True)
    features = [c for c in profiles.columns if c not in ("branch_id", "units", "revenue")]
    variance = profiles.agg(*(F.var_pop(c).alias(c) for c in features)).first()
    spread = {kind: sum(variance[c] or 0 for c in features if c.startswith(kind)) ** 0.5 for kind in ("brand", "month", "level")}
    scaled = profiles.select("branch_id", "units", "revenue", *((F.col(c) / F.lit(spread[c.split("_", 1)[0]] or 1.0)).alias(c) for c in features))
    scaled = VectorAssembler(inputCols=features, outputCol="_features").transform(scaled)
    model = KMeans(k=segments, seed=SEED, featuresCol="_features", predictionCol="segment").fit(scaled)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "segment int, _centre array<double>"
    )
    out = model.transform(scaled).join(F.broadcast(centres), "segment")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("_centre"), vector_to_array(F.col("_features")), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select("branch_id", F.col("segment").cast("int"), "units", "revenue", distance.alias("distance"))


# -- monthly_units_forecast ----------------------------------------------------
HORIZON_MONTHS = 3
LEVEL_MONTHS = 3  # whose mean is the level that sales go on at
SHARE_MONTHS = 24  # in which a branch's share of all units is taken
LEAST_SHARE_MONTHS = 12  # the same for a new branch


def monthly_units(source: DataFrame) -> DataFrame:
    """Units per branch per calendar month, over rows with a real sale day."""
    rows = source.where(F.col("branch_id").isNotNull()).withColumn("_day", date_from_id("date_id"))
    return (
        rows.where(F.col("_day").isNotNull())
        .groupBy("branch_id", F.trunc("_day", "month").alias("month_start"))
        .agg(F.sum("units_sold").alias("units"))
    )


def forecast_units(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Units per branch for each of the ``horizon`` months after the last one.

    All branches together go on at the mean of the last three months, and a
    branch gets its share of that. Its share is taken over the last two years,
    or since its first sale if that is later, but over a year at least: a few
    months of one branch are mostly chance, while a change in the whole
    company's sales shows at once.
    A branch without sales in that time gets 0.

    ``monthly`` has branch_id, month_start and units. Output: branch_id,
    forecast_month (first day), units_forecast, share.
    """
    spark = monthly.sparkSession
    # One row per calendar month.
    totals = {r.month_start: float(r.units or 0) for r in monthly.groupBy("month_start").agg(F.sum("units").alias("units")).collect()}
    if not totals:
        return spark.createDataFrame([], "branch_id string, forecast_month date, units_forecast double, share double")
    last = max(totals)
    age = {month: (last.year - month.year) * 12 + last.month - month.month for month in totals}
    level = sum(n for month, n in totals.items() if age[month] < LEVEL_MONTHS) / LEVEL_MONTHS
    since = [sum(n for month, n in totals.items() if age[month] <= first) for first in range(SHARE_MONTHS)]
    recent = F.months_between(F.lit(last), F.col("month_start")).cast("int")
    branches = monthly.groupBy("branch_id").agg(
        F.coalesce(F.sum(F.when(recent < SHARE_MONTHS, F.col("units"))), F.lit(0)).alias("units"), F.greatest(F.least(F.max(recent), F.lit(SHARE_MONTHS - 1)), F.lit(LEAST_SHARE_MONTHS - 1)).alias("first")
    )
    share = F.coalesce(F.try_divide(F.col("units").cast("double"), F.get(F.array(*map(F.lit, since)), F.col("first"))), F.lit(0.0))
    months = F.explode(F.array(*(F.add_months(F.lit(last), h) for h in range(1, horizon + 1))))
    rows = branches.select("branch_id", months.alias("forecast_month"), F.greatest(share, F.lit(0.0)).alias("share"))
    return rows.select("branch_id", "forecast_month", (F.col("share") * F.lit(level)).alias("units_forecast"), "share")


def monthly_units_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Next quarter's monthly units per branch; see forecast_units()."""
    return forecast_units(monthly_units(read_source(spark, tables_dir)).checkpoint(eager=True), horizon)
