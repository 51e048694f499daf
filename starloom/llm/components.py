"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import new_work_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) between integers, return every linked node with the
    smallest node it can reach: node, component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each node points its neighbours to its smallest one, until every component
    is a star around its smallest node. A step sends one row per link, also for
    nodes with very many links. Null ends and self-links are ignored.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "components")
        df.where("a > b").distinct().write.parquet(path)
        kept = spark.read.parquet(path)
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large, _ = stored(large)
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)
        links, new = stored(small)
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
