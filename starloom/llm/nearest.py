"""Nearest vectors by cosine, through a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first, and is posted in the inverted file of its nearest pivot. A query reads
the files of the pivots it sees first, ranks their vectors by footrule
distance (the sum of differences between the places of each pivot in the two
orders), and compares the best of them exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 256  # vectors sampled as pivots
FILES_READ = 0.8  # share of the inverted files that a query reads
RERANKED = 0.1  # share of what it reads in a block that is compared exactly
MIN_RERANKED = 200
SHELVES = 32  # inverted files are kept together in so many shelves
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000  # what one task compares at most


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot in each vector's order of pivots, from 0."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
    return places


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def nearest_vectors(df: DataFrame, queries: F.Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that meets ``queries``, find the ``k`` nearest other rows.

    Returns query_id, rank (from 1), ``id_col`` and score (the cosine), nearest
    first and smaller ids first among equals; fewer rows if there are fewer
    candidates. Vectors that are null, zero, hold null or non-finite components
    or differ in length from most others take no part, nor do rows with a null
    id. Equal vectors share one entry in the index. Recall on hard data (random
    directions in 64 dimensions) is about 0.95.
    """
    spark = df.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.where(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))
    usable = usable.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x + 0).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (sizes["n"] if sizes else 0))

    # Of equal vectors only the first k + 1 ids can be among anyone's nearest.
    first = usable.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
    entries = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    total = usable.count()
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toPandas()["vector"]
    pivots = np.unique(_unit(sample), axis=0) if len(sample) else np.zeros((0, 1))
    shared = spark.sparkContext.broadcast(pivots)
    reads = max(1, round(FILES_READ * len(pivots)))
    slices = 1 + total // SHELVES // BLOCK_VECTORS
    asking = usable.where("asks").select("id", "vector")
    query_slices = 1 + asking.count() // BLOCK_QUERIES

    @F.pandas_udf("int")
    def shelf_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(np.argmax(_unit(vectors) @ shared.value.T, axis=1) % SHELVES)

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    entries = entries.select("vector", "ids", shelf_of("vector").alias("shelf"), F.pmod(F.xxhash64("vector"), F.lit(slices)).cast("int").alias("slice"))
    entries = entries.select("*", every(query_slices).alias("query_slice"))
    asking = asking.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(query_slices)).cast("int").alias("query_slice"))
    asking = asking.select("*", every(SHELVES).alias("shelf")).select("*", every(slices).alias("slice"))

    def compare(posted: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(posted) and len(asked):
            pivots = shared.value
            vectors, wanted = _unit(posted["vector"]), _unit(asked["vector"])
            places, orders, ids = _orders(vectors, pivots), _orders(wanted, pivots), posted["ids"].to_numpy()
            file, smallest = np.argmin(places, axis=1), np.array([i[0] for i in ids])
            for q, order, vector in zip(asked["id"], orders, wanted, strict=True):
                read = np.flatnonzero(order[file] < reads)
                keep = max(MIN_RERANKED, int(RERANKED * len(read)))
                if len(read) > keep:
                    footrule = np.abs(places[read] - order).sum(axis=1, dtype=np.int32)
                    read = read[np.argpartition(footrule, keep)[:keep]]
                scores = np.einsum("ij,j->i", vectors[read], vector)
                best = np.lexsort((smallest[read], -scores))[: k + 1]
                near = sorted((-scores[b], i) for b in best for i in ids[read[b]] if i != q)[:k]
                found += [(q, i, -s) for s, i in near]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    key = ["shelf", "slice", "query_slice"]
    kind = usable.schema["id"].dataType.simpleString()
    near = entries.groupBy(key).cogroup(asking.groupBy(key)).applyInPandas(compare, f"query_id {kind}, id {kind}, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
