"""Score the quality of whole documents with a linear n-gram classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.linear_text import Ftrl, NgramFeatures, fit_shards, probability, training_sample

MAX_TRAINING_ROWS = 20_000
KEEP_FROM = 0.3  # documents that score less are rejected
FOLDS = 5

NOTHING = np.zeros(0)


def fit_quality(labels: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray | None:
    """Learn the weights of good (label 1) against bad (0) texts from at most
    ``max_rows`` labelled rows. None if nothing is labelled."""

    def fit(rows: pd.DataFrame) -> list[np.ndarray]:
        features = NgramFeatures()
        return [Ftrl().fit([features.of(t) for t in rows["text"]], np.zeros((len(rows), 0)), rows[label_col].to_numpy())]

    fitted = fit_shards(training_sample(labels, documents, id_col, text_col, [label_col], max_rows), fit)
    return fitted and fitted[0]


def score_quality(df: DataFrame, weights: np.ndarray | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is good, from its text alone.

    Every row stays, with all its columns; a column that is already called
    ``score_col`` is replaced. Null and empty texts get the score of an empty
    text. Without a fitted model all scores are 0.5.
    """
    if weights is None:
        return df.withColumn(score_col, F.lit(0.5))
    shared = df.sparkSession.sparkContext.broadcast(weights)
    features = NgramFeatures()  # every task gets a copy of its own

    # Arrow would hand over 10,000 whole texts at a time, which take much memory
    # in the executor and its Python worker. Without it, Spark passes 100.
    @F.udf("double", useArrow=False)
    def score(text: str | None) -> float:
        return probability(shared.value, features.of(text or ""), NOTHING)

    return df.withColumn(score_col, score(F.col(text_col)))


def held_out(id_col: str) -> F.Column:
    """Whether a row is in the fold that is kept back from training."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept, learned from
    the labelled documents outside the held-out fold."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    scored = score_quality(documents, fit_quality(labels, documents))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
