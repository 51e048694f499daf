"""Predict toxicity categories of whole documents with a classifier chain.

The categories are predicted one after another. Each model sees the text's
words and the probabilities of the categories before it. While training, those
probabilities come from models that have not seen the row (out of fold), so
later models learn how far earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.linear_text import Ftrl, WordFeatures, fit_shards, probability, training_sample

MAX_TRAINING_ROWS = 20_000
TOXIC_FROM = 0.3  # few texts are toxic, so an even chance is already rare
FOLDS = 3
PASSES = 5
# Toxic at all; toxic within otherwise good prose; toxic within junk.
CATEGORIES = ["toxic", "toxic_prose", "toxic_junk"]


def _model(extra: int) -> Ftrl:
    return Ftrl(extra, alpha=4.0, l1=2.0)


def fit_chain(labels: DataFrame, documents: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> list[np.ndarray] | None:
    """Learn one model for each 0/1 label column in ``categories``, in that
    order, from at most ``max_rows`` labelled rows. None if there are none."""

    def fit(rows: pd.DataFrame) -> list[np.ndarray]:
        features = WordFeatures()
        texts = [features.of(t) for t in rows["text"]]
        fold = np.arange(len(texts)) % FOLDS
        earlier = np.zeros((len(texts), 0))
        models = []
        for category in categories:
            label = rows[category].to_numpy()
            models.append(_model(earlier.shape[1]).fit(texts, earlier, label, PASSES))
            out_of_fold = np.zeros(len(texts))
            for k in range(FOLDS):
                seen, unseen = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                part = _model(earlier.shape[1]).fit([texts[i] for i in seen], earlier[seen], label[seen], PASSES)
                out_of_fold[unseen] = [probability(part, texts[i], earlier[i]) for i in unseen]
            earlier = np.column_stack([earlier, out_of_fold])
        return models

    return fit_shards(training_sample(labels, documents, id_col, text_col, categories, max_rows), fit)


def score_toxicity(df: DataFrame, models: list[np.ndarray] | None, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and one probability column ``p_<category>`` per category.

    Every row yields one row, repeated and null ids included. Null and empty
    texts are scored as empty. Without fitted models all probabilities are 0.
    """
    texts = df.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    if models is None:
        return texts.select(F.col("_id").alias(id_col), *[F.lit(0.0).alias(f"p_{c}") for c in categories])
    shared = df.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("array<double>")
    def chain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = WordFeatures()
        for batch in batches:
            found = []
            for text in batch:
                words, earlier = features.of(text), []
                for weights in shared.value:
                    earlier.append(probability(weights, words, np.array(earlier)))
                found.append(earlier)
            yield pd.Series(found)

    scored = texts.select(F.col("_id").alias(id_col), chain("_text").alias("_p"))
    return scored.select(id_col, *[F.col("_p")[i].alias(f"p_{c}") for i, c in enumerate(categories)])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity probabilities of every document and whether it is toxic."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        "doc_id",
        "toxic",
        (F.col("toxic") * F.col("quality")).alias("toxic_prose"),
        (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"),
    )
    scored = score_toxicity(documents, fit_chain(labels, documents, CATEGORIES), CATEGORIES)
    return scored.select("doc_id", (F.col("p_toxic") >= TOXIC_FROM).alias("is_toxic"), *[f"p_{c}" for c in CATEGORIES])
