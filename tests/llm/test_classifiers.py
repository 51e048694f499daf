"""Quality and toxicity models on held-out rows of the test tables."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import quality, toxicity
from starloom.llm.linear_text import BITS, NgramFeatures


def test_held_out_quality(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = quality.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_held_out_toxicity(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumn("worse", F.col("toxic") * (1 - F.col("quality")))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = toxicity.fit_chain(labels.where(~fold), documents, ["toxic", "worse"])
    scored = toxicity.score_toxicity(documents.join(labels.where(fold), "doc_id"), models, ["toxic", "worse"]).join(labels, "doc_id")
    toxic = {r.toxic: r.p for r in scored.groupBy("toxic").agg(F.avg((F.col("p_toxic") >= toxicity.TOXIC_FROM).cast("int")).alias("p")).collect()}
    assert toxic[1] > 0.8 and toxic[0] < 0.02


def test_odd_rows_and_nothing_to_learn_from(spark, odd, odd_rows, empty):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (8, 1, None), (None, 1, 1), (99, 0, 0)], "doc_id long, quality int, toxic int")
    weights = quality.fit_quality(labels, odd)
    scores = [r.score for r in quality.score_quality(odd, weights).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(empty, weights).count() == 0
    assert quality.fit_quality(labels.limit(0), odd) is None
    assert {r.score for r in quality.score_quality(odd, None).collect()} == {0.5}
    models = toxicity.fit_chain(labels, odd, ["toxic"])
    assert toxicity.score_toxicity(odd, models, ["toxic"]).count() == len(odd_rows)
    assert toxicity.score_toxicity(odd, toxicity.fit_chain(labels, empty, ["toxic"]), ["toxic"]).agg(F.max("p_toxic")).first()[0] == 0


def test_quality_scores_few_texts_at_once(odd, capsys):
    quality.score_quality(odd, np.zeros(2**BITS + 1)).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_remembered_words_take_little_memory():
    features = NgramFeatures()
    tracemalloc.start()
    for i in range(0, 300_000, 1_000):
        features.of(" ".join(f"word{k}" for k in range(i, i + 1_000)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 20e6
