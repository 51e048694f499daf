"""Nearest vectors: exact scores, and recall against all comparisons."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, id int, vector string"


def test_recall_and_scores(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 32)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), None, None) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r[2] for r in mine], scores[[r[1] for r in mine]], atol=1e-12)
        hits += len({r[1] for r in mine} & set(np.argsort(-scores)[:5].tolist()))
    assert hits / 300 >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], None, None) for i in range(0, 20)]
    rows += [(30, [2.0, 0.0], 1, "x"), (31, None, None, None), (32, [0.0, 0.0], None, None), (33, [1.0, None], None, None), (34, [nan, 1.0], None, None), (35, [inf, 1.0], None, None), (36, [1.0], None, None), (None, [1.0, 0.0], None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(df, F.col("vec_id").isin(3, 31, 32), k=4).collect())
    assert found == [(3, 1, 0, 1.0), (3, 2, 1, 1.0), (3, 3, 2, 1.0), (3, 4, 4, 1.0)]
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(df.where("vec_id = 3"), F.lit(True)).count() == 0
