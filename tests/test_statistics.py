"""Approximate statistics stay inside their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from starloom.plans import statistics


def source_rows(tables):
    return pq.read_table(f"{tables}/cars_data.parquet").to_pylist()


def test_distinct_models_estimates_are_close(spark, sf001):
    exact = defaultdict(set)
    for r in source_rows(sf001):
        if r["branch_id"] is not None and r["model_id"] is not None:
            exact[r["branch_id"]].add(r["model_id"])
    got = {r["branch_id"]: r["est_models"] for r in statistics.approx_distinct_models_per_branch(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[b] - len(m)) / len(m) for b, m in exact.items()]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_quantiles_are_values_with_ranks_near_the_exact_rank(spark, sf001):
    values = defaultdict(list)
    for r in source_rows(sf001):
        if r["revenue"] is not None and r["units_sold"]:
            brand = None if r["model_id"] is None else r["model_id"].split("-")[0]
            values[brand].append(r["revenue"] / r["units_sold"])
    rows = statistics.approx_rev_per_unit_quantiles(spark, sf001).collect()
    assert {r["car_brand"] for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r["car_brand"]])
        n = len(vs)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = r[col]
            target = math.ceil(q * n)
            low = np.searchsorted(vs, v, side="left") + 1
            high = np.searchsorted(vs, v, side="right")
            assert low <= high, "the estimate is a value of the data"
            slack = max(1, 0.01 * n)
            assert low - slack <= target <= high + slack


def test_top_models_cover_every_heavy_model(spark, sf001):
    units = defaultdict(int)
    for r in source_rows(sf001):
        if r["model_id"] is not None and r["units_sold"] is not None and r["units_sold"] > 0:
            units[r["model_id"]] += r["units_sold"]
    total = sum(units.values())
    got = {r["model_id"]: r["est_units"] for r in statistics.approx_top_models(spark, sf001).collect()}
    assert {m for m, u in units.items() if u >= 0.011 * total} <= set(got)
    assert all(units[m] >= 0.009 * total and abs(u - units[m]) <= 0.001 * total for m, u in got.items())


def test_unit_price_fit_agrees_with_numpy(spark, sf0001):
    pairs = defaultdict(list)
    for r in source_rows(sf0001):
        if r["model_id"] is not None and r["revenue"] is not None and r["units_sold"] is not None:
            pairs[r["model_id"]].append((r["units_sold"], r["revenue"]))
    got = {r["model_id"]: r for r in statistics.unit_price_fit_per_model(spark, sf0001).collect()}
    for model, xy in pairs.items():
        x, y = np.array(xy, dtype=float).T
        row = got[model]
        assert row["n"] == len(xy)
        if len(xy) < 2 or np.all(x == x[0]):
            assert row["slope"] is None and row["r2"] is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-3)
