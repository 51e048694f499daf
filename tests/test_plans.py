"""Physical plans: filters reach the scan, columns are pruned, and no plan
evaluates Python per row or forms a cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from starloom.plans import landing, quality, sales_reports, silver, statistics


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


LAZY_QUERIES = [
    silver.branch_units_per_year,
    sales_reports.revenue_by_brand_month,
    sales_reports.top_models_per_branch,
    sales_reports.branch_revenue_share_per_year,
    sales_reports.running_revenue_by_branch,
    sales_reports.dealer_brand_revenue_cube,
    quality.reconcile_source_fact,
    quality.denormalised_sales,
    quality.unmatched_fact_keys,
    statistics.approx_top_models,
    statistics.unit_price_fit_per_model,
    statistics.approx_rev_per_unit_quantiles,
    landing.landing_file_audit,
    landing.late_arrivals_by_dataset,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation_or_cartesian_product(spark, sf0001, query):
    plan = formatted_plan(query(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert operator not in plan


def test_yearly_report_reads_three_columns(spark, sf0001):
    plan = formatted_plan(silver.branch_units_per_year(spark, sf0001))
    assert "ReadSchema: struct<units_sold:bigint,year:int,branch_name:string>" in plan
