"""Branch segments and the monthly forecast against plain recomputations."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pyarrow.parquet as pq

from starloom.plans import segments


def valid_monthly(tables):
    df = pq.read_table(f"{tables}/cars_data.parquet").to_pandas()
    df = df[df.branch_id.notna()]
    day = pd.to_datetime(df.date_id.str.slice(2), format="%Y%m%d", errors="coerce")
    ok = df.date_id.fillna("").str.fullmatch(r"DT[0-9]{8}") & day.notna()
    df = df[ok].assign(month_start=day[ok].dt.to_period("M").dt.to_timestamp())
    return df.groupby(["branch_id", "month_start"]).units_sold.sum().reset_index()


def test_forecast_matches_a_plain_recomputation(spark, sf0001):
    monthly = valid_monthly(sf0001)
    last = monthly.month_start.max()
    got = {(r["branch_id"], r["forecast_month"]): r["units_forecast"] for r in segments.monthly_units_forecast(spark, sf0001).collect()}
    assert len(got) == 3 * monthly.branch_id.nunique()
    back = (last.year - monthly.month_start.dt.year) * 12 + (last.month - monthly.month_start.dt.month)
    level = monthly.units_sold[back < 3].sum() / 3
    for branch, g in monthly.groupby("branch_id"):
        window = back <= min(max(back[g.index].max(), 11), 23)
        expected = max(0, level * g.units_sold[window[g.index]].sum() / monthly.units_sold[window].sum())
        for h in (1, 2, 3):
            target = last + pd.DateOffset(months=h)
            assert math.isclose(got[(branch, dt.date(target.year, target.month, 1))], expected, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_beats_the_three_month_mean_over_a_held_out_year(spark, data_root):
    errors, plain = [], []
    monthly = valid_monthly(f"{data_root}/sf0.1").rename(columns={"units_sold": "units"})
    last = monthly.month_start.max()
    for quarters in (1, 2, 3, 4):
        end = last - pd.DateOffset(months=3 * quarters)
        seen = monthly[monthly.month_start <= end]
        rows = spark.createDataFrame(seen.assign(month_start=seen.month_start.dt.date), "branch_id string, month_start date, units long")
        forecast = segments.forecast_units(rows).toPandas()
        months = [end + pd.DateOffset(months=h) for h in (1, 2, 3)]
        sold = monthly.set_index(["branch_id", "month_start"]).units
        mean = seen[seen.month_start > end - pd.DateOffset(months=3)].groupby("branch_id").units.sum() / 3
        actual = [[sold.get((branch, month), 0) for month in months] for branch in forecast.branch_id.unique()]
        wide = forecast.pivot(index="branch_id", columns="forecast_month", values="units_forecast").loc[forecast.branch_id.unique()]
        errors.append(abs(wide.to_numpy() - actual).mean())
        plain.append(abs(mean.reindex(wide.index).fillna(0).to_numpy()[:, None] - actual).mean())
    # All sales tripled within one of the quarters, which neither can foresee.
    assert errors[0] < 0.95 * plain[0] and sum(errors) < 0.95 * sum(plain), (errors, plain)


def test_every_selling_branch_gets_one_repeatable_segment(spark, sf0001):
    first = {r["branch_id"]: r["segment"] for r in segments.branch_sales_segments(spark, sf0001).collect()}
    second = {r["branch_id"]: r["segment"] for r in segments.branch_sales_segments(spark, sf0001).collect()}
    df = pq.read_table(f"{sf0001}/cars_data.parquet").to_pandas()
    selling = set(df[df.branch_id.notna() & (df.units_sold > 0)].branch_id)
    assert set(first) == selling
    assert set(first.values()) <= set(range(segments.SEGMENTS))
    assert first == second


def test_no_segment_holds_nearly_all_units(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        rows = segments.branch_sales_segments(spark, f"{data_root}/{folder}").toPandas()
        share = rows.groupby("segment").units.sum() / rows.units.sum()
        assert len(share) == segments.SEGMENTS and share.max() < 0.75, share
