"""ARIMA jobs against an independent computation on the same tables.

The series are built in DuckDB, each is fitted on its own with the
single-series kernel, and forecasts and errors are computed in plain
Python; the Spark jobs (batched fits, native forecasts and joins) must agree.
"""

import math

import duckdb
import numpy as np
import pytest

from epilake.models import arima_kernel as K
from epilake.plans import forecasting as Fc

_STATE = """
SELECT state, CAST(date AS DATE) AS date, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM read_parquet('{path}') WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def _state_series(folder):
    rows = duckdb.sql(_STATE.format(path=f"{folder}/county_cases.parquet")).fetchall()
    out = {}
    for state, date, cases, deaths in rows:
        for measure, v in (("cases", cases), ("deaths", deaths)):
            out.setdefault((state, measure), []).append((date, v))
    return out


def _forecast(y, steps):
    res = K.fit_values(np.array(y, dtype=float))
    if res["status"] != "ok":
        return None
    phi, nd = res["phi"], res["next_diff"]
    return [y[-1] + nd * (1 - phi ** h) / (1 - phi) for h in range(1, steps + 1)]


def test_state_forecasts_match_independent_fits(spark, sf001):
    series = _state_series(sf001)
    got = {}
    for r in Fc.arima_forecast_by_state(spark, sf001).collect():
        got.setdefault((r.state, r.measure), {})[r.step] = (r.date, r.forecast)
    expected_keys = set()
    for key, points in series.items():
        want = _forecast([v for _, v in points], 30)
        if want is None:
            continue
        expected_keys.add(key)
        steps = got[key]
        assert sorted(steps) == list(range(1, 31))
        last = points[-1][0]
        for h in range(1, 31):
            date, value = steps[h]
            assert (date - last).days == h
            assert value == pytest.approx(want[h - 1], rel=1e-6, abs=1e-6)
    assert set(got) == expected_keys


def test_tail_and_holdout_errors_match(spark, sf001):
    series = _state_series(sf001)
    tail = {(r.state, r.measure): r for r in Fc.arima_tail_error_by_state(spark, sf001).collect()}
    hold = {(r.state, r.measure): r for r in
            Fc.arima_holdout_error_by_state(spark, sf001).collect()}
    for key, points in series.items():
        y = [v for _, v in points]
        fc = _forecast(y, 30) if len(y) >= 30 else None
        if fc is not None:
            mse = sum((a - p) ** 2 for a, p in zip(y[-30:], fc)) / 30
            assert tail[key].mse == pytest.approx(mse, rel=1e-6, abs=1e-6)
            assert tail[key].rmse == round(math.sqrt(tail[key].mse), 2)
        else:
            assert key not in tail
        train = y[:-30]
        fc = _forecast(train, 30) if len(y) >= 40 else None
        if fc is not None:
            mse = sum((a - p) ** 2 for a, p in zip(y[-30:], fc)) / 30
            assert hold[key].n_train == len(train)
            assert hold[key].mse == pytest.approx(mse, rel=1e-6, abs=1e-6)
        else:
            assert key not in hold


def test_national_report_and_timeline(spark, sf001):
    nat = duckdb.sql(f"""
        SELECT CAST(date AS DATE), CAST(coalesce(sum(cases), 0) AS BIGINT),
               CAST(coalesce(sum(deaths), 0) AS BIGINT)
        FROM read_parquet('{sf001}/county_cases.parquet') WHERE date IS NOT NULL
        GROUP BY 1 ORDER BY 1""").fetchall()
    report = {r.measure: r for r in Fc.arima_report(spark, sf001).collect()}
    timeline = Fc.arima_history_with_forecast(spark, sf001).collect()
    for i, measure in ((1, "cases"), (2, "deaths")):
        y = [r[i] for r in nat]
        fc = _forecast(y, 30)
        mse = sum((a - p) ** 2 for a, p in zip(y[-30:], fc)) / 30
        assert report[measure].n_obs == len(y)
        assert report[measure].last_date == nat[-1][0]
        assert report[measure].mse == pytest.approx(mse, rel=1e-6)
        kinds = [r for r in timeline if r.measure == measure]
        assert sum(r.kind == "actual" for r in kinds) == len(y)
        future = sorted((r.date, r.value) for r in kinds if r.kind == "forecast")
        assert len(future) == 30 and future[0][0] > nat[-1][0]
        assert [v for _, v in future] == pytest.approx(fc, rel=1e-6)


def test_national_holdout_error(spark, sf001):
    nat = duckdb.sql(f"""
        SELECT CAST(coalesce(sum(cases), 0) AS BIGINT), CAST(coalesce(sum(deaths), 0) AS BIGINT)
        FROM read_parquet('{sf001}/county_cases.parquet') WHERE date IS NOT NULL
        GROUP BY CAST(date AS DATE) ORDER BY CAST(date AS DATE)""").fetchall()
    got = {r.measure: r for r in Fc.arima_holdout_error_national(spark, sf001).collect()}
    for i, measure in ((0, "cases"), (1, "deaths")):
        y = [r[i] for r in nat]
        fc = _forecast(y[:-30], 30)
        mse = sum((a - p) ** 2 for a, p in zip(y[-30:], fc)) / 30
        assert got[measure].n_train == len(y) - 30
        assert got[measure].mse == pytest.approx(mse, rel=1e-6)
