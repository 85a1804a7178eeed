"""Regression and ARIMA: worked examples, reference SQL and likelihood checks."""

import math

import numpy as np
import pytest

from epilake.models import arima_kernel as K
from epilake.models.arima import arima_fit, arima_forecast
from epilake.models.linear import linear_fit
from epilake.plans import regression as Rg
from tests.conftest import duck_rows, rows_of


def _close(a, b, rel=1e-7):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x == pytest.approx(y, rel=rel, abs=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def test_regression_worked_example(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 5), (4, 8)], "x long, y long")
    r = linear_fit(df, "x", "y").collect()[0]
    assert r.n == 4
    assert r.slope == pytest.approx(1.9)
    assert r.intercept == pytest.approx(0.0, abs=1e-12)
    assert r.rmse == pytest.approx(0.418330, abs=1e-6)
    assert r.r2 == pytest.approx(0.962667, abs=1e-6)


def test_regression_degenerate_inputs(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 3, 5), ("b", 1, 2), ("b", 2, 2)],
                               "k string, x long, y long")
    got = {r.k: r for r in linear_fit(df, "x", "y", ["k"]).collect()}
    assert got["a"].slope == 0.0 and got["a"].intercept == 3.0 and got["a"].r2 == 0.0
    assert got["b"].slope == 0.0 and got["b"].r2 == 1.0 and got["b"].rmse == 0.0


@pytest.mark.parametrize("job,sql", [(Rg.regression_report, Rg.REGRESSION_REPORT_SQL),
                                     (Rg.regression_by_state, Rg.REGRESSION_BY_STATE_SQL)])
def test_regression_matches_sql(spark, sf001, job, sql):
    _close(rows_of(job(spark, sf001)), duck_rows(sql, sf001))


def _dense_objective(d, phi, theta):
    m = d.size
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    k = np.abs(np.subtract.outer(np.arange(m), np.arange(m)))
    cov = np.where(k == 0, g0, g1 * phi ** np.maximum(k - 1, 0))
    _, logdet = np.linalg.slogdet(cov)
    s = d @ np.linalg.solve(cov, d)
    return m * math.log(s / m) + logdet


def _simulate(phi, theta, m, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=m + 300)
    d = np.zeros(m + 300)
    for t in range(1, m + 300):
        d[t] = phi * d[t - 1] + e[t] + theta * e[t - 1]
    return d[300:]


def test_innovations_equal_dense_likelihood():
    d = _simulate(0.5, -0.2, 40, 3)
    for phi, theta in [(0.5, 0.2), (-0.8, 0.9), (0.995, -0.6), (0.0, 0.0)]:
        ours = K.objective(d, np.array([math.atanh(phi)]), np.array([math.atanh(theta)]))[0]
        assert ours == pytest.approx(_dense_objective(d, phi, theta), rel=1e-10, abs=1e-10)


@pytest.mark.parametrize("phi,theta", [(0.6, -0.3), (-0.5, -0.3), (0.9, 0.3)])
def test_recovers_known_coefficients(phi, theta):
    y = np.concatenate([[0.0], np.cumsum(_simulate(phi, theta, 3000, 11))])
    res = K.fit_values(y)
    assert res["status"] == "ok"
    assert res["phi"] == pytest.approx(phi, abs=0.06)
    assert res["theta"] == pytest.approx(theta, abs=0.06)


def test_fit_is_no_worse_than_a_dense_grid():
    d = _simulate(0.7, -0.4, 300, 5)
    phi, theta = K.maximise(d)
    ours = K.objective(d, np.array([math.atanh(phi)]), np.array([math.atanh(theta)]))[0]
    axis = np.linspace(-7.6, 7.6, 201)
    uu, vv = (a.ravel() for a in np.meshgrid(axis, axis, indexing="ij"))
    assert ours <= K.objective(d, uu, vv).min() + 1e-9


def test_status_and_forecast_in_spark(spark):
    import datetime as dt
    day = dt.date(2020, 3, 1)
    rows = [("short", day + dt.timedelta(i), float(i)) for i in range(3)]
    rows += [("flat", day + dt.timedelta(i), 5.0 + 2 * i) for i in range(10)]
    y = np.concatenate([[0.0], np.cumsum(_simulate(0.5, 0.1, 60, 2))]) * 100 + 1e4
    rows += [("ok", day + dt.timedelta(i), float(round(v))) for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "k string, date date, value double")
    models = arima_fit(df, ["k"])
    got = {r.k: r for r in models.collect()}
    assert got["short"].status == "short" and got["short"].phi is None
    assert got["flat"].status == "constant"
    ok = got["ok"]
    assert ok.status == "ok" and ok.n_obs == len(y) and ok.last_value == round(y[-1])
    fc = {r.step: r for r in arima_forecast(models, ["k"], 3).collect()}
    assert set(fc) == {1, 2, 3}
    want = [ok.last_value + ok.next_diff * (1 - ok.phi ** h) / (1 - ok.phi) for h in (1, 2, 3)]
    assert [fc[h].forecast for h in (1, 2, 3)] == pytest.approx(want)
    assert fc[1].date == ok.last_date + dt.timedelta(1)


def test_forecast_closed_form(spark):
    import datetime as dt
    models = spark.createDataFrame(
        [("a", 3, 0.5, 0.0, 1.0, dt.date(2020, 2, 27), 100, 8.0, "ok")],
        "k string, n_obs int, phi double, theta double, sigma2 double, last_date date, "
        "last_value bigint, next_diff double, status string")
    fc = arima_forecast(models, ["k"], 3).orderBy("step").collect()
    assert [r.forecast for r in fc] == pytest.approx([108.0, 112.0, 114.0])
    assert [r.date for r in fc] == [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    assert fc[0].__fields__ == ["k", "step", "date", "forecast"]
