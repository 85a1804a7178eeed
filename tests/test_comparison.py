"""Saved models are trained once, and no forecast depends on the days it is scored on."""

import datetime as dt

import pytest

from epilake.models import lstm as M
from epilake.plans import comparison as C
from epilake.plans import forecasting
from epilake.plans import neural as N

KEYS = ["state", "measure"]
SCHEMA = "state string, measure string, date date, value bigint"


def _series(spark, values: dict[str, list[int]]):
    day = dt.date(2020, 3, 1)
    return spark.createDataFrame([(s, "cases", day + dt.timedelta(i), v) for s, vs in values.items()
                                  for i, v in enumerate(vs)], SCHEMA)


def test_only_new_or_changed_series_are_trained(spark, tmp_path, monkeypatch):
    store, trained = str(tmp_path / "models"), []
    fit = M.lstm_fit

    def counted(windows, *args):
        trained.append(sorted(r[0] for r in windows.select("state").distinct().collect()))
        return fit(windows, *args)

    monkeypatch.setattr(M, "lstm_fit", counted)
    series = {s: [k * i * i for i in range(60)] for s, k in (("a", 1), ("b", 2))}

    def models(values, epochs=2):
        _, windows = N.scaled_and_windows(_series(spark, values), KEYS)
        made = M.saved_models(windows, KEYS, store, "linear", 4, epochs)
        return {r["state"]: r.asDict() for r in made.collect()}

    first = models(series)
    assert models(series) == first and trained == [["a", "b"]]
    longer = {**series, "b": [*series["b"], 9], "c": series["a"]}
    assert models(longer)["a"] == first["a"] and trained[1:] == [["b", "c"]]
    assert models(series, epochs=3)["a"]["loss"] != first["a"]["loss"] and trained[2:] == [["a", "b"]]


def test_held_out_days_only_score(spark):
    base = [3 * i * i + 5 * i for i in range(70)]
    one = _series(spark, {"a": base, "short": base[:39], "flat": [7] * 60, "few": base[:45]})
    two = _series(spark, {"a": base[:40] + [v + 1000 for v in base[40:]]})
    first, second = (C.compare_forecasts(df, KEYS, units=4, epochs=2) for df in (one, two))
    rows = {r["state"]: r for r in first.collect()}
    assert set(rows) == {"a", "flat", "few"} and rows["a"]["n_train"] == 40
    assert rows["few"]["lstm_rmse"] is None and rows["few"]["arima_rmse"] is not None
    assert rows["flat"]["arima_rmse"] is None and rows["flat"]["last_value_rmse"] == 0
    errors = [v - base[39] for v in base[40:]]
    assert rows["a"]["last_value_rmse"] == round((sum(e * e for e in errors) / 30) ** 0.5, 2)
    least = min(m for m in (rows["a"][f"{n}_rmse"] for n in C.METHODS))
    assert rows["a"][f"{rows['a']['best']}_rmse"] == least
    # The same forecasts against values that are all 1000 higher.
    shifted = second.first()
    assert shifted["last_value_rmse"] == pytest.approx((sum((e + 1000) ** 2 for e in errors) / 30) ** 0.5, abs=0.01)
    train = one.filter("state = 'a' and date < '2020-04-10'")
    scaled, windows = N.scaled_and_windows(train, KEYS, 1.0)
    forecast = M.lstm_forecast(N.trained_models(windows, KEYS, 4, 2), scaled, KEYS, 30, 4).orderBy("step").collect()
    for row, add in ((rows["a"], 0), (shifted, 1000)):
        want = (sum((r["forecast"] - v - add) ** 2 for r, v in zip(forecast, base[40:])) / 30) ** 0.5
        assert row["lstm_rmse"] == pytest.approx(want, abs=0.01)


def test_arima_errors_equal_the_holdout_job(spark, sf0001):
    made = {(r["state"], r["measure"]): r for r in C.forecast_comparison_by_state(spark, sf0001, 4, 1).collect()}
    want = forecasting.arima_holdout_error_by_state(spark, sf0001).collect()
    assert want and {k for k, r in made.items() if r["arima_rmse"] is not None} == {(r["state"], r["measure"]) for r in want}
    assert all(made[r["state"], r["measure"]]["arima_rmse"] == r["rmse"] for r in want)
