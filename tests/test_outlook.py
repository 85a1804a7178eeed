"""Ranges and reconciled forecasts against direct calculation, nearest places against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.models.arima import standard_errors
from epilake.operators.nearest import nearest_places
from epilake.plans import forecasting, outlook


def test_standard_errors_equal_the_sum_of_weights(spark):
    rows = [(0.9, -0.4, 4.0), (0.0, 0.0, 1.0), (-0.5, 0.99, 2.5), (0.999999, 0.1, 1.0)]
    made = spark.createDataFrame(rows, "phi double, theta double, sigma2 double") \
        .select("*", standard_errors(12).alias("errors")).collect()
    for r in made:
        # Weights of the summed ARMA(1,1) process, one by one.
        psi, total, squares = 1.0, 1.0, 1.0
        want = [math.sqrt(r["sigma2"])]
        for j in range(1, 12):
            psi = r["phi"] + r["theta"] if j == 1 else psi * r["phi"]
            total += psi
            squares += total ** 2
            want.append(math.sqrt(r["sigma2"] * squares))
        assert r["errors"] == pytest.approx(want, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ranges_hold_the_forecast_and_count_unseen_days(spark, request, folder):
    path = request.getfixturevalue(folder)
    made = outlook.arima_ranges_by_state(spark, path).collect()
    want = {(r["state"], r["measure"], r["step"]): r for r in forecasting.arima_forecast_by_state(spark, path).collect()}
    scored = {(r["state"], r["measure"]) for r in forecasting.arima_holdout_error_by_state(spark, path).collect()}
    assert len(made) == len(want) > 0
    for r in made:
        assert r["forecast"] == want[r["state"], r["measure"], r["step"]]["forecast"]
        assert r["date"] == want[r["state"], r["measure"], r["step"]]["date"]
        assert r["upper"] - r["forecast"] == pytest.approx(1.959964 * r["std_error"]) == r["forecast"] - r["lower"]
        assert (r["days_inside"] is not None) == ((r["state"], r["measure"]) in scored)
    assert all(0 <= r["days_inside"] <= 30 for r in made if r["days_inside"] is not None)


def _least_change(base: list[float], sums: np.ndarray) -> np.ndarray:
    """The forecasts of least weighted change under linear constraints, by their normal equations."""
    b = np.array(base)
    weighted = sums * b
    return b - weighted.T @ np.linalg.pinv(weighted @ sums.T) @ (sums @ b)


def test_reconciled_forecasts_change_least(spark):
    rng = random.Random(2)
    series = [("nation", "", ""), *[("state", s, "") for s in "ABC"], *[("county", s, f"{s}{i}") for s in "ABC" for i in range(4)]]
    sums = np.zeros((4, len(series)))
    for j, (level, state, _) in enumerate(series):
        if level == "nation":
            sums[0, j] = 1
        elif level == "state":
            sums[0, j], sums["ABC".index(state) + 1, j] = -1, 1
        else:
            sums["ABC".index(state) + 1, j] = -1
    bases = [[rng.uniform(0, 100) for _ in series] for _ in range(4)]
    bases[1][5] = bases[1][6] = 0.0
    bases[2][1] = 0.0  # a state without a forecast of its own
    bases[3][0] = 0.0
    rows = [(*s, step, b) for step, base in enumerate(bases) for s, b in zip(series, base)]
    made = outlook.reconcile(spark.createDataFrame(rows, "level string, state string, code string, step int, base double"), ["step"])
    found = {(r["step"], r["level"], r["state"], r["code"]): r["forecast"] for r in made.collect()}
    assert len(found) == len(rows)
    for step, base in enumerate(bases):
        assert [found[(step, *s)] for s in series] == pytest.approx(_least_change(base, sums).tolist(), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reconciled_forecasts_add_up(spark, request, folder):
    made = outlook.reconciled_forecasts(spark, request.getfixturevalue(folder)).cache()
    by_level = {r["level"]: r["total"] for r in made.groupBy("level").agg(F.sum("forecast").alias("total")).collect()}
    assert by_level["county"] == pytest.approx(by_level["state"]) == pytest.approx(by_level["nation"])
    counties = made.filter("level = 'county'").groupBy("state", "measure", "step").agg(F.sum("forecast").alias("counties"))
    apart = made.filter("level = 'state'").join(counties, on=["state", "measure", "step"]) \
        .filter("abs(forecast - counties) > 1e-6 * (1 + forecast)")
    assert apart.isEmpty() and made.filter("forecast < 0 or (base = 0 and forecast <> 0)").isEmpty()
    assert made.select("level", "state", "fips", "measure", "step").distinct().count() == made.count()


def test_nearest_places_equal_brute_force(spark):
    rng = random.Random(4)
    towns = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(6)]
    places = [(i, (lat + rng.gauss(0, 0.01), lon + rng.gauss(0, 0.01))) for i, (lat, lon) in enumerate(towns * 20)
              if abs(lat) < 89]
    places += [(900, (0.0, 180.0)), (800, (0.0, 180.0)), (700, (-90.0, 0.0)), (701, (10.0, 20.0)), (702, (-10.0, 20.0))]
    points = [(f"p{i}", (rng.uniform(-90, 90), rng.uniform(-180, 180))) for i in range(200)]
    points += [("date line", (0.0, -180.0)), ("pole", (90.0, 12.0)), ("other pole", (-90.0, 99.0)), ("tie", (0.0, 20.0)),
               ("same", places[0][1])]
    at = "at struct<latitude: double, longitude: double>"
    made = nearest_places(spark.createDataFrame(points, f"key string, {at}"),
                          spark.createDataFrame([((i,), p) for i, p in places], f"place struct<id: int>, {at}")).collect()

    def km(a, b):
        (y1, x1), (y2, x2) = ((math.radians(v) for v in p) for p in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2)
                                                     * math.sin((x2 - x1) / 2) ** 2)))

    assert len(made) == len(points)
    found = {r["key"]: r for r in made}
    for key, p in points:
        assert found[key]["distance_km"] == pytest.approx(min(km(p, q) for _, q in places), abs=1e-6)
    assert {k: found[k]["place"]["id"] for k in ("date line", "other pole", "tie")} == {"date line": 800, "other pole": 700, "tie": 701}
    none = spark.createDataFrame([], f"place struct<id: int>, {at}")
    assert nearest_places(spark.createDataFrame(points, f"key string, {at}"), none).isEmpty()
