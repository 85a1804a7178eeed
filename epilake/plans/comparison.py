"""Which forecast to trust: models compared on days that none of them has seen.

Each series is cut before its last days. What comes before the cut trains
every method, and supplies the bounds that values are scaled by; what comes after only
scores the forecasts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.models.arima import arima_fit, arima_forecast, freeze, split_holdout
from epilake.models.lstm import EPOCHS, UNITS, lstm_forecast
from epilake.operators.metrics import rmse_column
from epilake.plans.common import load
from epilake.plans.neural import scaled_and_windows, trained_models
from epilake.plans.series_jobs import state_long

HORIZON = 30
MIN_POINTS = 40
METHODS = ("arima", "lstm", "last_value")


def compare_forecasts(long: DataFrame, keys: list[str], horizon: int = HORIZON, min_points: int = MIN_POINTS,
                      units: int = UNITS, epochs: int = EPOCHS) -> DataFrame:
    """Errors of ARIMA, LSTM and the last value on each series' last ``horizon`` points.

    Gives ``(*keys, n_train, arima_rmse, lstm_rmse, last_value_rmse, best)`` for
    series of at least ``min_points``. An error is NULL where its method cannot
    be fitted: ARIMA on training points that all rise alike, an LSTM on fewer
    than 19 of them or where training diverged. Of equal errors the method named first is best.
    """
    marked = freeze(split_holdout(long, keys, horizon, min_points))
    train = marked.filter(F.col("part") == "train").select(*keys, "date", "value")
    held = marked.filter(F.col("part") == "holdout").select(*keys, "step", F.col("value").cast("double").alias("actual"))
    last = train.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_train"),
                                    F.max_by("value", "date").cast("double").alias("last_value"))
    scaled, windows = scaled_and_windows(train, keys, fraction=1.0)
    forecasts = {"arima": arima_forecast(arima_fit(train, keys), keys, horizon),
                 "lstm": lstm_forecast(trained_models(windows, keys, units, epochs), scaled, keys, horizon, units)}
    steps = held.join(last, on=keys)
    for method, forecast in forecasts.items():
        steps = steps.join(forecast.select(*keys, "step", F.col("forecast").alias(method)), on=[*keys, "step"], how="left")
    errors = steps.groupBy(*keys, "n_train").agg(*[
        F.avg(F.pow(F.nanvl(F.col(m), F.lit(None)) - F.col("actual"), 2)).alias(m) for m in METHODS])
    scored = errors.select(*keys, "n_train", *[rmse_column(m, 2).alias(f"{m}_rmse") for m in METHODS])
    least = F.least(*[F.col(f"{m}_rmse") for m in METHODS])
    best = reduce(lambda rest, m: F.when(F.col(f"{m}_rmse") == least, F.lit(m)).otherwise(rest),
                  reversed(METHODS), F.lit(None))
    return scored.withColumn("best", best)


def forecast_comparison_by_state(spark: SparkSession, sf_dir: str, units: int = UNITS, epochs: int = EPOCHS) -> DataFrame:
    """Per state and measure, the method that forecast its last 30 days best."""
    long = state_long(load(spark, sf_dir, "county_cases"))
    return compare_forecasts(long, ["state", "measure"], units=units, epochs=epochs)
