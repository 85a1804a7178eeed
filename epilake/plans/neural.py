"""LSTM jobs: per-state training, test scoring, rolling forecasts, national report.

Series are scaled to [0, 1] over their whole length (test period included),
cut into 18-day lag windows, and split chronologically at
``floor(0.8 * n)`` windows, ``n`` being the series length. Cases use a ReLU
output and deaths a linear one; cases roll 15 days ahead and deaths 18. Trained
models are kept under the output root and serve every job that needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.models.arima import freeze
from epilake.models import lstm as M
from epilake.models.lstm import EPOCHS, UNITS
from epilake.operators import series as S
from epilake.plans.common import load, output_path
from epilake.plans.series_jobs import national_long, state_long

HORIZONS = {"cases": 15, "deaths": 18}


def head_for(measure: str = "measure"):
    return F.when(F.col(measure) == "deaths", F.lit("linear")).otherwise(F.lit("relu"))


def horizon_for(measure: str = "measure"):
    return F.when(F.col(measure) == "deaths", F.lit(HORIZONS["deaths"])) \
        .otherwise(F.lit(HORIZONS["cases"]))


def scaled_and_windows(long: DataFrame, keys: list[str], fraction: float = 0.8):
    """The scaled series and its marked lag windows, both materialised once."""
    scaled = freeze(S.minmax_scale(long, "value", keys))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    windows = S.lag_windows(scaled.withColumn("n", n), "scaled", keys)
    marked = S.chronological_split(windows, keys, "n", fraction)
    return scaled, marked.select(*keys, "position", "date", "features", "label", "split")


def trained_models(windows: DataFrame, keys: list[str], units: int, epochs: int) -> DataFrame:
    """One LSTM per series, trained now or by an earlier job."""
    return M.saved_models(windows, keys, output_path(windows.sparkSession, "models", "lstm"), head_for(), units, epochs)


def _state_models(spark: SparkSession, sf_dir: str, units: int, epochs: int):
    keys = ["state", "measure"]
    scaled, windows = scaled_and_windows(state_long(load(spark, sf_dir, "county_cases")), keys)
    models = trained_models(windows, keys, units, epochs)
    return keys, scaled, windows, models


def lstm_fit_by_state(spark: SparkSession, sf_dir: str, units: int = UNITS,
                      epochs: int = EPOCHS) -> DataFrame:
    """One trained LSTM per state and measure: weights, final loss and status."""
    _, _, _, models = _state_models(spark, sf_dir, units, epochs)
    return models


def lstm_evaluate(spark: SparkSession, sf_dir: str, units: int = UNITS,
                  epochs: int = EPOCHS) -> DataFrame:
    """Test-window MSE and RMSE (scaled units) of every state and measure model."""
    keys, _, windows, models = _state_models(spark, sf_dir, units, epochs)
    return M.lstm_evaluate(models, windows, keys, units)


def lstm_forecast(spark: SparkSession, sf_dir: str, units: int = UNITS,
                  epochs: int = EPOCHS) -> DataFrame:
    """Unscaled rolling forecasts of every state and measure, every step emitted."""
    keys, scaled, _, models = _state_models(spark, sf_dir, units, epochs)
    return M.lstm_forecast(models, scaled, keys, horizon_for(), units).select(
        *keys, "step", "date", "forecast")


def lstm_report(spark: SparkSession, sf_dir: str, units: int = UNITS,
                epochs: int = EPOCHS) -> DataFrame:
    """The national LSTM job: test error per measure and predicted against actual.

    Forecast step k is set beside observation n - h + k of its measure (h
    being 15 for cases and 18 for deaths), the predicted-against-actual
    table; each row also carries its measure's test MSE and RMSE.
    """
    keys = ["measure"]
    scaled, windows = scaled_and_windows(national_long(load(spark, sf_dir, "county_cases")), keys)
    models = trained_models(windows, keys, units, epochs)
    scores = M.lstm_evaluate(models, windows, keys, units).select(
        "measure", F.col("mse").alias("test_mse"), F.col("rmse").alias("test_rmse"))
    fc = M.lstm_forecast(models, scaled, keys, horizon_for(), units)
    pairs = []
    for measure, h in HORIZONS.items():
        series = scaled.filter(F.col("measure") == measure)
        pairs.append(S.compare_to_tail(series, fc.filter(F.col("measure") == measure),
                                       keys, h))
    joined = pairs[0].unionByName(pairs[1]).join(scores, on="measure", how="left")
    return joined.select("measure", "step", "date", "actual", "predicted",
                         "test_mse", "test_rmse")
