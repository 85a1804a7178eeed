"""ARIMA forecasting jobs: national, per state, per county and per country.

Every job builds long series ``(*keys, measure, date, value)`` with native
aggregations, fits one ARIMA(1,1,1) per series on the executors, and
forecasts and scores with native expressions. The national job is simply
the case where the only key is the measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.models.arima import (arima_fit, arima_forecast, freeze, holdout_error,
                                  tail_error)
from epilake.operators import series as S
from epilake.plans import feeds
from epilake.plans.common import load, source_output
from epilake.plans.series_jobs import county_long, national_long, state_long
from epilake.schemas import COUNTY_CASES
from epilake.sources.files import read_csv, write_csv

HORIZON = 30


def _forecast(long: DataFrame, keys: list[str], steps: int) -> DataFrame:
    models = arima_fit(long, [*keys, "measure"])
    return arima_forecast(models, [*keys, "measure"], steps)


def _tail(long: DataFrame, keys: list[str], horizon: int, min_points: int = 0) -> DataFrame:
    """Fit each whole series, forecast ``horizon`` steps, score against its tail."""
    long = freeze(long)
    if min_points:
        from pyspark.sql import Window
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys, "measure"))
        long = long.withColumn("_n", n).filter(F.col("_n") >= min_points).drop("_n")
    fc = _forecast(long, keys, horizon)
    return tail_error(long, fc, [*keys, "measure"], horizon)


def country_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-country series of confirmed and deaths from the deduplicated place feed."""
    totals = feeds.country_daily_totals(spark, sf_dir)
    return totals.select("country_region", F.col("report_date").alias("date"),
                         "confirmed", "deaths").unpivot(
        ["country_region", "date"], ["confirmed", "deaths"], "measure", "value")


# Registered jobs

def arima_forecast_national(spark: SparkSession, sf_dir: str, steps: int = HORIZON) -> DataFrame:
    """National cases and deaths forecast ``steps`` days past the last observation."""
    return _forecast(national_long(load(spark, sf_dir, "county_cases")), [], steps)


def arima_forecast_national_90(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The national forecast over 90 days."""
    return arima_forecast_national(spark, sf_dir, 90)


def arima_tail_error_national(spark: SparkSession, sf_dir: str,
                              horizon: int = HORIZON) -> DataFrame:
    """Error of the national forecast against the last ``horizon`` observed days."""
    err = _tail(national_long(load(spark, sf_dir, "county_cases")), [], horizon)
    return err.select("measure", "mse", "rmse")


def arima_tail_error_national_90(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error of the 90-day national forecast against the last 90 observed days."""
    return arima_tail_error_national(spark, sf_dir, 90)


def arima_history_with_forecast(spark: SparkSession, sf_dir: str, steps: int = HORIZON) -> DataFrame:
    """Observed national totals and their forecast of ``steps`` days on one timeline."""
    long = freeze(national_long(load(spark, sf_dir, "county_cases")))
    fc = _forecast(long, [], steps)
    return S.history_with_forecast(long, fc, ["measure"]).select(
        "measure", "date", "value", "kind")


def arima_history_with_forecast_90(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observed national totals and their 90-day forecast on one timeline."""
    return arima_history_with_forecast(spark, sf_dir, 90)


def arima_fit_by_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One ARIMA model per county and measure, with a status for unfittable series."""
    return arima_fit(county_long(load(spark, sf_dir, "county_cases")), ["county_fips", "measure"])


def arima_forecast_by_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30-day forecasts for every fittable county series."""
    return _forecast(county_long(load(spark, sf_dir, "county_cases")), ["county_fips"], HORIZON)


def arima_forecast_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30-day forecasts of every state's daily totals."""
    return _forecast(state_long(load(spark, sf_dir, "county_cases")), ["state"], HORIZON)


def arima_tail_error_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each state's forecast scored against its last 30 observed days."""
    err = _tail(state_long(load(spark, sf_dir, "county_cases")), ["state"], HORIZON,
                min_points=HORIZON)
    return err.select("state", "measure", "mse", "rmse")


def arima_holdout_error_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True out-of-sample error per state: fit without the last 30 days, then score."""
    long = state_long(load(spark, sf_dir, "county_cases"))
    return holdout_error(long, ["state", "measure"], HORIZON, min_points=40)


def arima_holdout_error_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True out-of-sample error of the national model: fit without the last 30 days, then score.

    Unlike the tail error, the forecast never sees the days it is scored on.
    """
    long = national_long(load(spark, sf_dir, "county_cases"))
    return holdout_error(long, ["measure"], HORIZON, min_points=40)


def arima_forecast_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30-day forecasts of every country's confirmed and deaths."""
    return _forecast(country_long(spark, sf_dir), ["country_region"], HORIZON)


def arima_report(spark: SparkSession, sf_dir: str, steps: int = HORIZON) -> DataFrame:
    """The whole national forecasting job, from the repaired county export.

    Reads ``county_cases_results`` (written by the repair job, NULL counts
    as 0) with its explicit schema, fits one model per measure, writes the
    forecasts and the observed-plus-forecast timeline, and returns
    ``(measure, n_obs, last_date, mse, rmse)`` against the last ``steps``
    observed days. Reruns replace the written folders.
    """
    from epilake.plans.repair import repair_county_cases, repaired_path
    root = source_output(spark, sf_dir, "arima_report")
    repair_county_cases(spark, sf_dir)
    exported = read_csv(spark, repaired_path(spark, sf_dir, "county_cases"), COUNTY_CASES)
    long = freeze(national_long(exported))
    models = freeze(arima_fit(long, ["measure"]))
    fc = arima_forecast(models, ["measure"], steps)
    write_csv(fc, f"{root}/forecast", mode="overwrite")
    write_csv(S.history_with_forecast(long, fc, ["measure"]), f"{root}/timeline",
              mode="overwrite")
    err = tail_error(long, fc, ["measure"], steps)
    return err.join(models.select("measure", "n_obs", "last_date"), on="measure").select(
        "measure", "n_obs", "last_date", "mse", "rmse")


