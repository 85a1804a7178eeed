"""Forecasts that add up over counties, states and the nation, and ranges around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.dates import parse_iso_date
from epilake.models.arima import arima_fit, arima_forecast, forecast_ranges, freeze, split_holdout
from epilake.operators import series as S
from epilake.plans.common import COUNTY_MEASURES, load
from epilake.plans.series_jobs import national_long, state_long

HORIZON = 30


def arima_ranges_by_state(spark: SparkSession, sf_dir: str, steps: int = HORIZON, min_points: int = 40) -> DataFrame:
    """Every state's forecast with its 95 % range, and how many unseen days such a range held.

    ``days_inside`` comes from a second model, fitted without the last
    ``steps`` days; it is NULL for series too short or too even for that.
    """
    keys = ["state", "measure"]
    long = freeze(state_long(load(spark, sf_dir, "county_cases")))
    marked = freeze(split_holdout(long, keys, steps, min_points))
    known = forecast_ranges(marked.filter("part = 'train'").select(*keys, "date", "value"), keys, steps)
    inside = marked.filter("part = 'holdout'").select(*keys, "step", "value") \
        .join(known.select(*keys, "step", "lower", "upper"), on=[*keys, "step"]) \
        .groupBy(*keys).agg(F.count_if(F.col("value").between(F.col("lower"), F.col("upper"))).cast("int").alias("days_inside"))
    return forecast_ranges(long, keys, steps).join(inside, on=keys, how="left")


def reconcile(base: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` with ``forecast``, which adds up from counties to states and from states to the nation.

    ``base`` has one row per ``level`` ('county', 'state', 'nation'), series and
    ``keys``, with a ``base`` of 0 or more. The forecasts minimise the squared
    changes, each divided by its base, so large series give way more than small ones.

    That has a closed form. Counties share their state's total in proportion to
    their bases. So a state weighs ``v = S B / (S + B)``, with its own base B and
    its counties' sum S; states share the nation's total in proportion to v;
    and with V the sum of v and N the nation's base, that total is ``3 V N / (V + N)``.
    """
    def both(a, b):
        return F.when(a + b > 0, a * b / (a + b)).otherwise(0.0)

    def share(part, whole, total):
        return F.when(whole > 0, part * total / whole).otherwise(0.0)

    county, state, nation = (base.filter(F.col("level") == level) for level in ("county", "state", "nation"))
    sums = county.groupBy("state", *keys).agg(F.sum("base").alias("counties"))
    weighed = state.join(sums, on=["state", *keys]).withColumn("weight", both(F.col("base"), F.col("counties")))
    weights = weighed.groupBy(*keys).agg(F.sum("weight").alias("weights"))
    top = nation.join(weights, on=keys).withColumn("forecast", 3 * both(F.col("base"), F.col("weights")))
    middle = weighed.join(top.select(*keys, "weights", F.col("forecast").alias("total")), on=keys) \
        .withColumn("forecast", share(F.col("weight"), F.col("weights"), F.col("total")))
    bottom = county.join(middle.select("state", *keys, "counties", F.col("forecast").alias("total")), on=["state", *keys]) \
        .withColumn("forecast", share(F.col("base"), F.col("counties"), F.col("total")))
    columns = [*base.columns, "forecast"]
    return top.select(columns).unionByName(middle.select(columns)).unionByName(bottom.select(columns))


def reconciled_forecasts(spark: SparkSession, sf_dir: str, steps: int = HORIZON) -> DataFrame:
    """Forecasts for counties, states and the nation that add up, beside each series' own forecast.

    Rows of a state without a county code form one more county of it. A series
    that cannot be fitted repeats its last value, and no forecast lies below 0.
    """
    cases = load(spark, sf_dir, "county_cases")
    # Codes travel as text, empty where there is none, so that they can be keys.
    dated = cases.select("state", F.coalesce(F.col("fips").cast("string"), F.lit("")).alias("code"),
                         parse_iso_date("date").alias("date"), *COUNTY_MEASURES)
    counties = S.to_long(S.daily_totals(dated, COUNTY_MEASURES, ["state", "code"]), ["state", "code"], COUNTY_MEASURES)
    none = F.lit("")
    keys = ["level", "state", "code", "measure"]
    long = freeze(counties.withColumn("level", F.lit("county"))
                  .unionByName(state_long(cases).withColumns({"level": F.lit("state"), "code": none}))
                  .unionByName(national_long(cases).withColumns({"level": F.lit("nation"), "state": none, "code": none})))
    models = freeze(arima_fit(long, keys))
    flat = models.filter("status <> 'ok'").select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), F.col("last_value").cast("double").alias("forecast"))
    base = arima_forecast(models, keys, steps).select(*keys, "step", "forecast").unionByName(flat) \
        .select(*keys, "step", F.greatest("forecast", F.lit(0.0)).alias("base"))
    last = long.agg(F.max("date")).first()[0]
    return reconcile(freeze(base), ["measure", "step"]).select(
        "level", F.when(F.col("level") != "nation", F.col("state")).alias("state"),
        F.when(F.col("code") != "", F.col("code")).cast("bigint").alias("fips"), "measure", "step",
        F.date_add(F.lit(last).cast("date"), F.col("step")).alias("date"), "base", "forecast")
