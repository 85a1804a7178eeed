"""Deaths-on-cases regression jobs: national, per state and per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.models.linear import linear_fit, with_fit
from epilake.operators import series as S
from epilake.plans import feeds
from epilake.plans.common import load


def regression_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National daily deaths regressed on cases: ``n, slope, intercept, rmse, r2``."""
    nat = S.national_series(load(spark, sf_dir, "county_cases"))
    return linear_fit(nat, "cases", "deaths")


def regression_fitted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The national regression's fitted deaths beside the observed values, per day."""
    nat = S.national_series(load(spark, sf_dir, "county_cases"))
    return with_fit(nat, "cases", "deaths", []).select("date", "cases", "deaths", "fitted")


def regression_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One deaths-on-cases line per state, with in-sample RMSE and R²."""
    st = S.state_series(load(spark, sf_dir, "county_cases"))
    return linear_fit(st, "cases", "deaths", ["state"])


def regression_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One deaths-on-confirmed line per country of the deduplicated place feed."""
    totals = feeds.country_daily_totals(spark, sf_dir)
    return linear_fit(totals, "confirmed", "deaths", ["country_region"])


# Reference SQL (DuckDB); doubles agree with Spark to about 1e-9 relative.

def _fit_sql(points: str, keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
SELECT {sel}CAST(count(*) AS BIGINT) AS n, any_value(slope) AS slope,
       any_value(intercept) AS intercept,
       sqrt(sum((y - intercept - slope * x) ^ 2) / count(*)) AS rmse,
       CASE WHEN sum((y - my) ^ 2) = 0
            THEN CASE WHEN sum((y - intercept - slope * x) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - intercept - slope * x) ^ 2) / sum((y - my) ^ 2) END AS r2
FROM (SELECT *, my - slope * mx AS intercept FROM (
        SELECT *, CASE WHEN vx = 0 THEN 0.0 ELSE cxy / vx END AS slope FROM (
          SELECT *, avg(x) OVER ({part}) AS mx, avg(y) OVER ({part}) AS my,
                 var_pop(x) OVER ({part}) AS vx, covar_pop(x, y) OVER ({part}) AS cxy
          FROM ({points}))))
{"GROUP BY " + keys if keys else ""}"""


_NATIONAL_POINTS = """
SELECT CAST(date AS DATE) AS date, CAST(coalesce(sum(cases), 0) AS DOUBLE) AS x,
       CAST(coalesce(sum(deaths), 0) AS DOUBLE) AS y
FROM county_cases WHERE date IS NOT NULL GROUP BY 1"""

_STATE_POINTS = """
SELECT state, CAST(date AS DATE) AS date, CAST(coalesce(sum(cases), 0) AS DOUBLE) AS x,
       CAST(coalesce(sum(deaths), 0) AS DOUBLE) AS y
FROM county_cases WHERE date IS NOT NULL GROUP BY 1, 2"""

REGRESSION_REPORT_SQL = _fit_sql(_NATIONAL_POINTS, "")
REGRESSION_BY_STATE_SQL = _fit_sql(_STATE_POINTS, "state")
