"""Daily series jobs over the county case table.

The national and state series sum every row per day; the county series keep
valid county codes only and take, per county and day, the largest reported
running totals. Everything downstream (positions, scaling, lag windows,
tails, gaps) is a keyed window over those one-row-per-day series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.codes import COUNTY_FIPS_RANGE, in_range
from epilake.operators import series as S
from epilake.plans.common import COUNTY_MEASURES, load


# Frame-level jobs

def valid_county_daily_totals_frame(cases: DataFrame) -> DataFrame:
    """Daily totals over rows with a valid county code only."""
    low, high = COUNTY_FIPS_RANGE
    kept = cases.filter(in_range(F.col("fips"), low, high))
    return S.national_series(kept)


def national_long(cases: DataFrame) -> DataFrame:
    """The national series as ``(measure, date, value)``."""
    return S.to_long(S.national_series(cases), [], COUNTY_MEASURES)


def state_long(cases: DataFrame) -> DataFrame:
    """Per-state series as ``(state, measure, date, value)``."""
    return S.to_long(S.state_series(cases), ["state"], COUNTY_MEASURES)


def county_long(cases: DataFrame) -> DataFrame:
    """Per-county series as ``(county_fips, measure, date, value)``, NULL values dropped."""
    long = S.to_long(S.county_series(cases), ["county_fips"], COUNTY_MEASURES)
    return long.filter(F.col("value").isNotNull())


def scaled_series_frame(long: DataFrame, keys: list[str]) -> DataFrame:
    """Min-max scaled values of each series, with its bounds."""
    scaled = S.minmax_scale(long, "value", [*keys, "measure"])
    return scaled.select(*keys, "measure", "date", F.col("value").cast("bigint").alias("value"),
                         F.col("series_min").cast("bigint").alias("series_min"),
                         F.col("series_max").cast("bigint").alias("series_max"), "scaled")


def lag_windows_frame(long: DataFrame, keys: list[str], n_steps: int = S.N_STEPS) -> DataFrame:
    """Scaled lag windows per series: ``(*keys, position, date, features, label)``."""
    scaled = S.minmax_scale(long, "value", keys)
    return S.lag_windows(scaled, "scaled", keys, n_steps).select(
        *keys, "position", "date", "features", "label")


def window_split_frame(long: DataFrame, keys: list[str], n_steps: int = S.N_STEPS,
                       fraction: float = 0.8) -> DataFrame:
    """Every window position with its 'train' or 'test' mark."""
    from pyspark.sql import Window
    counted = long.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    indexed = S.index_series(counted, keys)
    windows = indexed.filter(F.col("position") >= n_steps)
    return S.chronological_split(windows, keys, "n", fraction, n_steps).select(
        *keys, "position", "date", "split")


# Registered jobs: (spark, folder) -> DataFrame

def national_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National cases and deaths per day over every county row."""
    return S.national_series(load(spark, sf_dir, "county_cases"))


def valid_county_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National cases and deaths per day over rows with a valid county code."""
    return valid_county_daily_totals_frame(load(spark, sf_dir, "county_cases"))


def state_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases and deaths per state text and day."""
    return S.state_series(load(spark, sf_dir, "county_cases")).select(
        "state", "date", "cases", "deaths")


def national_series_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The national series numbered 0.. in date order."""
    nat = S.national_series(load(spark, sf_dir, "county_cases"))
    return S.index_series(nat, []).select("date", "cases", "deaths", "position")


def national_scaled_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National cases and deaths scaled to [0, 1] with their bounds."""
    return scaled_series_frame(national_long(load(spark, sf_dir, "county_cases")), [])


def state_scaled_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every state's cases and deaths scaled to [0, 1] with their bounds."""
    return scaled_series_frame(state_long(load(spark, sf_dir, "county_cases")), ["state"])


def national_lag_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """18-day scaled lag windows of the national series, per measure."""
    return lag_windows_frame(national_long(load(spark, sf_dir, "county_cases")), ["measure"])


def national_window_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train/test marks of the national lag windows, cut at 0.8 of the series length."""
    return window_split_frame(national_long(load(spark, sf_dir, "county_cases")), ["measure"])


def county_daily_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Day-over-day changes of every county's running totals."""
    series = S.county_series(load(spark, sf_dir, "county_cases"))
    inc = S.daily_increments(series, list(COUNTY_MEASURES), ["county_fips"])
    return inc.select("county_fips", "date", "cases", "deaths", "new_cases", "new_deaths")


def county_lag_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """18-day scaled lag windows of every county's cases."""
    series = S.county_series(load(spark, sf_dir, "county_cases"))
    cases = series.filter(F.col("cases").isNotNull()).select(
        "county_fips", "date", F.col("cases").alias("value"))
    return lag_windows_frame(cases, ["county_fips"]).select(
        "county_fips", "date", "features", "label")


def county_series_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 30 latest observations of every county."""
    series = S.county_series(load(spark, sf_dir, "county_cases"))
    return S.series_tail(series, 30, ["county_fips"]).select(
        "county_fips", "date", "recency", "cases", "deaths")


def last_report_per_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last day of every county series and its latest totals."""
    series = S.county_series(load(spark, sf_dir, "county_cases"))
    return S.last_observation(series, ["county_fips"], list(COUNTY_MEASURES))


def county_date_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar days missing inside each county series."""
    series = S.county_series(load(spark, sf_dir, "county_cases"))
    return S.date_gaps(series, ["county_fips"])


def distinct_county_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The county case table with exact repeated rows removed."""
    return load(spark, sf_dir, "county_cases").distinct()


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

_NATIONAL = """
SELECT CAST(date AS DATE) AS date,
       CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths
FROM county_cases WHERE date IS NOT NULL GROUP BY 1"""

NATIONAL_DAILY_TOTALS_SQL = _NATIONAL

VALID_COUNTY_DAILY_TOTALS_SQL = """
SELECT CAST(date AS DATE) AS date,
       CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths
FROM county_cases
WHERE date IS NOT NULL AND fips BETWEEN 1000 AND 56045 GROUP BY 1"""

STATE_DAILY_TOTALS_SQL = """
SELECT state, CAST(date AS DATE) AS date,
       CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths
FROM county_cases WHERE date IS NOT NULL GROUP BY 1, 2"""

NATIONAL_SERIES_INDEX_SQL = f"""
SELECT date, cases, deaths, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS position
FROM ({_NATIONAL})"""

_NATIONAL_LONG = f"""
SELECT 'cases' AS measure, date, cases AS value FROM ({_NATIONAL})
UNION ALL SELECT 'deaths', date, deaths FROM ({_NATIONAL})"""

_SCALED = """
SELECT {keys} measure, date, value, series_min, series_max,
       CASE WHEN series_max = series_min THEN 0.0
            ELSE CAST(value - series_min AS DOUBLE) / CAST(series_max - series_min AS DOUBLE)
       END AS scaled
FROM (SELECT *, min(value) OVER (PARTITION BY {keys} measure) AS series_min,
                max(value) OVER (PARTITION BY {keys} measure) AS series_max
      FROM ({source}))"""

NATIONAL_SCALED_SERIES_SQL = _SCALED.format(keys="", source=_NATIONAL_LONG)

_STATE = STATE_DAILY_TOTALS_SQL
_STATE_LONG = f"""
SELECT state, 'cases' AS measure, date, cases AS value FROM ({_STATE})
UNION ALL SELECT state, 'deaths', date, deaths FROM ({_STATE})"""

STATE_SCALED_SERIES_SQL = _SCALED.format(keys="state,", source=_STATE_LONG)

NATIONAL_LAG_WINDOWS_SQL = f"""
SELECT measure, position, date, features, label FROM (
  SELECT measure, date,
         CAST(row_number() OVER w - 1 AS INTEGER) AS position,
         list(scaled) OVER (PARTITION BY measure ORDER BY date
                            ROWS BETWEEN 18 PRECEDING AND 1 PRECEDING) AS features,
         scaled AS label
  FROM ({NATIONAL_SCALED_SERIES_SQL})
  WINDOW w AS (PARTITION BY measure ORDER BY date))
WHERE position >= 18"""

NATIONAL_WINDOW_SPLIT_SQL = f"""
SELECT measure, position, date,
       CASE WHEN position - 18 < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM (SELECT measure, date,
             CAST(row_number() OVER (PARTITION BY measure ORDER BY date) - 1 AS INTEGER) AS position,
             count(*) OVER (PARTITION BY measure) AS n
      FROM ({_NATIONAL_LONG}))
WHERE position >= 18"""

_COUNTY = """
SELECT lpad(CAST(fips AS VARCHAR), 5, '0') AS county_fips, CAST(date AS DATE) AS date,
       max(cases) AS cases, max(deaths) AS deaths
FROM county_cases
WHERE fips BETWEEN 1000 AND 56045 AND date IS NOT NULL
GROUP BY 1, 2"""

COUNTY_DAILY_INCREMENTS_SQL = f"""
SELECT county_fips, date, cases, deaths,
       cases - lag(cases) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths
FROM ({_COUNTY}) WINDOW w AS (PARTITION BY county_fips ORDER BY date)"""

COUNTY_LAG_WINDOWS_SQL = f"""
SELECT county_fips, date, features, label FROM (
  SELECT county_fips, date, row_number() OVER w - 1 AS position,
         list(scaled) OVER (PARTITION BY county_fips ORDER BY date
                            ROWS BETWEEN 18 PRECEDING AND 1 PRECEDING) AS features,
         scaled AS label
  FROM (SELECT county_fips, date,
               CASE WHEN mx = mn THEN 0.0
                    ELSE CAST(cases - mn AS DOUBLE) / CAST(mx - mn AS DOUBLE) END AS scaled
        FROM (SELECT *, min(cases) OVER (PARTITION BY county_fips) AS mn,
                        max(cases) OVER (PARTITION BY county_fips) AS mx
              FROM ({_COUNTY}) WHERE cases IS NOT NULL))
  WINDOW w AS (PARTITION BY county_fips ORDER BY date))
WHERE position >= 18"""

COUNTY_SERIES_TAIL_SQL = f"""
SELECT county_fips, date, recency, cases, deaths FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY county_fips ORDER BY date DESC) AS INTEGER)
            AS recency
  FROM ({_COUNTY}))
WHERE recency <= 30"""

LAST_REPORT_PER_COUNTY_SQL = f"""
SELECT county_fips, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS n_dates,
       arg_max(cases, date) AS cases, arg_max(deaths, date) AS deaths
FROM ({_COUNTY}) GROUP BY 1"""

COUNTY_DATE_GAPS_SQL = f"""
SELECT county_fips, CAST(d AS DATE) AS missing_date
FROM (SELECT county_fips, date, lag(date) OVER (PARTITION BY county_fips ORDER BY date) AS prev
      FROM ({_COUNTY})),
     LATERAL (SELECT unnest(generate_series(prev + 1, date - 1, INTERVAL 1 DAY)) AS d)
WHERE prev IS NOT NULL AND date - prev > 1"""

DISTINCT_COUNTY_CASES_SQL = "SELECT DISTINCT * FROM county_cases"
