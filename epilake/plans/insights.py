"""Derived indicators: test positivity, bed capacity per capita, case growth, allocations.

Rolling figures are range windows over calendar days within each key, so a
missing day shortens the window instead of borrowing an older one, and the
per-capita join is between per-state aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.functions.codes import STATE_FIPS_RANGE, in_range
from epilake.functions.dates import parse_compact_date
from epilake.operators import series as S
from epilake.plans.common import load
from epilake.plans.feeds import (COMBINED_ALLOCATIONS_SQL, COUNTRY_DAILY_TOTALS_SQL,
                                 abbreviation_names,
                                 combined_allocations, latest_state_checks)


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def _days(col: str = "date"):
    return F.datediff(F.col(col), F.lit("1970-01-01"))


def state_positivity_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of new tests that were positive, per state and day and over 7 days.

    From the latest check of each state-day with a real date and a state code
    in 1..56: ``positivity`` is the day's new positives over its new test
    results, ``positivity_7d`` the same over the 7 calendar days ending that
    day; NULL where the tests do not add up to a positive number.
    """
    low, high = STATE_FIPS_RANGE
    st = load(spark, sf_dir, "state_testing")
    st = st.filter(parse_compact_date("date").isNotNull() & in_range(F.col("fips"), low, high))
    latest = latest_state_checks(st, ["date", "state", "positiveincrease",
                                      "totaltestresultsincrease"]).select(
        "state", parse_compact_date("date").alias("date"),
        F.col("positiveincrease").alias("new_positive"),
        F.col("totaltestresultsincrease").alias("new_tests"))
    w = Window.partitionBy("state").orderBy(_days()).rangeBetween(-6, 0)
    pos7, tests7 = F.sum("new_positive").over(w), F.sum("new_tests").over(w)
    return latest.select("state", "date", "new_positive", "new_tests",
                         _ratio(F.col("new_positive"), F.col("new_tests")).alias("positivity"),
                         _ratio(pos7, tests7).alias("positivity_7d"))


def state_beds_per_100k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hospitals and staffed beds per state code beside the state's population.

    Population is the sum of the state's county estimates (counties matched
    by the full state name, mapped to its code through the repaired
    abbreviation table); ``staffed_per_100k`` is NULL without a positive
    population.
    """
    beds = load(spark, sf_dir, "hospital_beds").groupBy(F.col("hq_state").alias("state")).agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.coalesce(F.sum("num_staffed_beds"), F.lit(0)).cast("bigint").alias("staffed_beds"))
    names = abbreviation_names(spark, sf_dir)
    pop = load(spark, sf_dir, "county_population").groupBy(F.col("state").alias("state_name")) \
        .agg(F.sum("population_estimate_2018").alias("population"))
    coded = names.join(pop, on="state_name").groupBy("state").agg(
        F.first("state_name").alias("state_name"),
        F.sum("population").cast("bigint").alias("population"))
    out = beds.join(coded, on="state", how="left")
    return out.select("state", "state_name", "hospitals", "staffed_beds", "population",
                      _ratio(F.col("staffed_beds") * 100000, F.col("population"))
                      .alias("staffed_per_100k"))


def county_new_cases_7day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New cases per county and day with their 7-calendar-day sum and daily mean.

    New cases are changes from the county's previous reported day, so a
    correction shows as a negative value and is kept.
    """
    series = S.county_series(load(spark, sf_dir, "county_cases"))
    inc = S.daily_increments(series, ["cases"], ["county_fips"])
    w = Window.partitionBy("county_fips").orderBy(_days()).rangeBetween(-6, 0)
    total = F.sum("new_cases").over(w)
    return inc.select("county_fips", "date", "new_cases", total.alias("new_cases_7d"),
                      (total.cast("double") / 7.0).alias("mean_new_cases_7d"))


def weekly_allocations_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Doses allocated per maker and week over all jurisdictions.

    From the repaired and typed allocation tables, exact repeated rows once
    and rows without a readable week left out; ``jurisdictions`` counts the
    reconciled jurisdiction spellings (trimmed, lower case) served that week.
    """
    rows = combined_allocations(spark, sf_dir).distinct().filter(F.col("week").isNotNull())
    key = F.lower(F.regexp_replace("jurisdiction", r"^\s+|\s+$", ""))
    return rows.groupBy("maker", "week").agg(
        F.count_distinct(key).alias("jurisdictions"),
        F.coalesce(F.sum("first_doses"), F.lit(0)).cast("bigint").alias("first_doses"),
        F.coalesce(F.sum("second_doses"), F.lit(0)).cast("bigint").alias("second_doses"))


def country_daily_totals_coded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-country daily totals of the place feed with the country's ISO codes.

    Country names are matched exactly; names the code table lacks (listed by
    the unmatched-names check) are left out. Codes are taken once per name.
    """
    from epilake.plans.feeds import country_daily_totals
    codes = load(spark, sf_dir, "country_codes").groupBy(F.col("country").alias("country_region")) \
        .agg(F.min("alpha_2_code").alias("alpha_2_code"),
             F.min("alpha_3_code").alias("alpha_3_code"))
    totals = country_daily_totals(spark, sf_dir)
    return totals.join(codes, on="country_region").select(
        "country_region", "alpha_2_code", "alpha_3_code", "report_date", "places", "confirmed",
        "deaths")


def state_cases_and_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each state's daily case totals beside its latest testing figures for that day.

    Case totals sum the county rows per full state name and day; the testing
    feed is keyed by two-letter code, so names are mapped to codes through
    the repaired abbreviation table. One row per state name and day present
    in the case series; testing columns are NULL where the feed has no check.
    """
    cases = S.state_series(load(spark, sf_dir, "county_cases")).withColumnRenamed(
        "state", "state_name")
    names = abbreviation_names(spark, sf_dir).groupBy("state_name").agg(
        F.min("state").alias("state"))
    st = load(spark, sf_dir, "state_testing").filter(parse_compact_date("date").isNotNull())
    tests = latest_state_checks(st, ["date", "state", "positive", "totaltestresults"]).select(
        "state", parse_compact_date("date").alias("date"), "positive", "totaltestresults")
    coded = cases.join(names, on="state_name", how="left")
    out = coded.join(tests, on=["state", "date"], how="left")
    return out.select("state_name", "state", "date", "cases", "deaths", "positive",
                      "totaltestresults")


# Reference SQL (DuckDB)

STATE_POSITIVITY_RATE_SQL = """
WITH t AS (
  SELECT state, CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         positiveincrease AS new_positive, totaltestresultsincrease AS new_tests
  FROM (SELECT *, row_number() OVER (PARTITION BY state, date
                                     ORDER BY TRY_CAST(datechecked AS TIMESTAMPTZ) DESC NULLS LAST,
                                              hash DESC NULLS LAST) AS rn
        FROM state_testing
        WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')
          AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
          AND fips BETWEEN 1 AND 56)
  WHERE rn = 1)
SELECT state, date, new_positive, new_tests,
       CASE WHEN new_tests > 0 THEN CAST(new_positive AS DOUBLE) / new_tests END AS positivity,
       CASE WHEN sum(new_tests) OVER w > 0
            THEN CAST(sum(new_positive) OVER w AS DOUBLE) / CAST(sum(new_tests) OVER w AS DOUBLE)
       END AS positivity_7d
FROM t
WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING
             AND CURRENT ROW)"""

COUNTY_NEW_CASES_7DAY_SQL = """
WITH s AS (
  SELECT lpad(CAST(fips AS VARCHAR), 5, '0') AS county_fips, CAST(date AS DATE) AS date,
         max(cases) AS cases
  FROM county_cases WHERE fips BETWEEN 1000 AND 56045 AND date IS NOT NULL GROUP BY 1, 2),
i AS (SELECT county_fips, date,
             cases - lag(cases) OVER (PARTITION BY county_fips ORDER BY date) AS new_cases
      FROM s)
SELECT county_fips, date, new_cases,
       CAST(sum(new_cases) OVER w AS BIGINT) AS new_cases_7d,
       CAST(sum(new_cases) OVER w AS DOUBLE) / 7.0 AS mean_new_cases_7d
FROM i
WINDOW w AS (PARTITION BY county_fips ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING
             AND CURRENT ROW)"""

STATE_BEDS_PER_100K_SQL = """
WITH b AS (
  SELECT hq_state AS state, CAST(count(*) AS BIGINT) AS hospitals,
         CAST(coalesce(sum(num_staffed_beds), 0) AS BIGINT) AS staffed_beds
  FROM hospital_beds GROUP BY 1),
a AS (
  SELECT replace(coalesce(col1, '0'), '"', '') AS state,
         min(replace(coalesce(col0, '0'), '"', '')) AS state_name
  FROM (SELECT *, row_number() OVER (ORDER BY filename, file_row_number) AS pos
        FROM read_parquet(getvariable('state_abbrev_path'), filename = true,
                          file_row_number = true))
  WHERE pos > 2 GROUP BY 1),
p AS (SELECT state AS state_name, sum(population_estimate_2018) AS population
      FROM county_population GROUP BY 1),
c AS (SELECT a.state, any_value(a.state_name) AS state_name,
             CAST(sum(p.population) AS BIGINT) AS population
      FROM a JOIN p ON a.state_name = p.state_name GROUP BY 1)
SELECT b.state, c.state_name, hospitals, staffed_beds, c.population,
       CASE WHEN c.population > 0
            THEN CAST(staffed_beds * 100000 AS DOUBLE) / CAST(c.population AS DOUBLE) END
         AS staffed_per_100k
FROM b LEFT JOIN c ON b.state = c.state"""

WEEKLY_ALLOCATIONS_NATIONAL_SQL = rf"""
SELECT maker, week,
       CAST(count(DISTINCT lower(regexp_replace(jurisdiction, '^\s+|\s+$', '', 'g'))) AS BIGINT)
         AS jurisdictions,
       CAST(coalesce(sum(first_doses), 0) AS BIGINT) AS first_doses,
       CAST(coalesce(sum(second_doses), 0) AS BIGINT) AS second_doses
FROM (SELECT DISTINCT * FROM ({COMBINED_ALLOCATIONS_SQL})) WHERE week IS NOT NULL GROUP BY 1, 2"""

COUNTRY_DAILY_TOTALS_CODED_SQL = f"""
SELECT t.country_region, c.alpha_2_code, c.alpha_3_code, t.report_date, t.places, t.confirmed,
       t.deaths
FROM ({COUNTRY_DAILY_TOTALS_SQL}) t
JOIN (SELECT country AS country_region, min(alpha_2_code) AS alpha_2_code,
             min(alpha_3_code) AS alpha_3_code
      FROM country_codes GROUP BY 1) c ON t.country_region = c.country_region"""

STATE_CASES_AND_TESTS_SQL = """
WITH s AS (
  SELECT state AS state_name, CAST(date AS DATE) AS date,
         CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
         CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
  FROM county_cases WHERE date IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT state_name, min(state) AS state FROM (
    SELECT replace(coalesce(col1, '0'), '"', '') AS state,
           min(replace(coalesce(col0, '0'), '"', '')) AS state_name
    FROM (SELECT *, row_number() OVER (ORDER BY filename, file_row_number) AS pos
          FROM read_parquet(getvariable('state_abbrev_path'), filename = true,
                            file_row_number = true))
    WHERE pos > 2 GROUP BY 1) GROUP BY 1),
t AS (
  SELECT state, CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         positive, totaltestresults
  FROM (SELECT *, row_number() OVER (PARTITION BY state, date
                                     ORDER BY TRY_CAST(datechecked AS TIMESTAMPTZ) DESC NULLS LAST,
                                              hash DESC NULLS LAST) AS rn
        FROM state_testing
        WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')
          AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL)
  WHERE rn = 1)
SELECT s.state_name, a.state, s.date, s.cases, s.deaths, t.positive, t.totaltestresults
FROM s LEFT JOIN a ON s.state_name = a.state_name
LEFT JOIN t ON a.state = t.state AND s.date = t.date"""
