"""Capacity and per-capita jobs: hospitals, population and case rates.

Joins here are between per-county aggregates, never raw rows: each side is
reduced to one row per county code first, so the join input is bounded by
the number of counties and the planner is free to broadcast whichever side
its size estimate allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.codes import COUNTY_FIPS_RANGE, in_range, zero_pad
from epilake.operators import series as S
from epilake.operators.cleaning import preview, strip_quotes
from epilake.plans.common import load


def _valid_measure(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def hospital_capacity_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hospitals, licensed, staffed and ICU beds and mean utilisation per state code."""
    beds = load(spark, sf_dir, "hospital_beds")
    return beds.groupBy("hq_state").agg(
        F.count(F.lit(1)).alias("hospitals"),
        _total("num_licensed_beds").alias("licensed_beds"),
        _total("num_staffed_beds").alias("staffed_beds"),
        _total("num_icu_beds").alias("icu_beds"),
        F.avg(_valid_measure("bed_utilization")).alias("mean_bed_utilization"))


def approx_bed_utilization_quantiles(spark: SparkSession, sf_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of bed utilisation per state, from quantile sketches.

    The sketch keeps the rank error within ``n / accuracy``; no group is
    sorted as a whole.
    """
    beds = load(spark, sf_dir, "hospital_beds")
    vals = beds.select("hq_state", _valid_measure("bed_utilization").alias("u")) \
        .filter(F.col("u").isNotNull())
    q = F.percentile_approx("u", [0.5, 0.9], accuracy)
    agg = vals.groupBy("hq_state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("hq_state", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_places_by_country(spark: SparkSession, sf_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Estimated distinct places per country, from HyperLogLog++ sketches."""
    places = load(spark, sf_dir, "place_reports")
    return places.groupBy("country_region").agg(
        F.approx_count_distinct("combined_key", rsd).cast("double").alias("places_estimate"))


def population_by_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(county_fips, population)``: one row per county code, largest estimate."""
    pop = load(spark, sf_dir, "county_population")
    return pop.groupBy(zero_pad("id2", 5).alias("county_fips")).agg(
        F.max("population_estimate_2018").alias("population"))


def hospital_county_code(c: str = "fips") -> Column:
    """A hospital's county code: trimmed text of 4 or 5 digits, padded to 5 and in range."""
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    padded = F.when(trimmed.rlike(r"^[0-9]{4,5}$"), F.lpad(trimmed, 5, "0"))
    return F.when(padded.between("01000", "56045"), padded)


def _per_100k(count: str) -> Column:
    return F.when(F.col("population") > 0,
                  F.col(count).cast("double") * 100000.0 / F.col("population").cast("double"))


def county_beds_and_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staffed and ICU beds per county beside its population, per 100,000 residents."""
    beds = load(spark, sf_dir, "hospital_beds").withColumn("county_fips", hospital_county_code())
    per_county = beds.filter(F.col("county_fips").isNotNull()).groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("hospitals"),
        _total("num_staffed_beds").alias("staffed_beds"),
        _total("num_icu_beds").alias("icu_beds"))
    joined = per_county.join(population_by_code(spark, sf_dir), on="county_fips", how="left")
    return joined.select("county_fips", "hospitals", "staffed_beds", "icu_beds", "population",
                         _per_100k("staffed_beds").alias("staffed_per_100k"),
                         _per_100k("icu_beds").alias("icu_per_100k"))


def cases_per_100k_by_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each county's latest cumulative cases per 100,000 residents."""
    series = S.county_series(load(spark, sf_dir, "county_cases")) \
        .filter(F.col("cases").isNotNull())
    last = series.groupBy("county_fips").agg(
        F.max("date").alias("last_date"), F.max_by("cases", "date").alias("cases"))
    joined = last.join(population_by_code(spark, sf_dir), on="county_fips")
    return joined.filter(F.col("population") > 0).select(
        "county_fips", "last_date", "cases", "population",
        _per_100k("cases").alias("cases_per_100k"))


def counties_without_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid county codes with case rows but no population row, with their row counts."""
    low, high = COUNTY_FIPS_RANGE
    cases = load(spark, sf_dir, "county_cases").filter(in_range(F.col("fips"), low, high))
    counts = cases.groupBy("fips").agg(F.count(F.lit(1)).alias("n_rows"))
    pop = load(spark, sf_dir, "county_population").select(F.col("id2").alias("fips"))
    missing = counts.join(pop, on="fips", how="left_anti")
    return missing.select(zero_pad("fips", 5).alias("county_fips"), "n_rows")


def preview_county_population(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids: a bounded top-n, not a full sort."""
    return preview(load(spark, sf_dir, "county_population"), n, "id")


def strip_quotes_hospital_beds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hospital table with every double quote deleted from its text values."""
    return strip_quotes(load(spark, sf_dir, "hospital_beds"))


# Reference SQL (DuckDB)

HOSPITAL_CAPACITY_BY_STATE_SQL = """
SELECT hq_state, CAST(count(*) AS BIGINT) AS hospitals,
       CAST(coalesce(sum(num_licensed_beds), 0) AS BIGINT) AS licensed_beds,
       CAST(coalesce(sum(num_staffed_beds), 0) AS BIGINT) AS staffed_beds,
       CAST(coalesce(sum(num_icu_beds), 0) AS BIGINT) AS icu_beds,
       avg(CASE WHEN NOT isnan(bed_utilization) THEN bed_utilization END) AS mean_bed_utilization
FROM hospital_beds GROUP BY 1"""

_POP = """
SELECT lpad(CAST(id2 AS VARCHAR), 5, '0') AS county_fips,
       max(population_estimate_2018) AS population
FROM county_population GROUP BY 1"""

COUNTY_BEDS_AND_POPULATION_SQL = rf"""
WITH b AS (
  SELECT CASE WHEN regexp_full_match(t, '[0-9]{{4,5}}') AND lpad(t, 5, '0') BETWEEN '01000' AND '56045'
              THEN lpad(t, 5, '0') END AS county_fips, *
  FROM (SELECT regexp_replace(fips, '^\s+|\s+$', '', 'g') AS t, * FROM hospital_beds)),
c AS (
  SELECT county_fips, CAST(count(*) AS BIGINT) AS hospitals,
         CAST(coalesce(sum(num_staffed_beds), 0) AS BIGINT) AS staffed_beds,
         CAST(coalesce(sum(num_icu_beds), 0) AS BIGINT) AS icu_beds
  FROM b WHERE county_fips IS NOT NULL GROUP BY 1)
SELECT c.county_fips, hospitals, staffed_beds, icu_beds, p.population,
       CASE WHEN p.population > 0
            THEN CAST(staffed_beds AS DOUBLE) * 100000.0 / CAST(p.population AS DOUBLE) END
         AS staffed_per_100k,
       CASE WHEN p.population > 0
            THEN CAST(icu_beds AS DOUBLE) * 100000.0 / CAST(p.population AS DOUBLE) END
         AS icu_per_100k
FROM c LEFT JOIN ({_POP}) p ON c.county_fips = p.county_fips"""

CASES_PER_100K_BY_COUNTY_SQL = f"""
WITH s AS (
  SELECT lpad(CAST(fips AS VARCHAR), 5, '0') AS county_fips, CAST(date AS DATE) AS date,
         max(cases) AS cases
  FROM county_cases WHERE fips BETWEEN 1000 AND 56045 AND date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT county_fips, max(date) AS last_date, arg_max(cases, date) AS cases
      FROM s WHERE cases IS NOT NULL GROUP BY 1)
SELECT l.county_fips, last_date, cases, population,
       CAST(cases AS DOUBLE) * 100000.0 / CAST(population AS DOUBLE) AS cases_per_100k
FROM l JOIN ({_POP}) p ON l.county_fips = p.county_fips WHERE population > 0"""

COUNTIES_WITHOUT_POPULATION_SQL = """
SELECT lpad(CAST(fips AS VARCHAR), 5, '0') AS county_fips, CAST(count(*) AS BIGINT) AS n_rows
FROM county_cases
WHERE fips BETWEEN 1000 AND 56045
  AND fips NOT IN (SELECT id2 FROM county_population WHERE id2 IS NOT NULL)
GROUP BY fips"""

PREVIEW_COUNTY_POPULATION_SQL = "SELECT * FROM county_population ORDER BY id LIMIT 5"

STRIP_QUOTES_HOSPITAL_BEDS_SQL = """
SELECT objectid, replace(hospital_name, '"', '') AS hospital_name,
       replace(hospital_type, '"', '') AS hospital_type,
       replace(hq_address, '"', '') AS hq_address, replace(hq_address1, '"', '') AS hq_address1,
       replace(hq_city, '"', '') AS hq_city, replace(hq_state, '"', '') AS hq_state,
       replace(hq_zip_code, '"', '') AS hq_zip_code, replace(county_name, '"', '') AS county_name,
       replace(state_name, '"', '') AS state_name, replace(state_fips, '"', '') AS state_fips,
       replace(cnty_fips, '"', '') AS cnty_fips, replace(fips, '"', '') AS fips,
       num_licensed_beds, num_staffed_beds, num_icu_beds, adult_icu_beds, pedi_icu_beds,
       bed_utilization, avg_ventilator_usage, potential_increase_in_bed_capac, latitude, longtitude
FROM hospital_beds"""
