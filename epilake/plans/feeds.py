"""Jobs over the revision-prone feeds: place reports, state testing, allocations.

Both report feeds publish the same place-day or state-day several times.
The latest version of each key is chosen with one grouped ``max``/``max_by``
over a struct ordering key: an aggregate that is partially applied before
the shuffle, so repeated publications collapse on the map side and a large
country never lands on one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.codes import STATE_FIPS_RANGE, in_range, parse_count, parse_double
from epilake.functions.codes import text_code_to_int
from epilake.functions.dates import (check_month, parse_check_time, parse_compact_date,
                                     parse_report_time)
from epilake.operators.cleaning import repair_table, union_all
from epilake.plans.common import load, load_ordered
from epilake.schemas import STATE_TESTING

COUNT_COLUMNS = ("confirmed", "deaths", "recovered", "active")


# Place reports

def typed_place_reports(raw: DataFrame) -> DataFrame:
    """All-text place reports as typed rows; unreadable update times are dropped."""
    ts = parse_report_time("last_update")
    typed = raw.select(
        "admin2", "province_state", "country_region", "combined_key",
        ts.alias("last_update"),
        parse_double("latitude").alias("latitude"), parse_double("longitude").alias("longitude"),
        *[parse_count(c).alias(c) for c in COUNT_COLUMNS],
        text_code_to_int("fips").alias("fips"))
    return typed.filter(F.col("last_update").isNotNull())


def latest_place_reports(typed: DataFrame) -> DataFrame:
    """One row per place and report day: the latest update, then the largest counts.

    The ordering is the struct (last_update, confirmed, deaths, recovered,
    active, country_region); NULL sorts lowest, so a filled value wins.
    """
    day = typed.withColumn("report_date", F.to_date("last_update"))
    order = F.struct("last_update", *COUNT_COLUMNS, "country_region")
    best = day.groupBy("combined_key", "report_date").agg(F.max(order).alias("_b"))
    return best.select("combined_key", "report_date", "_b.country_region", "_b.last_update",
                       *[F.col(f"_b.{c}") for c in COUNT_COLUMNS])


def country_totals(latest: DataFrame) -> DataFrame:
    """Places, confirmed and deaths per country and report day."""
    return latest.groupBy("country_region", "report_date").agg(
        F.count(F.lit(1)).alias("places"),
        F.coalesce(F.sum("confirmed"), F.lit(0)).cast("bigint").alias("confirmed"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"))


def place_reports_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place feed with parsed times, counts, coordinates and codes."""
    return typed_place_reports(load(spark, sf_dir, "place_reports"))


def place_reports_latest_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest report of every place and day."""
    return latest_place_reports(typed_place_reports(load(spark, sf_dir, "place_reports")))


def country_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confirmed and deaths per country and day, each place counted once per day."""
    return country_totals(place_reports_latest_per_day(spark, sf_dir))


def unmatched_country_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country names of the place feed that the country code table lacks, with row counts.

    Counting happens before the anti join, so the join sees one row per name.
    """
    counts = load(spark, sf_dir, "place_reports").groupBy("country_region").agg(
        F.count(F.lit(1)).alias("n_rows"))
    codes = load(spark, sf_dir, "country_codes").select(F.col("country").alias("country_region"))
    return counts.join(codes, on="country_region", how="left_anti")


# State testing

def latest_state_checks(testing: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (state, date): the latest check, ties by the greatest hash.

    ``date`` and ``state`` are compared as stored; NULL dates are dropped.
    ``columns`` (default: all) are returned unchanged; naming only those a
    job needs keeps the others out of the shuffle.
    """
    cols = list(columns) if columns else testing.columns
    cols = [c for c in ("date", "state") if c not in cols] + cols
    order = F.struct(parse_check_time("datechecked"), F.col("hash"))
    best = testing.filter(F.col("date").isNotNull()).groupBy("state", "date").agg(
        F.max_by(F.struct(*cols), order).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in cols])


def state_testing_latest_revision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current figures per state and day, upserted into a table keyed by both.

    The result is merged into the upsert table under the output root, so
    re-applying older checks leaves it unchanged; the table is returned.
    """
    from epilake.operators.upsert import upsert_latest
    from epilake.plans.common import output_path, source_tag
    dated = load(spark, sf_dir, "state_testing").filter(F.col("date").isNotNull())
    path = output_path(spark, "tables", "state_testing_latest", source_tag(sf_dir))
    return upsert_latest(spark, path, dated, STATE_TESTING, keys=["state", "date"],
                         order=[parse_check_time("datechecked"), F.col("hash")],
                         partition=check_month("date"))


def abbreviation_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(Abbreviation, State)`` from the abbreviation table after its two stray rows.

    Codes are matched exactly; should a code repeat, the smallest name is used
    so every code maps to one name.
    """
    abbrev = repair_table(load_ordered(spark, sf_dir, "state_abbrev"), drop_first=2)
    return abbrev.groupBy(F.col("col1").alias("state")).agg(F.min("col0").alias("state_name"))


def state_testing_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current testing figures per state and day with the state's full name."""
    testing = load(spark, sf_dir, "state_testing")
    valid = testing.filter(parse_compact_date("date").isNotNull())
    latest = latest_state_checks(valid, ["date", "state", "positive", "totaltestresults", "death"])
    names = abbreviation_names(spark, sf_dir)
    out = latest.join(names, on="state", how="left")
    return out.select("state", "state_name", parse_compact_date("date").alias("date"),
                      "positive", "totaltestresults", "death")


def testing_reconciliation_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National positives against the sum of the states' current positives per day."""
    us = load(spark, sf_dir, "us_testing_daily")
    national = us.select(parse_compact_date("date").alias("date"), "positive") \
        .filter(F.col("date").isNotNull()) \
        .groupBy("date").agg(F.max("positive").alias("national_positive"))
    low, high = STATE_FIPS_RANGE
    st = load(spark, sf_dir, "state_testing")
    st = st.filter(parse_compact_date("date").isNotNull() & in_range(F.col("fips"), low, high))
    states = latest_state_checks(st, ["date", "state", "positive"]) \
        .select(parse_compact_date("date").alias("date"), "positive") \
        .groupBy("date").agg(F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint")
                             .alias("states_positive"))
    joined = national.join(states, on="date", how="full_outer")
    return joined.select("date", "national_positive", "states_positive",
                         (F.col("national_positive") - F.col("states_positive")).alias("difference"))


# Vaccine allocations

def repaired_allocations(spark: SparkSession, sf_dir: str, maker: str) -> DataFrame:
    """One maker's allocation table after its title row, NULLs and quotes are repaired."""
    return repair_table(load_ordered(spark, sf_dir, f"{maker}_allocations"), drop_first=1)


def _dose(c: str) -> Column:
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def typed_allocations(repaired: DataFrame, maker: str) -> DataFrame:
    week = F.try_to_timestamp(F.substring("week_of_allocations", 1, 10), F.lit("yyyy-MM-dd"))
    return repaired.select(F.lit(maker).alias("maker"), "jurisdiction",
                           week.cast("date").alias("week"),
                           _dose("_1st_dose_allocations").alias("first_doses"),
                           _dose("_2nd_dose_allocations").alias("second_doses"))


def combined_allocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both makers' repaired allocation tables, typed and stacked with a maker column."""
    return union_all(typed_allocations(repaired_allocations(spark, sf_dir, m), m)
                     for m in ("moderna", "pfizer"))


def allocation_totals_by_jurisdiction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weeks and dose totals per maker and reconciled jurisdiction spelling."""
    rows = combined_allocations(spark, sf_dir).distinct()
    key = F.lower(F.regexp_replace("jurisdiction", r"^\s+|\s+$", ""))
    return rows.groupBy("maker", key.alias("jurisdiction_key")).agg(
        F.count_distinct("week").alias("weeks"),
        F.coalesce(F.sum("first_doses"), F.lit(0)).cast("bigint").alias("first_doses"),
        F.coalesce(F.sum("second_doses"), F.lit(0)).cast("bigint").alias("second_doses"))


# Reference SQL (DuckDB)

_TYPED_PLACES = r"""
SELECT admin2, province_state, country_region, combined_key,
       coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'),
                try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update,
       TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
       TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
       CASE WHEN regexp_full_match(confirmed, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(confirmed) AS BIGINT) END AS confirmed,
       CASE WHEN regexp_full_match(deaths, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(deaths) AS BIGINT) END AS deaths,
       CASE WHEN regexp_full_match(recovered, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(recovered) AS BIGINT) END AS recovered,
       CASE WHEN regexp_full_match(active, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(active) AS BIGINT) END AS active,
       CASE WHEN regexp_full_match(fips, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
            THEN TRY_CAST(regexp_extract(fips, '([+-]?[0-9]+)', 1) AS BIGINT) END AS fips
FROM place_reports"""

PLACE_REPORTS_TYPED_SQL = f"SELECT * FROM ({_TYPED_PLACES}) WHERE last_update IS NOT NULL"

PLACE_REPORTS_LATEST_PER_DAY_SQL = f"""
SELECT combined_key, report_date, country_region, last_update,
       confirmed, deaths, recovered, active
FROM (SELECT *, CAST(last_update AS DATE) AS report_date,
             row_number() OVER (PARTITION BY combined_key, CAST(last_update AS DATE)
                                ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST,
                                         deaths DESC NULLS LAST, recovered DESC NULLS LAST,
                                         active DESC NULLS LAST, country_region DESC) AS rn
      FROM ({PLACE_REPORTS_TYPED_SQL}))
WHERE rn = 1"""

COUNTRY_DAILY_TOTALS_SQL = f"""
SELECT country_region, report_date, CAST(count(*) AS BIGINT) AS places,
       CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM ({PLACE_REPORTS_LATEST_PER_DAY_SQL}) GROUP BY 1, 2"""

UNMATCHED_COUNTRY_NAMES_SQL = """
SELECT country_region, CAST(count(*) AS BIGINT) AS n_rows FROM place_reports
WHERE country_region NOT IN (SELECT country FROM country_codes WHERE country IS NOT NULL)
GROUP BY 1"""

STATE_TESTING_LATEST_REVISION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY state, date
                               ORDER BY TRY_CAST(datechecked AS TIMESTAMPTZ) DESC NULLS LAST,
                                        hash DESC NULLS LAST) AS rn
  FROM state_testing WHERE date IS NOT NULL)
WHERE rn = 1"""

_VALID_DATE = ("CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
               "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")

STATE_TESTING_NAMED_SQL = f"""
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY state, date
                                 ORDER BY TRY_CAST(datechecked AS TIMESTAMPTZ) DESC NULLS LAST,
                                          hash DESC NULLS LAST) AS rn
    FROM state_testing WHERE {_VALID_DATE.format(c='date')} IS NOT NULL)
  WHERE rn = 1),
a AS (
  SELECT replace(coalesce(col1, '0'), '"', '') AS state,
         min(replace(coalesce(col0, '0'), '"', '')) AS state_name
  FROM (SELECT *, row_number() OVER (ORDER BY filename, file_row_number) AS pos
        FROM read_parquet(getvariable('state_abbrev_path'), filename = true,
                          file_row_number = true))
  WHERE pos > 2 GROUP BY 1)
SELECT t.state, a.state_name, {_VALID_DATE.format(c='t.date')} AS date,
       t.positive, t.totaltestresults, t.death
FROM t LEFT JOIN a ON t.state = a.state"""

TESTING_RECONCILIATION_BY_DATE_SQL = f"""
WITH n AS (
  SELECT {_VALID_DATE.format(c='date')} AS date, max(positive) AS national_positive
  FROM us_testing_daily WHERE {_VALID_DATE.format(c='date')} IS NOT NULL GROUP BY 1),
s AS (
  SELECT {_VALID_DATE.format(c='date')} AS date,
         CAST(coalesce(sum(positive), 0) AS BIGINT) AS states_positive
  FROM (SELECT *, row_number() OVER (PARTITION BY state, date
                                     ORDER BY TRY_CAST(datechecked AS TIMESTAMPTZ) DESC NULLS LAST,
                                              hash DESC NULLS LAST) AS rn
        FROM state_testing
        WHERE {_VALID_DATE.format(c='date')} IS NOT NULL AND fips BETWEEN 1 AND 56)
  WHERE rn = 1 GROUP BY 1)
SELECT coalesce(n.date, s.date) AS date, national_positive, states_positive,
       national_positive - states_positive AS difference
FROM n FULL OUTER JOIN s ON n.date = s.date"""

_ALLOC = r"""
SELECT '{maker}' AS maker, replace(coalesce(jurisdiction, '0'), '"', '') AS jurisdiction,
       CAST(try_strptime(substr(replace(coalesce(week_of_allocations, '0'), '"', ''), 1, 10),
                         '%Y-%m-%d') AS DATE) AS week,
       CASE WHEN regexp_full_match(d1, '\s*[0-9]+\s*') THEN TRY_CAST(trim(d1) AS BIGINT) END
         AS first_doses,
       CASE WHEN regexp_full_match(d2, '\s*[0-9]+\s*') THEN TRY_CAST(trim(d2) AS BIGINT) END
         AS second_doses
FROM (SELECT *, replace(coalesce(_1st_dose_allocations, '0'), '"', '') AS d1,
             replace(coalesce(_2nd_dose_allocations, '0'), '"', '') AS d2,
             row_number() OVER (ORDER BY filename, file_row_number) AS pos
      FROM read_parquet(getvariable('{maker}_allocations_path'), filename = true,
                        file_row_number = true))
WHERE pos > 1"""

COMBINED_ALLOCATIONS_SQL = (_ALLOC.format(maker="moderna") + "\nUNION ALL\n"
                            + _ALLOC.format(maker="pfizer"))

ALLOCATION_TOTALS_BY_JURISDICTION_SQL = rf"""
SELECT maker, lower(regexp_replace(jurisdiction, '^\s+|\s+$', '', 'g')) AS jurisdiction_key,
       CAST(count(DISTINCT week) AS BIGINT) AS weeks,
       CAST(coalesce(sum(first_doses), 0) AS BIGINT) AS first_doses,
       CAST(coalesce(sum(second_doses), 0) AS BIGINT) AS second_doses
FROM (SELECT DISTINCT * FROM ({COMBINED_ALLOCATIONS_SQL})) GROUP BY 1, 2"""
