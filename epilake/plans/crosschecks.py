"""Jobs that set one feed beside another: loads, delays, coverage, distances.

Every side of a join is first reduced to one row per key, so a state or county
that holds much of a feed is one row like the others. A report is matched to the
last earlier day of the other feed by a window over both feeds of one county,
not by a join on a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.functions.codes import COUNTY_FIPS_RANGE, in_range, lenient_int, zero_pad
from epilake.functions.dates import parse_check_time, parse_compact_date
from epilake.operators import series as S
from epilake.operators.cleaning import union_all
from epilake.operators.nearest import EARTH_RADIUS_KM, nearest_places
from epilake.plans.common import load
from epilake.plans.feeds import STATE_TESTING_LATEST_REVISION_SQL, _TYPED_PLACES
from epilake.plans.feeds import latest_state_checks, typed_place_reports

#: (table, column, other table, its column, compared as numbers) of the data model's relations.
RELATIONS = (
    ("place_reports", "fips", "county_population", "id2", True),
    ("place_reports", "fips", "county_cases", "fips", True),
    ("place_reports", "country_region", "country_codes", "country", False),
    ("hospital_beds", "hq_state", "state_abbrev", "col1", False),
    ("state_testing", "state", "state_abbrev", "col1", False),
    ("state_testing", "fips", "hospital_beds", "state_fips", True),
    ("state_testing", "date", "us_testing_daily", "date", True),
)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def hospital_load_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current patients per state and day as a share of the state's staffed and ICU beds.

    Patients come from the latest check of each state-day with a real date.
    Beds are NULL for a state without hospitals, and shares above 1 are kept.
    """
    testing = load(spark, sf_dir, "state_testing").filter(parse_compact_date("date").isNotNull())
    patients = latest_state_checks(testing, ["date", "state", "hospitalizedcurrently", "inicucurrently"])
    beds = load(spark, sf_dir, "hospital_beds").groupBy(F.col("hq_state").alias("state")).agg(*[
        F.coalesce(F.sum(f"num_{kind}"), F.lit(0)).cast("bigint").alias(kind)
        for kind in ("staffed_beds", "icu_beds")])
    return patients.join(beds, on="state", how="left").select(
        "state", parse_compact_date("date").alias("date"),
        F.col("hospitalizedcurrently").alias("hospitalized"), F.col("inicucurrently").alias("in_icu"),
        "staffed_beds", "icu_beds", _share("hospitalizedcurrently", "staffed_beds").alias("bed_share"),
        _share("inicucurrently", "icu_beds").alias("icu_share"))


def testing_completeness_by_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of a state's final positive counts is known so many days after each date.

    Each state-day contributes, at the delay of every check, the change from the
    check before; running sums of the changes give what is known by then.
    """
    checked = parse_check_time("datechecked")
    checks = load(spark, sf_dir, "state_testing").filter(F.col("positive").isNotNull()).select(
        "state", "positive", "hash", parse_compact_date("date").alias("date"), checked.alias("checked"))
    day = F.to_date(F.to_utc_timestamp("checked", F.current_timezone()))
    figures = checks.withColumn("delay_days", F.datediff(day, "date")).filter("delay_days >= 0") \
        .groupBy("state", "date", "delay_days").agg(F.max_by("positive", F.struct("checked", "hash")).alias("known"))
    state_day = Window.partitionBy("state", "date")
    before = F.lag("known").over(state_day.orderBy("delay_days"))
    final = F.when(before.isNull(), F.max_by("known", "delay_days").over(state_day))
    changes = figures.select("state", "delay_days", before.isNull().cast("bigint").alias("days"), final.alias("final"),
                             (F.col("known") - F.coalesce(before, F.lit(0))).alias("change"))
    by_delay = changes.groupBy("state", "delay_days").agg(*[F.sum(c).alias(c) for c in ("days", "change", "final")])
    so_far = Window.partitionBy("state").orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    return by_delay.select("state", "delay_days", F.sum("days").over(so_far).alias("state_days"),
                           F.sum("change").over(so_far).alias("known_positive"),
                           F.coalesce(F.sum("final").over(so_far), F.lit(0)).alias("final_positive")) \
        .withColumn("completeness", _share("known_positive", "final_positive"))


def place_feed_against_county_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each county's confirmed count in the place feed beside the county table's total of the day before.

    Where the county table lacks that day, its last earlier day counts, since a
    report can't cover a day that has not ended.
    """
    places = typed_place_reports(load(spark, sf_dir, "place_reports")).filter(in_range("fips", *COUNTY_FIPS_RANGE))
    reports = places.groupBy(zero_pad("fips", 5).alias("county_fips"), F.to_date("last_update").alias("date")) \
        .agg(F.max(F.struct("last_update", "confirmed")).alias("latest"))
    totals = S.county_series(load(spark, sf_dir, "county_cases"))
    both = reports.select("county_fips", "date", F.lit(True).alias("report"), "latest.confirmed").unionByName(
        totals.select("county_fips", "date", F.lit(False).alias("report"),
                      F.struct(F.col("date").alias("day"), "cases").alias("total")), allowMissingColumns=True)
    earlier = Window.partitionBy("county_fips").orderBy("date", F.desc("report")).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("total", F.last("total", ignorenulls=True).over(earlier)).filter("report")
    return matched.select("county_fips", F.col("date").alias("report_date"), "confirmed",
                          F.col("total.day").alias("cases_date"), F.col("total.cases").alias("cases"),
                          (F.col("confirmed") - F.col("total.cases")).alias("difference"))


def relation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every relation of the data model: rows without a key, rows without a partner, and their keys.

    Codes compare as integers, other text exactly. Tables count as stored, stray
    header rows included.
    """
    def keys(table: str, column: str, numeric: bool) -> DataFrame:
        key = lenient_int(F.col(column).cast("string"), dtype="decimal(38,0)") if numeric else F.col(column)
        return load(spark, sf_dir, table).groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    found = []
    for table, column, other, its_column, numeric in RELATIONS:
        partners = keys(other, its_column, numeric).select("key", F.lit(True).alias("partner"))
        alone = F.col("key").isNotNull() & F.col("partner").isNull()
        counts = keys(table, column, numeric).join(partners, on="key", how="left").agg(
            total(F.col("n"), "n_rows"), total(F.when(F.col("key").isNull(), F.col("n")), "keyless_rows"),
            total(F.when(alone, F.col("n")), "unmatched_rows"), total(alone.cast("int"), "unmatched_keys"))
        names = zip((table, column, other, its_column), ("from_table", "from_column", "to_table", "to_column"))
        found.append(counts.select(*[F.lit(value).alias(name) for value, name in names], "*"))
    return union_all(found)


def nearest_icu_by_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest hospital with intensive care beds for every county that reports, and its distance.

    A county lies where its latest report says. Of equally near hospitals the
    one with the smallest objectid is given.
    """
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    counties = typed_place_reports(load(spark, sf_dir, "place_reports")) \
        .filter(in_range("fips", *COUNTY_FIPS_RANGE) & on_earth) \
        .groupBy("fips").agg(F.max(F.struct("last_update", "latitude", "longitude")).alias("at")) \
        .select(F.col("fips").alias("key"), F.struct("at.latitude", "at.longitude").alias("at"))
    hospitals = load(spark, sf_dir, "hospital_beds").filter("num_icu_beds > 0") \
        .select("objectid", "hospital_name", "latitude", F.col("longtitude").alias("longitude")).filter(on_earth) \
        .select(F.struct("latitude", "longitude").alias("at"), F.struct("objectid", "hospital_name").alias("place"))
    return nearest_places(counties, hospitals).select(
        zero_pad("key", 5).alias("county_fips"), "place.objectid", "place.hospital_name", "distance_km")


# Reference SQL (DuckDB)

_DAY = ("CASE WHEN regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}') "
        "THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END")

HOSPITAL_LOAD_BY_STATE_SQL = f"""
WITH b AS (SELECT hq_state, CAST(sum(coalesce(num_staffed_beds, 0)) AS BIGINT) AS staffed_beds,
                  CAST(sum(coalesce(num_icu_beds, 0)) AS BIGINT) AS icu_beds
           FROM hospital_beds GROUP BY 1)
SELECT state, {_DAY} AS date, hospitalizedcurrently AS hospitalized, inicucurrently AS in_icu, staffed_beds, icu_beds,
       CAST(hospitalizedcurrently AS DOUBLE) / nullif(staffed_beds, 0) AS bed_share,
       CAST(inicucurrently AS DOUBLE) / nullif(icu_beds, 0) AS icu_share
FROM ({STATE_TESTING_LATEST_REVISION_SQL}) LEFT JOIN b ON state = hq_state WHERE {_DAY} IS NOT NULL"""

TESTING_COMPLETENESS_BY_DELAY_SQL = f"""
WITH c AS (
  SELECT state, {_DAY} AS day, positive, row_number() OVER (ORDER BY datechecked, hash) AS nth,
         date_diff('day', {_DAY}, TRY_CAST(substr(datechecked, 1, 10) AS DATE)) AS delay
  FROM state_testing WHERE positive IS NOT NULL),
k AS (SELECT DISTINCT state, delay FROM c WHERE delay >= 0),
f AS (SELECT state, day, arg_max(positive, nth) AS final FROM c WHERE delay >= 0 GROUP BY 1, 2),
g AS (SELECT k.state, k.delay, c.day, arg_max(c.positive, c.nth) AS known
      FROM k JOIN c ON k.state = c.state AND c.delay BETWEEN 0 AND k.delay GROUP BY 1, 2, 3)
SELECT g.state, CAST(delay AS INTEGER) AS delay_days, count(*) AS state_days, CAST(sum(known) AS BIGINT) AS known_positive,
       CAST(sum(final) AS BIGINT) AS final_positive,
       CAST(sum(known) AS DOUBLE) / nullif(CAST(sum(final) AS DOUBLE), 0) AS completeness
FROM g JOIN f ON g.state = f.state AND g.day = f.day GROUP BY 1, 2"""

PLACE_FEED_AGAINST_COUNTY_CASES_SQL = f"""
WITH p AS (
  SELECT fips, CAST(last_update AS DATE) AS report_date, confirmed
  FROM ({_TYPED_PLACES}) WHERE last_update IS NOT NULL AND fips BETWEEN 1000 AND 56045
  QUALIFY row_number() OVER (PARTITION BY fips, CAST(last_update AS DATE)
                             ORDER BY last_update DESC, confirmed DESC NULLS LAST) = 1),
c AS (SELECT fips, CAST(date AS DATE) AS cases_date, max(cases) AS cases FROM county_cases
      WHERE fips BETWEEN 1000 AND 56045 GROUP BY 1, 2)
SELECT lpad(CAST(p.fips AS VARCHAR), 5, '0') AS county_fips, report_date, confirmed, cases_date, cases,
       confirmed - cases AS difference
FROM p ASOF LEFT JOIN c ON p.fips = c.fips AND p.report_date > c.cases_date"""


def _coverage_sql(table: str, column: str, other: str, its_column: str, numeric: bool) -> str:
    def key(name):
        text = f"CAST({name} AS VARCHAR)"
        return (rf"CASE WHEN regexp_full_match({text}, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') "
                rf"THEN TRY_CAST(regexp_extract({text}, '([+-]?[0-9]+)', 1) AS HUGEINT) END") if numeric else name
    return f"""
SELECT '{table}' AS from_table, '{column}' AS from_column, '{other}' AS to_table, '{its_column}' AS to_column,
       count(*) AS n_rows, count(*) FILTER (k IS NULL) AS keyless_rows,
       count(*) FILTER (k IS NOT NULL AND NOT held) AS unmatched_rows,
       count(DISTINCT k) FILTER (NOT held) AS unmatched_keys
FROM (SELECT k, coalesce(k IN (SELECT {key(its_column)} AS r FROM {other} WHERE r IS NOT NULL), false) AS held
      FROM (SELECT {key(column)} AS k FROM {table}))"""


RELATION_COVERAGE_SQL = "\nUNION ALL".join(_coverage_sql(*r) for r in RELATIONS)

NEAREST_ICU_BY_COUNTY_SQL = f"""
WITH p AS (
  SELECT fips, latitude AS y, longitude AS x
  FROM ({_TYPED_PLACES}) WHERE last_update IS NOT NULL AND fips BETWEEN 1000 AND 56045
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY fips ORDER BY last_update DESC, latitude DESC, longitude DESC) = 1)
SELECT lpad(CAST(p.fips AS VARCHAR), 5, '0') AS county_fips, objectid, hospital_name,
       2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, sin(radians(latitude - y) / 2) ** 2
         + cos(radians(y)) * cos(radians(latitude)) * sin(radians(longtitude - x) / 2) ** 2))) AS distance_km
FROM p, hospital_beds
WHERE num_icu_beds > 0 AND latitude BETWEEN -90 AND 90 AND longtitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY p.fips ORDER BY distance_km, objectid) = 1"""
