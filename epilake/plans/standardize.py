"""The standardisation job: clean five tables, copy three, write CSV folders.

Each cleaning is a chain of native projections and filters over one scan,
with no shuffle: range tests on numeric codes reach the Parquet reader as
pushed filters. Every table is written as its own CSV folder, in parallel
(one file per task), and read back with its schema to report what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.operators import cleaning as C
from epilake.operators.cleaning import union_all
from epilake.plans.common import load, source_output
from epilake.sources.catalog import read_table, register_database
from epilake.sources.files import read_csv, write_csv, write_csv_folders


def clean_county_cases(df: DataFrame) -> DataFrame:
    """Valid county codes only, carried as ``county_fips`` after the other columns."""
    return C.normalize_county_fips(df, "fips")


def clean_place_reports(df: DataFrame) -> DataFrame:
    """Valid county codes only; ``admin2`` renamed ``county``; ``county_fips`` appended."""
    return C.normalize_county_fips(C.rename_columns(df, {"admin2": "county"}), "fips")


def clean_hospital_beds(df: DataFrame) -> DataFrame:
    """Valid county codes, padded ZIP codes last, no second address line, no NULLs."""
    coded = C.normalize_county_fips(df, "fips")
    zipped = C.normalize_zip(coded, "hq_zip_code")
    return C.fill_null_columns(C.drop_columns(zipped, "hq_address1"))


def clean_state_testing(df: DataFrame) -> DataFrame:
    """State codes 1..56 as two-digit ``state_fips``, ISO text dates, no NULLs."""
    coded = C.normalize_state_fips(df, "fips")
    return C.fill_null_columns(C.normalize_date(coded, "date"))


def clean_us_testing(df: DataFrame) -> DataFrame:
    """The reporting-states count read as a state code, ISO text dates, no NULLs.

    The national table has no state code; its ``states`` column is read as
    one on purpose, so that the national table is cleaned by the same rule
    as the state table, and days with more than 56 reporting states drop.
    """
    coded = C.normalize_state_fips(df, "states")
    return C.fill_null_columns(C.normalize_date(coded, "date"))


CLEANERS = {
    "county_cases": clean_county_cases,
    "place_reports": clean_place_reports,
    "hospital_beds": clean_hospital_beds,
    "state_testing": clean_state_testing,
    "us_testing_daily": clean_us_testing,
}
COPIED = ("country_codes", "county_population", "state_abbrev")


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str,
                        partition_by: tuple[str, ...] = (), single_file: bool = False) -> DataFrame:
    """Write ``df`` as a CSV folder and return the rows read back with its schema."""
    write_csv(df, path, partition_by=partition_by, single_file=single_file, mode="overwrite")
    back = read_csv(spark, path, df.schema)
    return back.select(*[C.q(c) for c in df.columns])


def _standardize(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    cleaned = CLEANERS[table](load(spark, sf_dir, table))
    return write_and_read_back(spark, cleaned, source_output(spark, sf_dir, "standardized", table))


def standardize_county_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned county case rows, written as a CSV folder and read back."""
    return _standardize(spark, sf_dir, "county_cases")


def standardize_place_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned place report rows, written as a CSV folder and read back."""
    return _standardize(spark, sf_dir, "place_reports")


def standardize_hospital_beds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned hospital rows, written as a CSV folder and read back."""
    return _standardize(spark, sf_dir, "hospital_beds")


def standardize_state_testing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned state testing rows, written as a CSV folder and read back."""
    return _standardize(spark, sf_dir, "state_testing")


def standardize_us_testing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned national testing rows, written as a CSV folder and read back."""
    return _standardize(spark, sf_dir, "us_testing_daily")


def standardize_tables(spark: SparkSession, sf_dir: str, single_file: bool = False) -> DataFrame:
    """Run the whole job from the catalog: clean five tables, copy three.

    Returns ``(table_name, rows_written, columns_written)`` counted from the
    folders as written.
    """
    db = register_database(spark, sf_dir)
    root = source_output(spark, sf_dir, "standardized_tables")
    outputs = {}
    for name in [*CLEANERS, *COPIED]:
        df = read_table(spark, db, name)
        outputs[name] = (CLEANERS[name](df) if name in CLEANERS else df, f"{root}/{name}")
    write_csv_folders(outputs, single_file=single_file, mode="overwrite")
    reports = []
    for name, (df, path) in outputs.items():
        back = read_csv(spark, path, df.schema)
        reports.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written",
            F.lit(len(back.columns)).cast("int").alias("columns_written")))
    return union_all(reports)


def write_county_cases_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned county case rows as a CSV folder partitioned by state, read back.

    Readers filtering on a state touch only that state's sub-folder. States are
    never NULL; an empty one lies in the folder for NULLs and reads back as ''.
    """
    cleaned = clean_county_cases(load(spark, sf_dir, "county_cases"))
    path = source_output(spark, sf_dir, "standardized", "county_cases_by_state")
    write_csv(cleaned.hint("rebalance", "state"), path, partition_by=("state",), mode="overwrite")
    back = read_csv(spark, path, cleaned.schema).withColumn("state", F.coalesce("state", F.lit("")))
    return back.select(*cleaned.columns)


def csv_round_trip_hospital_beds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw hospital table written as CSV and read back with its own schema."""
    raw = load(spark, sf_dir, "hospital_beds")
    return write_and_read_back(spark, raw, source_output(spark, sf_dir, "round_trip",
                                                         "hospital_beds"))


# Reference SQL (DuckDB)

STANDARDIZE_COUNTY_CASES_SQL = """
SELECT date, county, state, cases, deaths, lpad(CAST(fips AS VARCHAR), 5, '0') AS county_fips
FROM county_cases WHERE fips BETWEEN 1000 AND 56045"""

WRITE_COUNTY_CASES_BY_STATE_SQL = STANDARDIZE_COUNTY_CASES_SQL

_TEXT_CODE = (r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') "
              r"THEN TRY_CAST(regexp_extract({c}, '([+-]?[0-9]+)', 1) AS BIGINT) END")

STANDARDIZE_PLACE_REPORTS_SQL = f"""
SELECT admin2 AS county, province_state, country_region, last_update, latitude, longitude,
       confirmed, active, combined_key, recovered, deaths,
       lpad(CAST(v AS VARCHAR), 5, '0') AS county_fips
FROM (SELECT *, {_TEXT_CODE.format(c='fips')} AS v FROM place_reports)
WHERE v BETWEEN 1000 AND 56045"""


def _pad_sql(expr: str, width: int) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} < 0 "
            f"THEN '-' || lpad(CAST(-{expr} AS VARCHAR), {width - 1}, '0') "
            f"ELSE lpad(CAST({expr} AS VARCHAR), "
            f"CAST(greatest({width}, length(CAST({expr} AS VARCHAR))) AS INTEGER), '0') END")


STANDARDIZE_HOSPITAL_BEDS_SQL = f"""
SELECT objectid, coalesce(hospital_name, '0') AS hospital_name,
       coalesce(hospital_type, '0') AS hospital_type, coalesce(hq_address, '0') AS hq_address,
       coalesce(hq_city, '0') AS hq_city, coalesce(hq_state, '0') AS hq_state,
       coalesce(county_name, '0') AS county_name, coalesce(state_name, '0') AS state_name,
       coalesce(state_fips, '0') AS state_fips, coalesce(cnty_fips, '0') AS cnty_fips,
       coalesce(num_licensed_beds, 0) AS num_licensed_beds,
       coalesce(num_staffed_beds, 0) AS num_staffed_beds,
       coalesce(num_icu_beds, 0) AS num_icu_beds, coalesce(adult_icu_beds, 0) AS adult_icu_beds,
       CASE WHEN pedi_icu_beds IS NULL OR isnan(pedi_icu_beds) THEN 0.0 ELSE pedi_icu_beds END
         AS pedi_icu_beds,
       CASE WHEN bed_utilization IS NULL OR isnan(bed_utilization) THEN 0.0
            ELSE bed_utilization END AS bed_utilization,
       CASE WHEN avg_ventilator_usage IS NULL OR isnan(avg_ventilator_usage) THEN 0.0
            ELSE avg_ventilator_usage END AS avg_ventilator_usage,
       coalesce(potential_increase_in_bed_capac, 0) AS potential_increase_in_bed_capac,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
       CASE WHEN longtitude IS NULL OR isnan(longtitude) THEN 0.0 ELSE longtitude END
         AS longtitude,
       lpad(CAST(v AS VARCHAR), 5, '0') AS county_fips,
       coalesce({_pad_sql('z', 5)}, '0') AS hq_zip_code
FROM (SELECT *, {_TEXT_CODE.format(c='fips')} AS v, {_TEXT_CODE.format(c='hq_zip_code')} AS z
      FROM hospital_beds)
WHERE v BETWEEN 1000 AND 56045"""

CSV_ROUND_TRIP_HOSPITAL_BEDS_SQL = "SELECT * FROM hospital_beds"


def _testing_sql(table: str, schema: T.StructType, code: str) -> str:
    cols = []
    for f in schema.fields:
        if f.name == code:
            continue
        if f.name == "date":
            cols.append("coalesce(CASE WHEN regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}') "
                        "THEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y-%m-%d') "
                        "END, '0') AS date")
        elif isinstance(f.dataType, T.StringType):
            cols.append(f"coalesce({f.name}, '0') AS {f.name}")
        else:
            cols.append(f"coalesce({f.name}, 0) AS {f.name}")
    cols.append(f"lpad(CAST({code} AS VARCHAR), 2, '0') AS state_fips")
    return f"SELECT {', '.join(cols)} FROM {table} WHERE {code} BETWEEN 1 AND 56"


def _schemas():
    from epilake.schemas import STATE_TESTING, US_TESTING_DAILY
    return STATE_TESTING, US_TESTING_DAILY


STANDARDIZE_STATE_TESTING_SQL = _testing_sql("state_testing", _schemas()[0], "fips")
STANDARDIZE_US_TESTING_SQL = _testing_sql("us_testing_daily", _schemas()[1], "states")
