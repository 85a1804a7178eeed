"""Database-wide probes and quarantines.

The probes walk the catalog: the list of table names is the only thing
collected, and each table contributes one single-pass aggregate, stacked
into one result. Quarantines keep the rows the cleaning job would drop,
with a reason, in their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.codes import COUNTY_FIPS_RANGE, DECIMAL_TEXT, text_code_to_int
from epilake.functions.dates import parse_compact_date
from epilake.operators.cleaning import union_all
from epilake.operators.metrics import null_counts as column_null_counts
from epilake.operators.metrics import tables_with_missing as missing_by_table
from epilake.plans.common import load, source_output
from epilake.schemas import TABLES
from epilake.sources.catalog import (list_tables, list_tables_frame, query_table,
                                     register_database)


def list_database_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of the permanent tables of the surveillance database."""
    db = register_database(spark, sf_dir)
    return list_tables_frame(spark, db)


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and columns of every permanent table, as a full select reads them."""
    db = register_database(spark, sf_dir)
    frames = []
    for name in list_tables(spark, db):
        df = query_table(spark, db, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    return union_all(frames)


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL cells of every column of every table; one aggregate pass per table."""
    db = register_database(spark, sf_dir)
    return union_all(
        column_null_counts(query_table(spark, db, name)).select(
            F.lit(name).alias("table_name"), "column_name", "null_count")
        for name in list_tables(spark, db))


def tables_with_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each table holds a missing cell (NULL, or NaN in a floating column)."""
    db = register_database(spark, sf_dir)
    return missing_by_table({n: query_table(spark, db, n) for n in list_tables(spark, db)})


# Quarantines

def county_code_reason(fips: str = "fips"):
    low, high = COUNTY_FIPS_RANGE
    c = F.col(fips)
    return F.when(c.isNull(), F.lit("null")).when(~c.between(low, high), F.lit("out_of_range"))


def invalid_county_code_rows(cases: DataFrame) -> DataFrame:
    """County case rows with a NULL or out-of-range code, and why."""
    tagged = cases.withColumn("reason", county_code_reason())
    return tagged.filter(F.col("reason").isNotNull())


def hospital_code_reason(fips: str = "fips"):
    low, high = COUNTY_FIPS_RANGE
    c = F.col(fips)
    value = text_code_to_int(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(~c.rlike(DECIMAL_TEXT), F.lit("unreadable"))
            .when(value.isNull() | ~value.between(low, high), F.lit("out_of_range")))


def invalid_hospital_code_rows(beds: DataFrame) -> DataFrame:
    """Hospitals whose county code is NULL, unreadable or out of range, and why."""
    tagged = beds.withColumn("reason", hospital_code_reason())
    return tagged.filter(F.col("reason").isNotNull())


def bad_testing_date_rows(testing: DataFrame) -> DataFrame:
    """State testing rows whose compact date is NULL or not a real date, and why."""
    reason = F.when(F.col("date").isNull(), F.lit("null")) \
        .when(parse_compact_date("date").isNull(), F.lit("invalid"))
    tagged = testing.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNotNull())


def _write_quarantine(spark: SparkSession, sf_dir: str, rows: DataFrame,
                      name: str) -> DataFrame:
    path = source_output(spark, sf_dir, "quarantine", name)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_invalid_county_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County case rows dropped for a bad code, written to their own table."""
    rows = invalid_county_code_rows(load(spark, sf_dir, "county_cases"))
    return _write_quarantine(spark, sf_dir, rows, "county_cases")


def quarantine_invalid_hospital_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hospitals dropped for an unusable county code, written to their own table."""
    rows = invalid_hospital_code_rows(load(spark, sf_dir, "hospital_beds"))
    return _write_quarantine(spark, sf_dir, rows, "hospital_beds")


def quarantine_bad_testing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State testing rows with a missing or impossible date, written to their own table."""
    rows = bad_testing_date_rows(load(spark, sf_dir, "state_testing"))
    return _write_quarantine(spark, sf_dir, rows, "state_testing")


# Reference SQL (DuckDB)

QUARANTINE_INVALID_COUNTY_CODES_SQL = """
SELECT *, CASE WHEN fips IS NULL THEN 'null' ELSE 'out_of_range' END AS reason
FROM county_cases WHERE fips IS NULL OR fips NOT BETWEEN 1000 AND 56045"""

QUARANTINE_INVALID_HOSPITAL_CODES_SQL = r"""
SELECT * EXCLUDE (v), CASE WHEN fips IS NULL THEN 'null'
                           WHEN v IS NULL THEN 'unreadable' ELSE 'out_of_range' END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match(fips, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                     THEN TRY_CAST(regexp_extract(fips, '([+-]?[0-9]+)', 1) AS BIGINT) END AS v
      FROM hospital_beds)
WHERE fips IS NULL OR v IS NULL OR v NOT BETWEEN 1000 AND 56045"""

QUARANTINE_BAD_TESTING_DATES_SQL = """
SELECT *, CASE WHEN date IS NULL THEN 'null' ELSE 'invalid' END AS reason
FROM state_testing
WHERE date IS NULL OR NOT regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')
   OR try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL"""

_TABLE_NAMES = tuple(TABLES)


def _union(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in _TABLE_NAMES)


TABLE_ROW_COUNTS_SQL = _union(
    "SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    "CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}")

LIST_DATABASE_TABLES_SQL = _union("SELECT '{t}' AS table_name")
