"""The repair job: stray header rows, missing cells and quotes, then CSV export.

Three tables carry a stray first row (a repeated header or the source's
column titles), and the abbreviation table carries two, the second holding
the real column names. Rows are located by storage order (file path, then
row position) captured at the scan and filtered out, and every table is
then filled and stripped of double quotes in a single projection before it
is exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.operators.cleaning import repair_table, union_all
from epilake.plans.common import load_ordered, source_output
from epilake.plans.standardize import write_and_read_back
from epilake.sources.catalog import list_tables, read_table, register_database
from epilake.sources.files import export_tables, read_csv, with_storage_order

# Stray leading rows per table, and whether the last of them names the columns.
LEADING_ROWS = {
    "place_reports": (1, False),
    "moderna_allocations": (1, False),
    "pfizer_allocations": (1, False),
    "state_abbrev": (1, True),
}


def repair(df: DataFrame, table: str) -> DataFrame:
    """Repair one storage-ordered table by its name's rule."""
    drop, header = LEADING_ROWS.get(table, (0, False))
    return repair_table(df, drop_first=drop, header_row=header)


def repaired_path(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Where the repair of one table from ``sf_dir`` is exported."""
    return source_output(spark, sf_dir, "repaired", f"{table}_results")


def export_repaired(spark: SparkSession, sf_dir: str, repaired: DataFrame,
                    table: str) -> DataFrame:
    """Write the ``<table>_results`` CSV folder and return what was written."""
    return write_and_read_back(spark, repaired, repaired_path(spark, sf_dir, table))


def _repair_one(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    repaired = repair(load_ordered(spark, sf_dir, table), table)
    return export_repaired(spark, sf_dir, repaired, table)


def repair_county_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County cases filled and stripped of quotes, exported as ``county_cases_results``."""
    return _repair_one(spark, sf_dir, "county_cases")


def repair_place_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place reports without the stray header row, filled, stripped and exported."""
    return _repair_one(spark, sf_dir, "place_reports")


def repair_moderna_allocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moderna allocations without the title row, filled, stripped and exported."""
    return _repair_one(spark, sf_dir, "moderna_allocations")


def repair_pfizer_allocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pfizer allocations without the title row, filled, stripped and exported."""
    return _repair_one(spark, sf_dir, "pfizer_allocations")


def repair_state_abbrev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The abbreviation table with its real header promoted, filled, stripped, exported."""
    return _repair_one(spark, sf_dir, "state_abbrev")


def repair_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole job over the catalog: list, read, repair and export every table.

    Returns ``(table_name, rows_written, columns_written)`` counted from the
    exported folders.
    """
    db = register_database(spark, sf_dir)
    root = source_output(spark, sf_dir, "repaired_tables")
    repaired = {name: repair(with_storage_order(read_table(spark, db, name)), name)
                for name in list_tables(spark, db)}
    paths = export_tables(repaired, root, mode="overwrite")
    reports = []
    for name, df in repaired.items():
        back = read_csv(spark, paths[name], df.schema)
        reports.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written",
            F.lit(len(back.columns)).cast("int").alias("columns_written")))
    return union_all(reports)


# Reference SQL (DuckDB): the county table has no stray row, so no order is needed.

REPAIR_COUNTY_CASES_SQL = """
SELECT coalesce(replace(date, '"', ''), '0') AS date,
       coalesce(replace(county, '"', ''), '0') AS county,
       coalesce(replace(state, '"', ''), '0') AS state,
       coalesce(fips, 0) AS fips, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths
FROM county_cases"""
