"""Tables in folders, tables of others, and outputs that outlive an application."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from epilake.plans import quality, series_jobs
from epilake.sources import catalog
from epilake.sources.files import write_csv
from epilake.streaming import jobs
from tests.conftest import rows_of


@pytest.fixture
def parts(spark, sf0001, tmp_path):
    """The county table as a folder of several part files."""
    cases = spark.read.parquet(os.path.join(sf0001, "county_cases.parquet"))
    cases.repartition(3).write.parquet(str(tmp_path / "county_cases.parquet"))
    return str(tmp_path)


def test_streams_read_tables_stored_as_folders(spark, parts, sf0001):
    assert rows_of(jobs.stream_national_daily_totals(spark, parts)) == rows_of(
        series_jobs.national_daily_totals(spark, sf0001))


def test_catalog_lists_only_tables_that_exist(spark, parts):
    assert [r[0] for r in quality.list_database_tables(spark, parts).collect()] == ["county_cases"]


def test_catalog_leaves_tables_of_others_alone(spark, parts):
    spark.sql("CREATE DATABASE IF NOT EXISTS others")
    spark.sql("DROP TABLE IF EXISTS others.county_cases")
    spark.range(3).write.saveAsTable("others.county_cases")
    with pytest.raises(ValueError):
        catalog.register_database(spark, parts, "others")
    assert spark.table("others.county_cases").count() == 3


def test_single_file_stays_one_file(spark, tmp_path):
    write_csv(spark.range(1_100_000), str(tmp_path / "one"), single_file=True)
    assert len([n for n in os.listdir(tmp_path / "one") if n.startswith("part-")]) == 1


def test_long_hospital_code_is_out_of_range(spark):
    codes = spark.createDataFrame([("12345678901234567890",), ("x",)], "fips string")
    assert [r[0] for r in codes.select(quality.hospital_code_reason()).collect()] == ["out_of_range", "unreadable"]


RUN = """
import sys
from epilake.session import build_session
from epilake.streaming.jobs import stream_standardize_county_cases
spark = build_session("local[2]", 2, warehouse_dir=sys.argv[2] + "/warehouse")
print("ROWS", stream_standardize_county_cases(spark, sys.argv[1]).count())
"""


def test_a_later_application_resumes_the_stream(spark, parts, tmp_path):
    def run():
        said = subprocess.run([sys.executable, "-c", RUN, parts, str(tmp_path / "shared")], capture_output=True,
                              text=True, check=True, env=os.environ | {
                                  "PYTHONPATH": os.pathsep.join(sys.path),
                                  "PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"})
        return int(said.stdout.split("ROWS")[1])

    cases = spark.read.parquet(parts + "/county_cases.parquet")
    valid = cases.where(F.col("fips").between(1000, 56045))
    assert run() == valid.count()
    valid.limit(10).write.mode("append").parquet(parts + "/county_cases.parquet")
    assert run() == valid.count() + 10
    [progress] = (tmp_path / "shared" / "epilake-output" / "streams" / "standardize_county_cases").glob("*_progress")
    assert sorted(p.name for p in (progress / "commits").iterdir() if p.name[0] != ".") == ["0", "1"]
