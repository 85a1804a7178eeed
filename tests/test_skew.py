"""One hot county holding most of the rows: results stay exact and whole."""

import os
import tempfile

from pyspark.sql import functions as F

from epilake.plans import series_jobs as J
from epilake.plans.common import load
from tests.conftest import assert_same


def _skewed_folder(spark, odd):
    base = load(spark, odd, "county_cases")
    hot = base.filter(F.col("fips") == base.agg(F.min("fips")).first()[0])
    # Forty extra copies of one county's rows: it then holds well over a third of the table.
    skewed = base
    for _ in range(40):
        skewed = skewed.unionByName(hot)
    folder = tempfile.mkdtemp(prefix="skew-")
    skewed.repartition(8).write.parquet(os.path.join(folder, "county_cases.parquet"))
    return folder


def test_hot_county_results_are_exact(spark, odd):
    folder = _skewed_folder(spark, odd)
    total = load(spark, folder, "county_cases").count()
    top = load(spark, folder, "county_cases").groupBy("fips").count() \
        .orderBy(F.desc("count")).first()["count"]
    assert top * 3 > total
    for job, sql in [(J.distinct_county_cases, J.DISTINCT_COUNTY_CASES_SQL),
                     (J.national_daily_totals, J.NATIONAL_DAILY_TOTALS_SQL),
                     (J.last_report_per_county, J.LAST_REPORT_PER_COUNTY_SQL),
                     (J.county_daily_increments, J.COUNTY_DAILY_INCREMENTS_SQL)]:
        assert_same(job(spark, folder), sql, folder)
