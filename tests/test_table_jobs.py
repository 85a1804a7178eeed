"""Cleaning, feed, capacity and quality jobs against their reference SQL."""

import pytest

from epilake.plans import capacity as K
from epilake.plans import feeds as Fd
from epilake.plans import insights as In
from epilake.plans import quality as Q
from epilake.plans import repair as R
from epilake.plans import standardize as St
from tests.conftest import assert_same

CASES = [
    (Fd.place_reports_typed, Fd.PLACE_REPORTS_TYPED_SQL),
    (Fd.place_reports_latest_per_day, Fd.PLACE_REPORTS_LATEST_PER_DAY_SQL),
    (Fd.country_daily_totals, Fd.COUNTRY_DAILY_TOTALS_SQL),
    (Fd.unmatched_country_names, Fd.UNMATCHED_COUNTRY_NAMES_SQL),
    (Fd.state_testing_latest_revision, Fd.STATE_TESTING_LATEST_REVISION_SQL),
    (Fd.state_testing_named, Fd.STATE_TESTING_NAMED_SQL),
    (Fd.testing_reconciliation_by_date, Fd.TESTING_RECONCILIATION_BY_DATE_SQL),
    (Fd.combined_allocations, Fd.COMBINED_ALLOCATIONS_SQL),
    (Fd.allocation_totals_by_jurisdiction, Fd.ALLOCATION_TOTALS_BY_JURISDICTION_SQL),
    (K.hospital_capacity_by_state, K.HOSPITAL_CAPACITY_BY_STATE_SQL),
    (K.county_beds_and_population, K.COUNTY_BEDS_AND_POPULATION_SQL),
    (K.cases_per_100k_by_county, K.CASES_PER_100K_BY_COUNTY_SQL),
    (K.counties_without_population, K.COUNTIES_WITHOUT_POPULATION_SQL),
    (K.preview_county_population, K.PREVIEW_COUNTY_POPULATION_SQL),
    (K.strip_quotes_hospital_beds, K.STRIP_QUOTES_HOSPITAL_BEDS_SQL),
    (Q.quarantine_invalid_county_codes, Q.QUARANTINE_INVALID_COUNTY_CODES_SQL),
    (Q.quarantine_invalid_hospital_codes, Q.QUARANTINE_INVALID_HOSPITAL_CODES_SQL),
    (Q.quarantine_bad_testing_dates, Q.QUARANTINE_BAD_TESTING_DATES_SQL),
    (Q.table_row_counts, Q.TABLE_ROW_COUNTS_SQL),
    (Q.list_database_tables, Q.LIST_DATABASE_TABLES_SQL),
    (St.standardize_county_cases, St.STANDARDIZE_COUNTY_CASES_SQL),
    (St.write_county_cases_by_state, St.WRITE_COUNTY_CASES_BY_STATE_SQL),
    (St.standardize_place_reports, St.STANDARDIZE_PLACE_REPORTS_SQL),
    (St.standardize_hospital_beds, St.STANDARDIZE_HOSPITAL_BEDS_SQL),
    (St.standardize_state_testing, St.STANDARDIZE_STATE_TESTING_SQL),
    (St.standardize_us_testing, St.STANDARDIZE_US_TESTING_SQL),
    (St.csv_round_trip_hospital_beds, St.CSV_ROUND_TRIP_HOSPITAL_BEDS_SQL),
    (R.repair_county_cases, R.REPAIR_COUNTY_CASES_SQL),
    (In.state_positivity_rate, In.STATE_POSITIVITY_RATE_SQL),
    (In.state_beds_per_100k, In.STATE_BEDS_PER_100K_SQL),
    (In.county_new_cases_7day, In.COUNTY_NEW_CASES_7DAY_SQL),
    (In.weekly_allocations_national, In.WEEKLY_ALLOCATIONS_NATIONAL_SQL),
    (In.country_daily_totals_coded, In.COUNTRY_DAILY_TOTALS_CODED_SQL),
    (In.state_cases_and_tests, In.STATE_CASES_AND_TESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_repair_and_standardize_reports(spark, odd):
    import duckdb
    counts = {t: duckdb.sql(f"SELECT count(*) FROM '{odd}/{t}.parquet'").fetchall()[0][0]
              for t in ("county_cases", "county_population", "place_reports", "hospital_beds",
                        "state_testing", "us_testing_daily", "country_codes", "state_abbrev",
                        "moderna_allocations", "pfizer_allocations")}
    stray = {"place_reports": 1, "moderna_allocations": 1, "pfizer_allocations": 1,
             "state_abbrev": 2}
    report = {r.table_name: r for r in R.repair_tables(spark, odd).collect()}
    assert set(report) == set(counts)
    for t, n in counts.items():
        assert report[t].rows_written == n - stray.get(t, 0), t
    assert report["state_abbrev"].columns_written == 2
    again = {r.table_name: r.rows_written for r in R.repair_tables(spark, odd).collect()}
    assert again == {t: r.rows_written for t, r in report.items()}
    std = {r.table_name: (r.rows_written, r.columns_written)
           for r in St.standardize_tables(spark, odd).collect()}
    assert std["county_cases"] == (St.standardize_county_cases(spark, odd).count(), 6)
    assert std["place_reports"] == (St.standardize_place_reports(spark, odd).count(), 12)
    assert std["hospital_beds"] == (St.standardize_hospital_beds(spark, odd).count(), 22)
    assert std["state_testing"] == (St.standardize_state_testing(spark, odd).count(), 56)
    assert std["us_testing_daily"] == (St.standardize_us_testing(spark, odd).count(), 25)
    assert std["country_codes"] == (counts["country_codes"], 6)
    assert std["county_population"] == (counts["county_population"], 5)
    assert std["state_abbrev"] == (counts["state_abbrev"], 2)


def test_approximate_queries_keep_their_error_bounds(spark, sf001, odd):
    import math

    import duckdb
    for folder in (sf001, odd):
        exact = dict(duckdb.sql(
            f"SELECT country_region, count(DISTINCT combined_key) "
            f"FROM '{folder}/place_reports.parquet' GROUP BY 1").fetchall())
        for r in K.approx_distinct_places_by_country(spark, folder).collect():
            assert abs(r.places_estimate - exact[r.country_region]) <= \
                0.05 * exact[r.country_region]
        values = {}
        for state, u in duckdb.sql(
                f"SELECT hq_state, bed_utilization FROM '{folder}/hospital_beds.parquet' "
                f"WHERE bed_utilization IS NOT NULL AND NOT isnan(bed_utilization)").fetchall():
            values.setdefault(state, []).append(u)
        got = {r.hq_state: r for r in K.approx_bed_utilization_quantiles(spark, folder).collect()}
        assert set(got) == set(values)
        for state, vs in values.items():
            vs = sorted(vs)
            n = len(vs)
            assert got[state].n == n
            for q, v in ((0.5, got[state].p50), (0.9, got[state].p90)):
                ranks = [i + 1 for i, x in enumerate(vs) if x == v]
                assert ranks, (state, v)
                want = math.ceil(q * n)
                assert min(abs(k - want) for k in ranks) <= math.ceil(0.01 * n)
