"""Series jobs against their reference SQL, on two scales and the odd tables."""

import pytest

from epilake.plans import series_jobs as J
from tests.conftest import assert_same

CASES = [
    (J.national_daily_totals, J.NATIONAL_DAILY_TOTALS_SQL),
    (J.valid_county_daily_totals, J.VALID_COUNTY_DAILY_TOTALS_SQL),
    (J.state_daily_totals, J.STATE_DAILY_TOTALS_SQL),
    (J.national_series_index, J.NATIONAL_SERIES_INDEX_SQL),
    (J.national_scaled_series, J.NATIONAL_SCALED_SERIES_SQL),
    (J.state_scaled_series, J.STATE_SCALED_SERIES_SQL),
    (J.national_lag_windows, J.NATIONAL_LAG_WINDOWS_SQL),
    (J.national_window_split, J.NATIONAL_WINDOW_SPLIT_SQL),
    (J.county_daily_increments, J.COUNTY_DAILY_INCREMENTS_SQL),
    (J.county_lag_windows, J.COUNTY_LAG_WINDOWS_SQL),
    (J.county_series_tail, J.COUNTY_SERIES_TAIL_SQL),
    (J.last_report_per_county, J.LAST_REPORT_PER_COUNTY_SQL),
    (J.county_date_gaps, J.COUNTY_DATE_GAPS_SQL),
    (J.distinct_county_cases, J.DISTINCT_COUNTY_CASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)
