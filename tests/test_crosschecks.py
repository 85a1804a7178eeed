"""Jobs over two feeds against their reference SQL."""

import pytest

from epilake.plans import crosschecks as J
from tests.conftest import assert_same

CASES = [
    (J.hospital_load_by_state, J.HOSPITAL_LOAD_BY_STATE_SQL),
    (J.testing_completeness_by_delay, J.TESTING_COMPLETENESS_BY_DELAY_SQL),
    (J.place_feed_against_county_cases, J.PLACE_FEED_AGAINST_COUNTY_CASES_SQL),
    (J.relation_coverage, J.RELATION_COVERAGE_SQL),
    (J.nearest_icu_by_county, J.NEAREST_ICU_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path, digits=6)
