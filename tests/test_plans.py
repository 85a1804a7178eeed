"""Physical plans: cleaning stays in one stage, filters reach the scan, windows are keyed."""

from epilake.operators import series as S
from epilake.plans import standardize as St
from epilake.plans.common import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_or_python(spark, sf0001):
    for table, clean in St.CLEANERS.items():
        plan = _plan(clean(load(spark, sf0001, table)))
        assert "Exchange" not in plan, table
        assert "Python" not in plan and "ArrowEval" not in plan, table


def test_county_code_filter_is_pushed_into_the_scan(spark, sf0001):
    plan = _plan(St.clean_county_cases(load(spark, sf0001, "county_cases")))
    assert "GreaterThanOrEqual(fips,1000)" in plan
    assert "LessThanOrEqual(fips,56045)" in plan


def test_projection_is_pruned(spark, sf0001):
    plan = _plan(S.national_series(load(spark, sf0001, "county_cases")))
    assert "ReadSchema: struct<date:string,cases:bigint,deaths:bigint>" in plan


def test_keyed_windows_shuffle_by_key(spark, sf0001):
    series = S.county_series(load(spark, sf0001, "county_cases"))
    plan = _plan(S.daily_increments(series, ["cases", "deaths"], ["county_fips"]))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(county_fips" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf0001):
    plan = _plan(S.state_series(load(spark, sf0001, "county_cases")))
    assert "partial_sum" in plan
