"""Column functions and operators on small rows built here, odd ones included."""

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epilake.functions.codes import text_code_to_int, zero_pad
from epilake.functions.dates import (compact_to_iso_text, forecast_calendar, parse_iso_date,
                                     parse_report_time)
from epilake.operators import cleaning as C
from epilake.operators import series as S
from epilake.sources.files import FILE_COLUMN, ROW_COLUMN, with_storage_order

CODE_CASES = [
    # input, county_fips, state_fips, zip
    ("1", None, "01", "00001"),
    ("0", None, None, "00000"),
    ("56", None, "56", "00056"),
    ("57", None, None, "00057"),
    ("999", None, None, "00999"),
    ("1000", "01000", None, "01000"),
    ("1001.9", "01001", None, "01001"),
    ("56045", "56045", None, "56045"),
    ("56046", None, None, "56046"),
    ("123456", None, None, "123456"),
    ("-5", None, None, "-0005"),
    ("abc", None, None, None),
    ('"1001"', None, None, None),
    ("02139-4307", None, None, None),
    (None, None, None, None),
]


def test_code_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CODE_CASES)], "i int, code string")
    county = {r.i: r.county_fips for r in C.normalize_county_fips(df, "code").collect()}
    state = {r.i: r.state_fips for r in C.normalize_state_fips(df, "code").collect()}
    zips = {r.i: r.code for r in C.normalize_zip(df, "code").collect()}
    for i, (_, want_county, want_state, want_zip) in enumerate(CODE_CASES):
        assert county.get(i) == want_county
        assert state.get(i) == want_state
        assert zips[i] == want_zip
    assert C.normalize_zip(df, "code").columns == ["i", "code"]
    assert C.normalize_county_fips(df, "code").columns == ["i", "county_fips"]


def _model_code(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2 ** 63 <= v < 2 ** 63 else None


_code_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,7}(\.[0-9]{0,3})?[ \t]?\Z", fullmatch=True),
    st.text(alphabet="0123456789.-+ na/\"", max_size=8))


@settings(max_examples=25, deadline=None)
@given(st.lists(_code_text, min_size=1, max_size=30))
def test_code_reader_matches_a_plain_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.v, r.p) for r in
           df.select("i", text_code_to_int("t").alias("v"),
                     zero_pad(text_code_to_int("t"), 5).alias("p")).collect()}
    for i, t in enumerate(texts):
        want = _model_code(t)
        assert got[i][0] == want, t
        assert got[i][1] == (None if want is None else f"{want:05d}"), t


def test_dates(spark):
    df = spark.createDataFrame([(20210307,), (20200229,), (20210230,), (2021037,), (None,),
                                (20200431,)], "d bigint")
    got = [r.x for r in df.select(compact_to_iso_text("d").alias("x")).collect()]
    assert got == ["2021-03-07", "2020-02-29", None, None, None, None]
    bad = spark.createDataFrame([("2020-13-01",)], "d string")
    with pytest.raises(Exception):
        bad.select(parse_iso_date("d")).collect()
    ok = spark.createDataFrame([("2020-02-29",), (None,)], "d string")
    assert [r[0] for r in ok.select(parse_iso_date("d")).collect()] == [dt.date(2020, 2, 29), None]


def test_report_time_layouts(spark):
    df = spark.createDataFrame([("02/11/2020 04:32",), ("2020-03-22T23:45:00",),
                                ("2021-01-02 05:06:07",), ("last_update",), ("",), (None,),
                                ("2020-03-22T23:45",), ("02/30/2020 01:00",)], "t string")
    got = [r[0] for r in df.select(parse_report_time("t")).collect()]
    assert got[:3] == [dt.datetime(2020, 2, 11, 4, 32), dt.datetime(2020, 3, 22, 23, 45),
                       dt.datetime(2021, 1, 2, 5, 6, 7)]
    assert got[3:] == [None] * 5


def test_forecast_calendar(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 27),)], "d date")
    rows = df.select(F.explode(forecast_calendar("d", 3)).alias("c")).select("c.*").collect()
    assert [(r.step, r.date) for r in rows] == [
        (1, dt.date(2020, 2, 28)), (2, dt.date(2020, 2, 29)), (3, dt.date(2020, 3, 1))]
    with pytest.raises(ValueError):
        forecast_calendar("d", 0)


def test_fill_and_strip(spark):
    df = spark.createDataFrame([(None, None, float("nan"), 'a"b"c'), ("x", 3, 1.5, '""'),
                                ('"US"', None, None, None)],
                               "s string, n bigint, d double, q string")
    filled = C.fill_null_columns(df)
    assert [(f.name, f.dataType) for f in filled.schema] == [(f.name, f.dataType) for f in df.schema]
    assert [tuple(r) for r in filled.collect()] == [
        ("0", 0, 0.0, 'a"b"c'), ("x", 3, 1.5, '""'), ('"US"', 0, 0.0, "0")]
    stripped = C.strip_quotes(filled)
    rows = [tuple(r) for r in stripped.collect()]
    assert rows == [("0", 0, 0.0, "abc"), ("x", 3, 1.5, ""), ("US", 0, 0.0, "0")]
    again = C.strip_quotes(C.fill_null_columns(stripped))
    assert [tuple(r) for r in again.collect()] == rows


def _ordered(spark, rows):
    data = [(v0, v1, "f", i) for i, (v0, v1) in enumerate(rows)]
    return spark.createDataFrame(data, f"col0 string, col1 string, {FILE_COLUMN} string, "
                                       f"{ROW_COLUMN} long")


def test_drop_leading_rows_is_by_position(spark):
    df = _ordered(spark, [("a", "1"), ("a", "1"), ("b", "2")])
    out = C.without_order(C.drop_leading_rows(df, 1)).collect()
    assert sorted(tuple(r) for r in out) == [("a", "1"), ("b", "2")]


def test_drop_leading_rows_across_files(spark, tmp_path):
    folder = str(tmp_path / "a b")
    for i, values in enumerate([[], ["x"], ["x", None, "y"], ["x"]]):
        spark.createDataFrame([(v,) for v in values], "a string").coalesce(1).write.parquet(f"{folder}/part={i}")
    df = with_storage_order(spark.read.parquet(folder))
    everything = [(1, "x"), (2, "x"), (2, None), (2, "y"), (3, "x")]
    for n in range(7):
        out = C.drop_leading_rows(df, n)
        assert sorted(((r["part"], r["a"]) for r in out.collect()), key=str) == sorted(everything[n:], key=str)
        assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    late = C.drop_leading_rows(df.filter("part > 1 AND a IS NULL OR part = 3"), 1)
    assert [(r["part"], r["a"]) for r in late.collect()] == [(3, "x")]


def test_promote_header(spark):
    df = _ordered(spark, [("col0", "col1"), ("State", "Abbreviation"), ("Alabama", "AL")])
    out = C.promote_header(df, skip=1)
    assert out.columns == ["State", "Abbreviation"]
    assert [tuple(r) for r in out.collect()] == [("Alabama", "AL")]
    with pytest.raises(ValueError):
        C.promote_header(_ordered(spark, [("x", "x"), ("a", "b")]), skip=0)
    with pytest.raises(ValueError):
        C.promote_header(_ordered(spark, [(None, "x"), ("a", "b")]), skip=0)


def test_daily_totals_case(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2020, 3, 1), 1, 0), (d(2020, 3, 1), 2, None),
                                (d(2020, 3, 2), 5, None), (d(2020, 3, 4), 7, 1), (None, 9, 9)],
                               "date date, cases bigint, deaths bigint")
    got = sorted(tuple(r) for r in S.daily_totals(df, ["cases", "deaths"]).collect())
    assert got == [(d(2020, 3, 1), 3, 0), (d(2020, 3, 2), 5, 0), (d(2020, 3, 4), 7, 1)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                          st.one_of(st.none(), st.integers(0, 1000))), min_size=1, max_size=60),
       st.integers(1, 5))
def test_totals_do_not_depend_on_partitioning(spark, rows, parts):
    base = dt.date(2020, 1, 1)
    data = [(k, base + dt.timedelta(days), v, v) for k, days, v in rows]
    df = spark.createDataFrame(data, "k string, date date, cases bigint, deaths bigint")
    one = sorted(tuple(r) for r in S.daily_totals(df.coalesce(1), ["cases", "deaths"], ["k"])
                 .collect())
    many = sorted(tuple(r) for r in S.daily_totals(df.repartition(parts), ["cases", "deaths"],
                                                   ["k"]).collect())
    assert one == many


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-10 ** 6, 10 ** 6)),
                min_size=1, max_size=40))
def test_scaling_inverts_and_stays_in_bounds(spark, rows):
    base = dt.date(2020, 1, 1)
    data = [(k, base + dt.timedelta(i), v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, date date, value bigint")
    scaled = S.minmax_scale(df, "value", ["k"])
    bounds = scaled.select("k", "series_min", "series_max").distinct()
    back = S.minmax_unscale(scaled.select("k", "date", "value", "scaled"), bounds, "scaled",
                            ["k"], out="restored")
    for r in back.collect():
        assert 0.0 <= r.scaled <= 1.0
        span = r.series_max - r.series_min
        assert math.isclose(r.restored, r.value, abs_tol=1e-9 * max(1, abs(span)) + 1e-6)


def test_lag_windows_and_split(spark):
    base = dt.date(2020, 1, 1)
    data = [("a", base + dt.timedelta(i), float(i + 1)) for i in range(100)]
    data += [("b", base + dt.timedelta(i), float(i)) for i in range(91)]
    df = spark.createDataFrame(data, "k string, date date, v double")
    win = S.lag_windows(df, "v", ["k"])
    a = sorted((r for r in win.collect() if r.k == "a"), key=lambda r: r.position)
    assert len(a) == 82 and a[0].features == [float(x) for x in range(1, 19)] and a[0].label == 19.0
    assert all(r.features[-1] == r.label - 1 for r in a)
    from pyspark.sql import Window
    counted = win.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")) + 18)
    split = S.chronological_split(counted, ["k"], "n").groupBy("k", "split").count().collect()
    got = {(r.k, r.split): r["count"] for r in split}
    assert got[("a", "train")] == 80 and got[("a", "test")] == 2
    assert got[("b", "test")] == 1


def test_tail_and_compare(spark):
    base = dt.date(2020, 1, 1)
    series = spark.createDataFrame([("m", base + dt.timedelta(i), v) for i, v in
                                    enumerate([10, 20, 30, 40, 50])],
                                   "measure string, date date, value bigint")
    fc = spark.createDataFrame([("m", 1, 60.0), ("m", 2, 70.0)],
                               "measure string, step int, forecast double")
    pairs = sorted((r.step, r.actual, r.predicted)
                   for r in S.compare_to_tail(series, fc, ["measure"], 2).collect())
    assert pairs == [(1, 40.0, 60.0), (2, 50.0, 70.0)]
    err = sum((a - p) ** 2 for _, a, p in pairs) / 2
    assert err == 400.0 and math.sqrt(err) == 20.0


def test_column_helpers_and_preview(spark):
    df = spark.createDataFrame([(3, "c", None), (1, "a", "x"), (2, "b", None)],
                               "id int, name string, `odd name` string")
    assert C.select_columns(df, "odd name", "id").columns == ["odd name", "id"]
    assert C.rename_columns(df, {"name": "label", "absent": "x"}).columns == [
        "id", "label", "odd name"]
    assert C.drop_columns(df, "name", "absent").columns == ["id", "odd name"]
    assert C.derive_columns(df, {"id": F.col("id") * 10}).columns == ["id", "name", "odd name"]
    assert [r.id for r in C.filter_nulls(df, "odd name").collect()] == [3, 2]
    assert sorted(r.id for r in C.filter_range(df, "id", 2, 3).collect()) == [2, 3]
    digits = spark.createDataFrame([("01001",), ("1001",), ("0100a",)], "c string")
    assert [r.c for r in C.filter_digits(digits, "c", 5).collect()] == ["01001"]
    assert [r.id for r in C.preview(df, 2, "id").collect()] == [1, 2]
    assert C.preview(df, 2).count() == 2


_count_text = st.one_of(st.none(), st.just(""), st.integers(0, 30).map(str), st.just("n/a"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["P1", "P2"]),
                          st.sampled_from(["02/11/2020 04:32", "02/11/2020 09:10",
                                           "2020-02-11 09:10:00", "2020-02-12T01:00:00",
                                           "header"]),
                          _count_text, _count_text), min_size=1, max_size=25),
       st.randoms(use_true_random=False))
def test_latest_report_per_place_day_matches_a_plain_model(spark, rows, rnd):
    from epilake.plans.feeds import latest_place_reports, typed_place_reports
    shuffled = rows + rows[: len(rows) // 3]  # repeated rows must count once
    rnd.shuffle(shuffled)
    data = [(None, None, "C", t, None, None, c, None, k, None, d, None)
            for k, t, c, d in shuffled]
    schema = ("admin2 string, province_state string, country_region string, last_update string, "
              "latitude string, longitude string, confirmed string, active string, "
              "combined_key string, recovered string, deaths string, fips string")
    got = {(r.combined_key, r.report_date): (r.last_update, r.confirmed, r.deaths) for r in
           latest_place_reports(typed_place_reports(spark.createDataFrame(data, schema)))
           .collect()}

    def stamp(t):
        for fmt in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                pass
        return None

    def count(c):
        return int(c) if c is not None and c.strip().isdigit() else None

    best = {}
    for k, t, c, d in rows:
        ts = stamp(t)
        if ts is None:
            continue
        cand = (ts, count(c), count(d))
        rank = tuple((v is not None, v if v is not None else 0) for v in cand)
        key = (k, ts.date())
        if key not in best or rank > best[key][0]:
            best[key] = (rank, cand)
    assert got == {k: v[1] for k, v in best.items()}
