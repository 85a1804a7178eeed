"""Stream jobs: split input into several files, one per batch; the final table
must equal the batch result, and a restart must leave it unchanged."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epilake.functions.dates import REPORT_TIME_LAYOUTS, parse_report_time
from epilake.plans import feeds as Fd
from epilake.plans import series_jobs as J
from epilake.plans import standardize as St
from epilake.plans.common import load
from epilake.schemas import PLACE_REPORTS
from epilake.streaming import jobs as S
from tests.conftest import assert_same, rows_of

CASES = [
    ("county_cases", S.standardize_county_cases_stream, St.STANDARDIZE_COUNTY_CASES_SQL),
    ("county_cases", S.national_daily_totals_stream, J.NATIONAL_DAILY_TOTALS_SQL),
    ("state_testing", S.state_testing_latest_stream, Fd.STATE_TESTING_LATEST_REVISION_SQL),
    ("place_reports", S.place_reports_latest_stream, Fd.PLACE_REPORTS_LATEST_PER_DAY_SQL),
    ("place_reports", S.country_daily_totals_stream, Fd.COUNTRY_DAILY_TOTALS_SQL),
]


def _split(spark, folder, table, parts):
    out = tempfile.mkdtemp(prefix=f"stream-src-{table}-")
    src = os.path.join(out, "files")
    # Shuffled into several files so that revisions arrive in mixed order.
    load(spark, folder, table).repartition(parts).write.parquet(src)
    return src


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch_and_survives_restart(spark, odd, table, job, sql):
    src = _split(spark, odd, table, 4)
    first = job(spark, src, "*.parquet", max_files=1)
    assert_same(first, sql, odd)
    again = job(spark, src, "*.parquet", max_files=1)
    assert rows_of(again) == rows_of(first)


def test_older_checks_arriving_later_never_win(spark, odd):
    from pyspark.sql import functions as F
    from epilake.functions.dates import parse_check_time
    src = os.path.join(tempfile.mkdtemp(prefix="stream-order-"), "files")
    rows = load(spark, odd, "state_testing").withColumn("_t", parse_check_time("datechecked"))
    cut = rows.agg(F.percentile_approx("_t", 0.5)).first()[0]
    # Newest checks land in the first file, older ones in the second.
    rows.filter(F.col("_t") >= cut).drop("_t").coalesce(1).write.parquet(src + "/a")
    rows.filter((F.col("_t") < cut) | F.col("_t").isNull()).drop("_t").coalesce(1) \
        .write.parquet(src + "/b")
    flat = os.path.join(os.path.dirname(src), "flat")
    os.makedirs(flat)
    for i, part in enumerate(("a", "b")):
        for name in sorted(os.listdir(os.path.join(src, part))):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, part, name), os.path.join(flat, f"{i}-{name}"))
                os.utime(os.path.join(flat, f"{i}-{name}"), (1_000_000 + i, 1_000_000 + i))
    out = S.state_testing_latest_stream(spark, flat, "*.parquet", max_files=1)
    assert_same(out, Fd.STATE_TESTING_LATEST_REVISION_SQL, odd)


@pytest.mark.parametrize("table,job,sql", [CASES[1], CASES[4]], ids=["national", "country"])
def test_restart_with_new_files_neither_loses_nor_double_counts(spark, odd, table, job, sql):
    parts = _split(spark, odd, table, 4)
    names = sorted(n for n in os.listdir(parts) if n.endswith(".parquet"))
    src = os.path.join(os.path.dirname(parts), "arriving")
    os.makedirs(src)
    for n in names[:2]:
        os.link(os.path.join(parts, n), os.path.join(src, n))
    job(spark, src, "*.parquet", max_files=1).count()
    for n in names[2:]:
        os.link(os.path.join(parts, n), os.path.join(src, n))
    assert_same(job(spark, src, "*.parquet", max_files=1), sql, odd)


def test_a_batch_that_stops_midway_is_made_good_by_a_restart(spark, odd, monkeypatch):
    from epilake.operators import upsert
    src, writes, commit = _split(spark, odd, "place_reports", 3), [], upsert.write_text

    def stops(*args):
        writes.append(args[1])
        if len(writes) == 4:  # the second batch has stored its places, not yet its totals
            raise OSError("stopped")
        commit(*args)

    monkeypatch.setattr(upsert, "write_text", stops)
    with pytest.raises(Exception, match="stopped"):
        S.country_daily_totals_stream(spark, src, "*.parquet", max_files=1)
    monkeypatch.undo()
    assert_same(S.country_daily_totals_stream(spark, src, "*.parquet", max_files=1), Fd.COUNTRY_DAILY_TOTALS_SQL, odd)


def test_a_place_that_moves_to_another_country_leaves_no_total_behind(spark, tmp_path):
    # Reports made up for the test.
    for i, (country, time) in enumerate([("Oldland", "2020-05-01 06:00:00"), ("Newland", "2020-05-01 09:00:00")]):
        row = {"combined_key": "Port", "country_region": country, "last_update": time, "confirmed": "7", "deaths": "1"}
        frame = spark.createDataFrame([tuple(row.get(f) for f in PLACE_REPORTS.fieldNames())], PLACE_REPORTS)
        frame.coalesce(1).write.parquet(str(tmp_path / "parts" / str(i)))
        [name] = (tmp_path / "parts" / str(i)).glob("*.parquet")
        (tmp_path / "source").mkdir(exist_ok=True)
        os.link(name, tmp_path / "source" / f"{i}.parquet")
        os.utime(tmp_path / "source" / f"{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    out = S.country_daily_totals_stream(spark, str(tmp_path / "source"), "*.parquet", max_files=1)
    assert [tuple(r)[0::2] for r in out.collect()] == [("Newland", 1, 1)]


def test_report_times_of_full_width_read_as_their_layouts_do(spark):
    texts = ["2020-05-01 06:07:08", "2020-05-01T06:07:08", "2020-02-30 06:07:08", "2020-05-01 24:00:00", "0000-01-01 00:00:00",
             "2020-05-01 06:07:60", "2020-05-01 06:07:08 ", "2020-05-01 06:07", "2020-5-01 06:07:08", "05/01/2020 06:07", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    by_layout = F.coalesce(*[F.try_to_timestamp("t", F.lit(x)) for x in REPORT_TIME_LAYOUTS])
    differing = rows.filter(~parse_report_time("t").eqNullSafe(by_layout))
    assert differing.collect() == []
