"""Keyed upserts: order of application, re-application and untouched partitions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.operators import upsert
from epilake.operators.upsert import read_parts, upsert_latest, upsert_replace

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("rev", T.LongType()), T.StructField("v", T.StringType())])


def _month():
    return F.date_format("day", "yyyy-MM")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_wins_whatever_the_order(spark):
    d1, d2 = dt.date(2020, 3, 1), dt.date(2020, 4, 2)
    old = [("a", d1, 1, "old"), ("b", d2, 5, "keep")]
    new = [("a", d1, 2, "new"), ("c", d1, 1, "c")]
    paths = [os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t") for _ in range(2)]
    for path, batches in zip(paths, [(old, new), (new, old)]):
        for b in batches:
            upsert_latest(spark, path, _frame(spark, b), SCHEMA, ["k", "day"],
                          [F.col("rev")], _month())
    first, second = (_rows(read_parts(spark, p, SCHEMA)) for p in paths)
    assert first == second == sorted([("a", d1, 2, "new"), ("b", d2, 5, "keep"),
                                      ("c", d1, 1, "c")])
    upsert_latest(spark, paths[0], _frame(spark, old), SCHEMA, ["k", "day"], [F.col("rev")], _month())
    assert _rows(read_parts(spark, paths[0], SCHEMA)) == first


def test_replace_keeps_other_keys_and_months(spark):
    d1, d2 = dt.date(2020, 3, 1), dt.date(2020, 5, 9)
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    upsert_replace(spark, path, _frame(spark, [("a", d1, 1, "x"), ("b", d2, 1, "y")]), SCHEMA,
                   ["k", "day"], _month())
    upsert_replace(spark, path, _frame(spark, [("a", d1, 0, "z")]), SCHEMA, ["k", "day"], _month())
    assert _rows(read_parts(spark, path, SCHEMA)) == sorted(
        [("a", d1, 0, "z"), ("b", d2, 1, "y")])
    unpartitioned = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    for b in ([("a", d1, 1, "x")], [("b", d2, 2, "y")], [("a", d1, 3, "w")]):
        upsert_replace(spark, unpartitioned, _frame(spark, b), SCHEMA, ["k", "day"])
    assert _rows(read_parts(spark, unpartitioned, SCHEMA)) == sorted(
        [("a", d1, 3, "w"), ("b", d2, 2, "y")])


@pytest.mark.parametrize("step", ["write_text", "_versions", "child_names"])
def test_an_update_that_stops_leaves_the_old_table(spark, tmp_path, monkeypatch, step):
    path, march, april = str(tmp_path / "t"), dt.date(2020, 3, 1), dt.date(2020, 4, 2)
    old = [("a", march, 1, "old"), ("b", march, 1, "kept"), ("c", april, 1, "other month")]
    new = [("a", march, 2, "new"), ("d", None, 1, "no day")]

    def update(rows):
        return _rows(upsert_latest(spark, path, _frame(spark, rows), SCHEMA, ["k", "day"], [F.col("rev")], _month()))

    update(old)
    works = getattr(upsert, step)

    def stops(*args):
        # Everything works until the new rows are written.
        if len(os.listdir(path + "/data")) > 1:
            raise OSError("stopped")
        return works(*args)

    monkeypatch.setattr(upsert, step, stops)
    with pytest.raises(OSError):
        update(new)
    monkeypatch.undo()
    assert _rows(read_parts(spark, path, SCHEMA)) == sorted(old)
    want = {("a", march, 2, "new"), ("b", march, 1, "kept"), ("c", april, 1, "other month"), ("d", None, 1, "no day")}
    assert set(update(new)) == want and set(update(old)) == want


def test_a_second_writer_of_a_version_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    day = dt.date(2020, 3, 1)
    upsert_replace(spark, path, _frame(spark, [("a", day, 1, "x")]), SCHEMA, ["k", "day"], _month())
    monkeypatch.setattr(upsert, "_versions", lambda *_: [])
    with pytest.raises(FileExistsError):
        upsert_replace(spark, path, _frame(spark, [("a", day, 1, "y")]), SCHEMA, ["k", "day"], _month())
    monkeypatch.undo()
    assert _rows(read_parts(spark, path, SCHEMA)) == [("a", day, 1, "x")]


@pytest.mark.parametrize("update", [lambda *a: upsert_latest(*a, ["k", "day"], [F.col("rev")], _month()),
                                    lambda *a: upsert_replace(*a, ["k", "day"], _month())], ids=["latest", "replace"])
def test_rows_of_a_new_table_are_worked_out_once(spark, tmp_path, update):
    seen = spark.sparkContext.accumulator(0)

    def passes(k):
        seen.add(1)
        return True

    rows = [(k, dt.date(2020, 1 + i, 1), 1, "x") for i, k in enumerate("abc")]
    out = update(spark, str(tmp_path / "t"), _frame(spark, rows).filter(F.udf(passes, "boolean")("k")), SCHEMA)
    assert _rows(out) == _rows(_frame(spark, rows))
    assert seen.value == len(rows)


def test_several_rows_of_a_key_replace_the_stored_ones_together(spark, tmp_path):
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    path = str(tmp_path / "t")
    upsert_replace(spark, path, _frame(spark, [("a", first, 1, "x"), ("b", first, 1, "x"), ("a", second, 1, "x")]), SCHEMA,
                   ["day"], _month())
    new = [("b", first, 2, "y"), ("c", first, 2, "y")]
    out = upsert_replace(spark, path, _frame(spark, new), SCHEMA, ["day"], _month())
    assert _rows(out) == _rows(_frame(spark, [*new, ("a", second, 1, "x")]))
