"""CSV sink and source, catalog listing and storage order."""

import math
import os
import tempfile

import pytest

from epilake.sources import catalog
from epilake.sources.files import read_csv, write_csv, write_csv_folders


def _scratch():
    return tempfile.mkdtemp(prefix="csv-")


def test_round_trip_keeps_text_nulls_and_nan(spark):
    rows = [("01001", 'a"b,c', 1.5), ("", None, float("nan")), (None, "x\ny", None),
            (" padded ", '""', -0.0)]
    df = spark.createDataFrame(rows, "code string, name string, v double")
    path = os.path.join(_scratch(), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    norm = sorted(((r.code, r.name, "nan" if r.v is not None and math.isnan(r.v) else r.v)
                   for r in back), key=repr)
    want = sorted(((c, n, "nan" if v is not None and math.isnan(v) else v) for c, n, v in rows),
                  key=repr)
    assert norm == want


def test_existing_folder_is_kept_unless_asked(spark):
    df = spark.createDataFrame([("a",)], "c string")
    path = os.path.join(_scratch(), "out")
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(spark.createDataFrame([("b",), ("c",)], "c string"), path, mode="overwrite")
    assert sorted(r.c for r in read_csv(spark, path, df.schema).collect()) == ["b", "c"]


def test_partitioned_and_concurrent_writes(spark):
    df = spark.createDataFrame([("A ", "1"), ("a", "2"), ("A ", "3")], "state string, v string")
    root = _scratch()
    write_csv_folders({"p": (df, os.path.join(root, "p")), "q": (df, os.path.join(root, "q"))})
    write_csv(df, os.path.join(root, "by_state"), partition_by=["state"])
    back = read_csv(spark, os.path.join(root, "by_state"), df.schema).collect()
    assert sorted((r.state, r.v) for r in back) == [("A ", "1"), ("A ", "3"), ("a", "2")]
    assert sorted(os.listdir(os.path.join(root, "by_state")))[:2] == ["._SUCCESS.crc", "_SUCCESS"]
    assert read_csv(spark, os.path.join(root, "q"), df.schema).count() == 3


def test_catalog_lists_permanent_tables_only(spark, sf0001):
    db = catalog.register_database(spark, sf0001, "surveillance_check")
    spark.range(1).createOrReplaceTempView("scratch_view")
    names = catalog.list_tables(spark, db)
    assert "scratch_view" not in names and "county_cases" in names and len(names) == 10
    tables = catalog.load_database(spark, db)
    assert set(tables) == set(names)
    assert tables["county_cases"].columns == ["date", "county", "state", "fips", "cases", "deaths"]
