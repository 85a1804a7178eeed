"""Shared fixtures: one local session, the test-data folders, a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from epilake.schemas import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from epilake.session import build_session
    work = tempfile.mkdtemp(prefix="epilake-tests-")
    s = build_session("local[4]", 4, "epilake-tests", os.path.join(work, "warehouse"))
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    s.conf.set("spark.epilake.outputDir", os.path.join(work, "output"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v, digits: int | None):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits: int | None = None) -> list[tuple]:
    """Collected rows as sortable tuples."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str, digits: int | None = None) -> list[tuple]:
    """Run reference SQL in DuckDB over the folder's tables, registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            con.execute(f"SET VARIABLE {t}_path = '{path}'")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v, digits) for v in r) for r in out), key=repr)


def assert_same(df, sql: str, folder: str, digits: int | None = None):
    got, want = rows_of(df, digits), duck_rows(sql, folder, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
