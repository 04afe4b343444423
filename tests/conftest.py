"""Shared fixtures: a local Spark session, the test tables and a DuckDB check.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from ledgerline.session import build_session, checkpoint_dir
from ledgerline.sources.schemas import TABLES


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerline-tests", master="local[4]", shuffle_partitions=8)
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf001, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def normalize(value):
    """Comparable form of a Spark or DuckDB value (nested values included)."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (dt.datetime, dt.date, str, bool, int)):
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return repr(row)


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()),
                  key=_sort_key)


def assert_same(df, con, sql):
    """The DataFrame and the SQL give the same columns and the same rows."""
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols, (df.columns, cols)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
