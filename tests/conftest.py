"""Shared fixtures: one local Spark session, the test data folder, and a comparer that
checks a job's DataFrame against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest

from govlens.schemas import TABLES
from govlens.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="govlens-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="govlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    cols, expected = rows_of_sql(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = rows_of_spark(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
