"""Shared fixtures: a local Spark session, the test-data folder and a SQL comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "listings", "store_lines", "shop_customers", "shop_products", "shop_orders",
    "shop_order_items", "new_orders", "new_order_items",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # The cluster names a shared checkpoint folder; set one only where it is unset.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillroll-case-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per project table of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums of doubles depend on summation order in their last bits.
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sql_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, source_dir: str, sql: str, ordered: bool = False):
    """The DataFrame holds the same rows (and column names) as the SQL result."""
    cols, expected = sql_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [
            tuple(_norm(v) for v in r) for r in expected]
    else:
        assert normalized(got) == normalized(expected)
