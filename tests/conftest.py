"""Shared fixtures: a local Spark session, the test data folders and a
DuckDB oracle runner."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = ("daily_sales", "forecast_horizon", "stores", "store_traffic", "oil_prices",
          "holiday_events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tidecast-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(sql: str, folder: str):
    """Run SQL in DuckDB with the six inputs of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.3g}"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return str(v.replace(tzinfo=None))
    return str(v)


def _close(a, b, rel):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def normalized(rows):
    return sorted((tuple(r) for r in rows),
                  key=lambda r: tuple((x is None, _coarse(x)) for x in r))


def assert_rows_close(got, want, rel: float = 1e-7):
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(normalized(got), normalized(want)):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)


def assert_same(df, sql: str, folder: str, rel: float = 1e-7):
    """The Spark result equals the SQL oracle as a bag of rows, floats within ``rel``."""
    got = [tuple(r) for r in df.collect()]
    want, names = duck(sql, folder)
    assert df.columns == names, (df.columns, names)
    assert_rows_close(got, want, rel)
