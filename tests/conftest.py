"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from ledgerline.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session("local[4]", app_name="ledgerline-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                        "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="ledgerline-out-")


def duck_connect(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_connect(root)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 2)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _spark_value(v):
    """PySpark returns timestamps as naive datetimes in the Python process's local zone."""
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(_spark_value(r[c])) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, context=""):
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{context}: {len(bad)} differing rows, first: {bad[:3]}"


def assert_matches_sql(spark_df, con, sql, context=""):
    """Compare on the columns the SQL returns (every one must exist in the query)."""
    columns = list(con.sql(sql).columns)
    missing = [c for c in columns if c not in spark_df.columns]
    assert not missing, f"{context}: query lacks columns {missing}"
    assert_same_rows(rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns), context)
