"""Shared fixtures: one local session, the table folders, and DuckDB views."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tripcast.session import build_session

TABLES = ["couriers", "restaurants", "food_orders", "deliveries", "delivery_times"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tripcast-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return tables_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a, b, tol, rel=True) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        scale = max(1.0, abs(a), abs(b)) if rel else 1.0
        return abs(a - b) <= tol * scale
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual: list[tuple], expected: list[tuple], tol: float = 1e-9,
                      ordered: bool = False, rel: bool = True) -> None:
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        actual, expected = sorted(actual, key=key), sorted(expected, key=key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y, tol, rel) for x, y in zip(a, e)), (a, e)
