"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from chequer.session import local_session

RAW = ("sessions", "drivers", "laps", "stints", "pit", "race_control", "api_responses", "events", "lineitem")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="chequer-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    yield con
    con.close()
