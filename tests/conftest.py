"""Shared fixtures: one local Spark session, the sample table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from draftlake.schema import RAW_TABLES
from draftlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="draftlake-tests",
                            conf={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="draftlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(sf001, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="draftlake-out-")
