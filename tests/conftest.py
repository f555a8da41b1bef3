"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables.

The test tables live under the folder named by the TEST_DATA_DIR environment
variable (it holds sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from sightline.session import build_session

TABLES = ("sightings", "photos", "taxa", "observers", "import_log", "import_stats",
          "snapshot_files", "snapshot_lines")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "sightline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="sightline-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sightline-test-")
