"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session

TABLES = ["case_reports", "vaccination_reports", "property_sales", "contact_list",
          "area_population", "quote_polls", "fetched_pages", "listings",
          "listing_calendar", "postal_areas"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session("local[8]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="quarry-out-")


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request) -> str:
    """Each comparison runs on the small scale and on the odd-rows copy."""
    return tables_dir(request.param)


def duck(tables_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_path}/{t}.parquet')")
    return con
