"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from mailscope.session import build_session

TABLES = ["mail_files", "mail_store", "mail_categories", "parser_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    """A test-data folder: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "mailscope-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="mailscope-test-ckpt-"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of one test-data folder registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder(name), f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
