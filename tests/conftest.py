"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from revlake.session import configure

TABLES = ("reviews", "product_meta", "review_facts", "lexicon")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("revlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlake-test-ckpt-"))
    configure(session)
    yield session


@pytest.fixture
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="revlake-test-")


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project tables of ``root`` as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _value(x):
    if x is None:
        return None
    try:
        import pandas as pd

        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        try:
            x = x.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(x, bool):
        return x
    if isinstance(x, float):
        if x == int(x) and abs(x) < 1e15:
            return int(x)
        return round(x, 6)
    if hasattr(x, "isoformat"):
        return x.isoformat(sep=" ") if hasattr(x, "hour") else x.isoformat()
    return x


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values (numbers rounded to 6
    places, integral floats as integers), for order-free comparison."""
    out = [tuple(_value(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return canonical(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return canonical(con.execute(sql).fetchall())
