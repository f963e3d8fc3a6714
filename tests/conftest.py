"""Shared fixtures: a local Spark session, table folders and a DuckDB oracle.

The session runs in a zone far from the data's zone, so any job that
leaned on the session time zone would fail the comparisons.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["workflow", "task_result", "workflow_changes", "workflow_archive", "result_archive", "copy_ledger", "copy_runs", "task_result_changes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("stowage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stowage-ckpt-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    rows = rel.fetchall()
    out = []
    for r in rows:
        vals = []
        for v, t in zip(r, types):
            if v is not None and "TIME ZONE" in t.upper():
                import datetime as dt

                v = int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return names, out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df: DataFrame, con, sql: str) -> int:
    """The Spark result equals the SQL result as a multiset of rows, column names included."""
    names, expected = duck_rows(con, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    return len(got)
