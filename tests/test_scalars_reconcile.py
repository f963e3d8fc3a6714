"""Column functions and row reconciliation against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stowage.functions.numbers import round_half_away_to_int
from stowage.functions.times import instant_to_local, local_to_instant, wall_micros
from stowage.runbook import reconcile as r
from stowage.runbook import scalars as s
from tests.conftest import assert_same, duck

CASES = [
    (s.round_to_int, s.ROUND_TO_INT_SQL),
    (s.timestamp_to_string, s.TIMESTAMP_TO_STRING_SQL),
    (s.normalize_timezone, s.NORMALIZE_TIMEZONE_SQL),
    (s.shift_from_utc, s.SHIFT_FROM_UTC_SQL),
    (s.date_arithmetic, s.DATE_ARITHMETIC_SQL),
    (s.format_parse_datetime, s.FORMAT_PARSE_DATETIME_SQL),
    (r.null_safe_equal, r.NULL_SAFE_EQUAL_SQL),
    (r.reconcile_child_rows, r.RECONCILE_CHILD_ROWS_SQL),
    (r.reconcile_parent_rows, r.RECONCILE_PARENT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


def test_reconcile_finds_every_kind(spark, sf01):
    kinds = {row[0] for row in r.reconcile_child_rows(spark, sf01).select("finding").distinct().collect()}
    assert {"missing_in_archive", "duplicate_key", "mismatch"} <= kinds


def test_rounding_edges(spark):
    vals = [(0.5,), (2.5,), (-2.5,), (None,), (float("nan"),), (3e9,), (-3e9,), (2147483647.4,), (2147483647.5,), (float("inf"),)]
    df = spark.createDataFrame(vals, "x double")
    got = [r[0] for r in df.select(round_half_away_to_int("x")).collect()]
    assert got == [1, 3, -3, None, None, None, None, 2147483647, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_zone_conversions_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2023-07-05 00:12:10.123456",), ("2023-12-05 23:59:59.999999",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("c")
        )
        out = df.select(
            F.unix_micros(local_to_instant("c", "Asia/Shanghai")).alias("u"),
            instant_to_local(local_to_instant("c", "Asia/Shanghai"), "Asia/Shanghai").alias("back"),
            instant_to_local(local_to_instant("c", "Asia/Shanghai"), "America/New_York").alias("ny"),
            wall_micros("c").alias("w"),
        ).collect()
        assert out[0]["u"] == 1688487130123456
        assert out[0]["back"] == dt.datetime(2023, 7, 5, 0, 12, 10, 123456)
        assert out[0]["ny"] == dt.datetime(2023, 7, 4, 12, 12, 10, 123456)
        assert out[1]["u"] == 1701791999999999
        assert out[1]["w"] == 1701820799999999
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
