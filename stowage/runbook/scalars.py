"""Column functions applied to whole tables: rounding, text, zones and date arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.numbers import round_half_away_to_int
from stowage.functions.text import micro_text, second_text
from stowage.functions.times import day_start, hour_start, instant_to_local, utc_to_local, wall_micros
from stowage.runbook.common import table

_ROUND_SQL = """CASE WHEN upload_ttl IS NULL OR isnan(upload_ttl) OR round(upload_ttl) > 2147483647
       OR round(upload_ttl) < -2147483648 THEN NULL ELSE CAST(round(upload_ttl) AS INTEGER) END"""


def round_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent's ttl rounded half away from zero to int; NULL, NaN and out-of-range give NULL."""
    w = table(spark, tables_dir, "workflow")
    return w.select("workflow_id", round_half_away_to_int("upload_ttl").alias("upload_ttl_int"))


ROUND_TO_INT_SQL = f"SELECT workflow_id, {_ROUND_SQL} AS upload_ttl_int FROM workflow"


def timestamp_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both child times as 'yyyy-MM-dd HH:mm:ss.SSSSSS' text of the stored wall clock."""
    t = table(spark, tables_dir, "task_result")
    return t.select("id", micro_text("create_time").alias("create_time_text"), micro_text("update_time").alias("update_time_text"))


TIMESTAMP_TO_STRING_SQL = """
SELECT id, strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') AS create_time_text,
       strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') AS update_time_text
FROM task_result
"""


def normalize_timezone(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Archive parent instants shown as wall clock of ``zone``, comparable with source times."""
    a = table(spark, tables_dir, "workflow_archive")
    return a.select(
        "workflow_id",
        instant_to_local("create_time", zone).alias("create_local"),
        instant_to_local("update_time", zone).alias("update_local"),
    )


NORMALIZE_TIMEZONE_SQL = """
SELECT workflow_id, make_timestamp(epoch_us(create_time) + 28800000000) AS create_local,
       make_timestamp(epoch_us(update_time) + 28800000000) AS update_local
FROM workflow_archive
"""


def shift_from_utc(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Child times read as UTC, shifted to the wall clock of ``zone``, each column from itself."""
    t = table(spark, tables_dir, "task_result")
    return t.select("id", utc_to_local("create_time", zone).alias("create_time"), utc_to_local("update_time", zone).alias("update_time"))


SHIFT_FROM_UTC_SQL = """
SELECT id, create_time + INTERVAL 8 HOUR AS create_time, update_time + INTERVAL 8 HOUR AS update_time FROM task_result
"""


def date_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time fields derived from each parent's creation time: day, hour, next hour, seconds in, mid-hour."""
    w = table(spark, tables_dir, "workflow").where(F.col("create_time").isNotNull())
    hour = hour_start("create_time")
    return w.select(
        "workflow_id",
        day_start("create_time").alias("day_start"),
        hour.alias("hour_start"),
        F.timestamp_add("HOUR", F.lit(1), hour).alias("next_hour"),
        F.floor((wall_micros("create_time") - wall_micros(hour)) / F.lit(1_000_000)).cast("long").alias("secs_into_hour"),
        F.timestamp_add("SECOND", F.lit(1800), hour).alias("mid_hour"),
    )


DATE_ARITHMETIC_SQL = """
SELECT workflow_id, date_trunc('day', create_time) AS day_start, date_trunc('hour', create_time) AS hour_start,
       date_trunc('hour', create_time) + INTERVAL 1 HOUR AS next_hour,
       ((epoch_us(create_time) - epoch_us(date_trunc('hour', create_time))) // 1000000)::BIGINT AS secs_into_hour,
       date_trunc('hour', create_time) + INTERVAL 1800 SECOND AS mid_hour
FROM workflow WHERE create_time IS NOT NULL
"""


def format_parse_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent creation times as text to the second (fraction dropped) and parsed back to dates."""
    w = table(spark, tables_dir, "workflow")
    text = second_text("create_time")
    return w.select("workflow_id", text.alias("created_text"), F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd").alias("created_day"))


FORMAT_PARSE_DATETIME_SQL = """
SELECT workflow_id, strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created_text,
       CAST(strptime(substr(strftime(create_time, '%Y-%m-%d %H:%M:%S'), 1, 10), '%Y-%m-%d') AS DATE) AS created_day
FROM workflow
"""
