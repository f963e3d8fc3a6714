"""Counts and count reconciliation between the source and the archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.operators.buckets import count_per_window
from stowage.operators.counting import (
    children_by_parent_day,
    count_by_day,
    count_by_local_day_of_instant,
    count_by_local_month_of_instant,
    count_children_in_window,
    count_rows,
    day_spine,
    parents_with_child_counts,
)
from stowage.operators.reconcile import compare_counts
from stowage.operators.selection import in_range, in_zoned_range
from stowage.runbook.common import D, T, table
from stowage.spec import ARCHIVE_DATE, FAMILY, WORKFLOW

HOUR = dt.timedelta(hours=1)
_LOCAL = "make_timestamp(epoch_us({c}) + 28800000000)"


def count_window(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5), end=T(2023, 12, 6)) -> DataFrame:
    """One row: parents created in ``[start, end)``."""
    return count_rows(in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end))


COUNT_WINDOW_SQL = """
SELECT count(*)::BIGINT AS n FROM workflow
WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-06 00:00:00'
"""


def count_join_window(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5), end=T(2023, 12, 6)) -> DataFrame:
    """One row: children whose parent was created in ``[start, end)``."""
    return count_children_in_window(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end)


COUNT_JOIN_WINDOW_SQL = """
SELECT count(*)::BIGINT AS n FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
WHERE w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-06 00:00:00'
"""


def count_hourly_to_daily(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 31)) -> DataFrame:
    """Children per local hour by parent time, and the day's sum of its 24 hours; empty hours 0."""
    parents = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end).select(WORKFLOW.key, WORKFLOW.time_col)
    weighted = parents_with_child_counts(parents, table(spark, tables_dir, "task_result"), FAMILY)
    hourly = count_per_window(weighted, WORKFLOW.time_col, start, end, HOUR, weight_col="n_children", count_col="n_hour")
    day = Window.partitionBy("day")
    return hourly.select(
        F.to_date("window_start").alias("day"), F.hour("window_start").cast("int").alias("hour"), "n_hour"
    ).withColumn("n_day", F.sum("n_hour").over(day).cast("long"))


COUNT_HOURLY_TO_DAILY_SQL = """
WITH hours AS (
  SELECT s.ws, count(t.id) AS n_hour
  FROM range(TIMESTAMP '2023-11-01 00:00:00', TIMESTAMP '2023-12-31 00:00:00', INTERVAL 1 HOUR) s(ws)
  LEFT JOIN workflow w ON w.create_time >= s.ws AND w.create_time < s.ws + INTERVAL 1 HOUR
  LEFT JOIN task_result t ON t.workflow_id_id = w.workflow_id
  GROUP BY s.ws
)
SELECT CAST(ws AS DATE) AS day, CAST(hour(ws) AS INTEGER) AS hour, n_hour::BIGINT AS n_hour,
       (sum(n_hour) OVER (PARTITION BY CAST(ws AS DATE)))::BIGINT AS n_day
FROM hours
"""


def count_archive_by_local_day(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Stored child archive rows per local day of their own creation instant, repeats included."""
    return count_by_local_day_of_instant(table(spark, tables_dir, "result_archive"), "create_time", zone)


COUNT_ARCHIVE_BY_LOCAL_DAY_SQL = f"""
SELECT CAST({_LOCAL.format(c="create_time")} AS DATE) AS day, count(*)::BIGINT AS n
FROM result_archive WHERE create_time IS NOT NULL GROUP BY 1
"""


def count_affected_parents(spark: SparkSession, tables_dir: str, start=T(2023, 11, 1), end=T(2023, 11, 3, 7, 30)) -> DataFrame:
    """Parents handled per hourly purge step of a range (last step clamped); empty steps 0."""
    return count_per_window(
        table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end, HOUR,
        count_col="parents", start_col="step_start", end_col="step_end",
    )


COUNT_AFFECTED_PARENTS_SQL = """
WITH spine AS (
  SELECT ws AS step_start, least(ws + INTERVAL 1 HOUR, TIMESTAMP '2023-11-03 07:30:00') AS step_end
  FROM range(TIMESTAMP '2023-11-01 00:00:00', TIMESTAMP '2023-11-03 07:30:00', INTERVAL 1 HOUR) t(ws)
)
SELECT s.step_start, s.step_end, count(w.workflow_id)::BIGINT AS parents
FROM spine s LEFT JOIN workflow w ON w.create_time >= s.step_start AND w.create_time < s.step_end
GROUP BY s.step_start, s.step_end
"""


def count_archive_by_month(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Stored parent archive rows per local calendar month of creation, repeats included."""
    return count_by_local_month_of_instant(table(spark, tables_dir, "workflow_archive"), "create_time", zone)


COUNT_ARCHIVE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {_LOCAL.format(c="create_time")}) AS DATE) AS month, count(*)::BIGINT AS n
FROM workflow_archive WHERE create_time IS NOT NULL GROUP BY 1
"""


def _source_children_by_day(spark, tables_dir, start, end) -> DataFrame:
    return children_by_parent_day(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end)


def reconcile_counts_children(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21)) -> DataFrame:
    """Daily child counts: source by parent's local day vs archive rows by ``archive_date``."""
    archive = table(spark, tables_dir, "result_archive").where(
        (F.col(ARCHIVE_DATE) >= F.lit(start)) & (F.col(ARCHIVE_DATE) < F.lit(end))
    )
    a = archive.groupBy(F.col(ARCHIVE_DATE).alias("day")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return compare_counts(day_spine(spark, start, end), _source_children_by_day(spark, tables_dir, start, end), a)


_DAYS = "range(DATE '2023-11-01', DATE '2023-12-21', INTERVAL 1 DAY) d(ts)"
_SOURCE_CHILD_DAYS = """
  SELECT CAST(w.create_time AS DATE) AS day, count(*) AS n
  FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
  WHERE w.create_time >= TIMESTAMP '2023-11-01 00:00:00' AND w.create_time < TIMESTAMP '2023-12-21 00:00:00'
  GROUP BY 1
"""

RECONCILE_COUNTS_CHILDREN_SQL = f"""
WITH s AS ({_SOURCE_CHILD_DAYS}),
a AS (SELECT archive_date AS day, count(*) AS n FROM result_archive GROUP BY 1)
SELECT CAST(d.ts AS DATE) AS day, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(a.n, 0)::BIGINT AS archive_count,
       coalesce(s.n, 0) = coalesce(a.n, 0) AS match
FROM {_DAYS} LEFT JOIN s ON s.day = CAST(d.ts AS DATE) LEFT JOIN a ON a.day = CAST(d.ts AS DATE)
"""


def reconcile_counts_parents(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                             zone: str = "Asia/Shanghai") -> DataFrame:
    """Daily parent counts: source by local creation day vs archive rows by their instant's local day."""
    source = count_by_day(in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end), WORKFLOW.time_col)
    archive = count_by_local_day_of_instant(
        in_zoned_range(table(spark, tables_dir, "workflow_archive"), "create_time", start, end, zone), "create_time", zone)
    return compare_counts(day_spine(spark, start, end), source, archive)


RECONCILE_COUNTS_PARENTS_SQL = f"""
WITH s AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS n FROM workflow WHERE create_time IS NOT NULL GROUP BY 1),
a AS (SELECT CAST({_LOCAL.format(c="create_time")} AS DATE) AS day, count(*) AS n FROM workflow_archive
      WHERE create_time IS NOT NULL GROUP BY 1)
SELECT CAST(d.ts AS DATE) AS day, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(a.n, 0)::BIGINT AS archive_count,
       coalesce(s.n, 0) = coalesce(a.n, 0) AS match
FROM {_DAYS} LEFT JOIN s ON s.day = CAST(d.ts AS DATE) LEFT JOIN a ON a.day = CAST(d.ts AS DATE)
"""


def reconcile_counts_own_basis(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                               zone: str = "Asia/Shanghai") -> DataFrame:
    """Daily child counts where the source counts by parent time and the archive by the child's own time.

    Kept to compare with older checks: children crossing midnight make a
    correct copy mismatch on this basis.
    """
    archive = count_by_local_day_of_instant(
        in_zoned_range(table(spark, tables_dir, "result_archive"), "create_time", start, end, zone), "create_time", zone)
    return compare_counts(day_spine(spark, start, end), _source_children_by_day(spark, tables_dir, start, end), archive)


RECONCILE_COUNTS_OWN_BASIS_SQL = f"""
WITH s AS ({_SOURCE_CHILD_DAYS}),
a AS (SELECT CAST({_LOCAL.format(c="create_time")} AS DATE) AS day, count(*) AS n FROM result_archive
      WHERE create_time IS NOT NULL GROUP BY 1)
SELECT CAST(d.ts AS DATE) AS day, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(a.n, 0)::BIGINT AS archive_count,
       coalesce(s.n, 0) = coalesce(a.n, 0) AS match
FROM {_DAYS} LEFT JOIN s ON s.day = CAST(d.ts AS DATE) LEFT JOIN a ON a.day = CAST(d.ts AS DATE)
"""


def day_archive_complete(spark: SparkSession, tables_dir: str, day=D(2023, 12, 5)) -> DataFrame:
    """Was one local day archived completely? Source vs archive child counts by parent day."""
    end = day + dt.timedelta(days=1)
    return reconcile_counts_children(spark, tables_dir, day, end)


DAY_ARCHIVE_COMPLETE_SQL = """
SELECT day, source_count, archive_count, source_count = archive_count AS match FROM (
  SELECT DATE '2023-12-05' AS day,
    (SELECT count(*) FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
     WHERE w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-06 00:00:00')::BIGINT AS source_count,
    (SELECT count(*) FROM result_archive WHERE archive_date = DATE '2023-12-05')::BIGINT AS archive_count
)
"""



def reconcile_counts(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                     zone: str = "Asia/Shanghai") -> DataFrame:
    """Both tables' daily reconciliation in one report: ``table_name, day, source_count, archive_count, match``.

    Parents count by local creation day on both sides; children count by
    their parent's local day in the source and by ``archive_date`` in the
    archive, so a correct copy always matches.
    """
    kids = reconcile_counts_children(spark, tables_dir, start, end).select(F.lit("result").alias("table_name"), "*")
    pars = reconcile_counts_parents(spark, tables_dir, start, end, zone).select(F.lit("workflow").alias("table_name"), "*")
    return kids.unionByName(pars)


RECONCILE_COUNTS_SQL = f"""
SELECT 'result' AS table_name, * FROM ({RECONCILE_COUNTS_CHILDREN_SQL})
UNION ALL
SELECT 'workflow' AS table_name, * FROM ({RECONCILE_COUNTS_PARENTS_SQL})
"""
