"""Windows, buckets, batches and pages over the parent and child tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stowage.functions.times import through_window
from stowage.operators.buckets import (
    adaptive_buckets,
    count_per_window,
    equal_width_span,
    every_nth,
    from_offset,
    key_batches as batch_keys,
    pages,
)
from stowage.operators.counting import parents_with_child_counts
from stowage.operators.selection import children_of, in_range
from stowage.plans.ledger import pending_hours
from stowage.runbook.common import D, T, table
from stowage.spec import FAMILY, RESULT, WORKFLOW

HOUR = dt.timedelta(hours=1)


def hourly_buckets(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), through=D(2023, 12, 6)) -> DataFrame:
    """Parents per one-hour window of a local date range, last date included; empty hours 0."""
    lo, hi = through_window(start, through)
    return count_per_window(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, lo, hi, HOUR)


HOURLY_BUCKETS_SQL = """
SELECT s.ws AS window_start, s.ws + INTERVAL 1 HOUR AS window_end, count(w.workflow_id)::BIGINT AS n
FROM range(TIMESTAMP '2023-12-05 00:00:00', TIMESTAMP '2023-12-07 00:00:00', INTERVAL 1 HOUR) s(ws)
LEFT JOIN workflow w ON w.create_time >= s.ws AND w.create_time < s.ws + INTERVAL 1 HOUR
GROUP BY s.ws
"""


def stepped_buckets(spark: SparkSession, tables_dir: str, start=T(2023, 11, 20, 17, 8), end=T(2023, 11, 21, 3, 30)) -> DataFrame:
    """Parents per one-hour step from any start; the last step is clamped to the end."""
    return count_per_window(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end, HOUR)


STEPPED_BUCKETS_SQL = """
WITH spine AS (
  SELECT ws AS window_start, least(ws + INTERVAL 1 HOUR, TIMESTAMP '2023-11-21 03:30:00') AS window_end
  FROM range(TIMESTAMP '2023-11-20 17:08:00', TIMESTAMP '2023-11-21 03:30:00', INTERVAL 1 HOUR) t(ws)
)
SELECT s.window_start, s.window_end, count(w.workflow_id)::BIGINT AS n
FROM spine s LEFT JOIN workflow w ON w.create_time >= s.window_start AND w.create_time < s.window_end
GROUP BY s.window_start, s.window_end
"""


def equal_width_buckets(spark: SparkSession, tables_dir: str, start=T(2023, 11, 20, 17, 8), end=T(2023, 12, 1), n: int = 7) -> DataFrame:
    """Label each parent of ``[start, end)`` with its span among ``n`` equal spans."""
    w = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end)
    return w.select(WORKFLOW.key, equal_width_span(WORKFLOW.time_col, start, end, n).alias("span"))


EQUAL_WIDTH_BUCKETS_SQL = """
SELECT workflow_id,
       CAST(least((epoch_us(create_time) - epoch_us(TIMESTAMP '2023-11-20 17:08:00'))
                  // ((epoch_us(TIMESTAMP '2023-12-01 00:00:00') - epoch_us(TIMESTAMP '2023-11-20 17:08:00')) // 7), 6) AS INTEGER) AS span
FROM workflow
WHERE create_time >= TIMESTAMP '2023-11-20 17:08:00' AND create_time < TIMESTAMP '2023-12-01 00:00:00'
"""


def adaptive_time_buckets(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 6), cap: int = 5000) -> DataFrame:
    """Size-bounded copy buckets of children by parent time: hours halved down to ``cap`` rows or 2 s."""
    parents = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end)
    weighted = parents_with_child_counts(parents.select(WORKFLOW.key, WORKFLOW.time_col), table(spark, tables_dir, "task_result"), FAMILY)
    return adaptive_buckets(weighted, WORKFLOW.time_col, start, end, cap=cap, min_seconds=2, weight_col="n_children")


ADAPTIVE_TIME_BUCKETS_SQL = """
WITH RECURSIVE ev AS (
  SELECT epoch_us(w.create_time) // 1000000 AS sec
  FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
  WHERE w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-06 00:00:00'
),
roots AS (
  SELECT epoch_us(ws) // 1000000 AS lo, epoch_us(ws) // 1000000 + 3600 AS hi
  FROM range(TIMESTAMP '2023-12-05 00:00:00', TIMESTAMP '2023-12-06 00:00:00', INTERVAL 1 HOUR) t(ws)
),
node(lo, hi, n) AS (
  SELECT lo, hi, (SELECT count(*) FROM ev WHERE sec >= roots.lo AND sec < roots.hi) FROM roots
  UNION ALL
  SELECT k.lo, k.hi, (SELECT count(*) FROM ev WHERE sec >= k.lo AND sec < k.hi)
  FROM (
    SELECT CASE WHEN side = 0 THEN lo ELSE lo + (hi - lo) // 2 END AS lo,
           CASE WHEN side = 0 THEN lo + (hi - lo) // 2 ELSE hi END AS hi
    FROM node, (SELECT 0 AS side UNION ALL SELECT 1) s
    WHERE n > 5000 AND hi - lo > 2
  ) k
)
SELECT make_timestamp(lo * 1000000) AS window_start, make_timestamp(hi * 1000000) AS window_end,
       n::BIGINT AS n, CAST(ceil(n / 5000.0) AS INTEGER) AS pages
FROM node WHERE n > 0 AND (n <= 5000 OR hi - lo <= 2)
"""


def key_batches(spark: SparkSession, tables_dir: str, day=D(2023, 12, 5), size: int = 200) -> DataFrame:
    """A day's parent keys in batches of ``size`` in key order, plus a remainder batch."""
    lo, hi = through_window(day, day)
    keys = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, lo, hi).select(WORKFLOW.key)
    return batch_keys(keys, WORKFLOW.key, size)


KEY_BATCHES_SQL = """
SELECT workflow_id, CAST((row_number() OVER (ORDER BY workflow_id) - 1) // 200 AS INTEGER) AS batch
FROM workflow
WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-06 00:00:00'
"""


def _window_children(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    parents = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end).select(WORKFLOW.key)
    return children_of(table(spark, tables_dir, "task_result"), parents, FAMILY)


def page_rows(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5, 0, 12, 9), end=T(2023, 12, 5, 0, 12, 11), cap: int = 5000) -> DataFrame:
    """Children of an oversized window in pages of ``cap`` rows, in key order."""
    kids = _window_children(spark, tables_dir, start, end).select(RESULT.key)
    return pages(kids, RESULT.key, cap)


_BURST_CHILDREN = """
  SELECT t.id FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
  WHERE w.create_time >= TIMESTAMP '2023-12-05 00:12:09' AND w.create_time < TIMESTAMP '2023-12-05 00:12:11'
"""

PAGE_ROWS_SQL = f"""
SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) // 5000 AS INTEGER) AS page FROM ({_BURST_CHILDREN}) c
"""


def resume_from_offset(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5, 0, 12, 9), end=T(2023, 12, 5, 0, 12, 11), offset: int = 5000) -> DataFrame:
    """Restart a paged copy: children of the window at 0-based position >= ``offset`` in key order."""
    kids = _window_children(spark, tables_dir, start, end).select(RESULT.key)
    return from_offset(kids, RESULT.key, offset)


RESUME_FROM_OFFSET_SQL = f"""
SELECT id, position FROM (
  SELECT id, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS position FROM ({_BURST_CHILDREN}) c
) WHERE position >= 5000
"""


def preview_rows(spark: SparkSession, tables_dir: str, day=D(2023, 12, 5), every: int = 100) -> DataFrame:
    """Every ``every``-th child of a day (by parent time) in key order: ranks 1, 101, 201, ..."""
    lo, hi = through_window(day, day)
    kids = _window_children(spark, tables_dir, lo, hi).select(RESULT.key)
    return every_nth(kids, RESULT.key, every)


PREVIEW_ROWS_SQL = """
SELECT id, rank FROM (
  SELECT t.id, row_number() OVER (ORDER BY t.id)::BIGINT AS rank
  FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
  WHERE w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-06 00:00:00'
) WHERE (rank - 1) % 100 = 0
"""


def pending_windows(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                    tables: tuple[str, ...] = ("result", "workflow")) -> DataFrame:
    """Hour windows per table that earlier copy runs did not finish, with attempts and last status."""
    return pending_hours(spark, table(spark, tables_dir, "copy_ledger"), start, end, tables)


PENDING_WINDOWS_SQL = """
WITH spine AS (
  SELECT tn AS table_name, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end
  FROM range(TIMESTAMP '2023-11-01 00:00:00', TIMESTAMP '2023-12-21 00:00:00', INTERVAL 1 HOUR) t(ws),
       (VALUES ('result'), ('workflow')) v(tn)
),
tried AS (
  SELECT table_name, window_start, window_end, count(*) AS attempts,
         bool_or(status IN ('ok', 'empty')) AS done, arg_max(status, attempt_id) AS last_status
  FROM copy_ledger GROUP BY ALL
)
SELECT s.table_name, s.window_start, s.window_end, CAST(coalesce(t.attempts, 0) AS INTEGER) AS attempts, t.last_status
FROM spine s LEFT JOIN tried t
  ON t.table_name = s.table_name AND t.window_start = s.window_start AND t.window_end = s.window_end
WHERE coalesce(t.done, false) = false
"""
