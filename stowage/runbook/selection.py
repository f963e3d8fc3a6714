"""Selections, projections and joins over the parent and child tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.times import aged_window, through_window
from stowage.operators.conform import project_renamed, require_not_null as guard_required
from stowage.operators.counting import parents_with_child_counts
from stowage.operators.selection import (
    attach_by_key,
    childless,
    children_of,
    drop_children_of,
    in_closed_range,
    in_range,
    in_zoned_range,
    keep_children_of,
    lookup,
    orphans,
    window_keys,
    with_key_list,
)
from stowage.runbook.common import D, T, table
from stowage.spec import FAMILY, RESULT, WORKFLOW

_CHILD_COLS = ", ".join(f"t.{c}" for c in RESULT.columns)


def _parents(spark, tables_dir):
    return table(spark, tables_dir, "workflow")


def _children(spark, tables_dir):
    return table(spark, tables_dir, "task_result")


def filter_time_range(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5, 0), end=T(2023, 12, 5, 1)) -> DataFrame:
    """Parents created in a half-open local range, all columns."""
    return in_range(_parents(spark, tables_dir), WORKFLOW.time_col, start, end)


FILTER_TIME_RANGE_SQL = """
SELECT * FROM workflow
WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-05 01:00:00'
"""


def filter_zoned_range(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5), end=T(2023, 12, 6), zone: str = "Asia/Shanghai") -> DataFrame:
    """Archive parents whose creation instant lies in a range given as wall-clock bounds in ``zone``."""
    return in_zoned_range(table(spark, tables_dir, "workflow_archive"), "create_time", start, end, zone)


FILTER_ZONED_RANGE_SQL = """
SELECT * FROM workflow_archive
WHERE epoch_us(create_time) >= epoch_us(TIMESTAMP '2023-12-05 00:00:00') - 28800000000
  AND epoch_us(create_time) < epoch_us(TIMESTAMP '2023-12-06 00:00:00') - 28800000000
"""


def select_window_keys(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 6)) -> DataFrame:
    """Keys and creation times of the parents created in a window."""
    return window_keys(_parents(spark, tables_dir), FAMILY, start, end)


SELECT_WINDOW_KEYS_SQL = """
SELECT workflow_id, create_time FROM workflow
WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-06 00:00:00'
"""


def filter_key_list(spark: SparkSession, tables_dir: str, day=D(2023, 12, 5), n_keys: int = 200) -> DataFrame:
    """Children whose parent key is in a literal list: the first ``n_keys`` keys of a day's parents.

    The list is a bounded top-k (``n_keys`` values) taken in key order; the
    children are then matched against it as literals.
    """
    lo, hi = through_window(day, day)
    first = window_keys(_parents(spark, tables_dir), FAMILY, lo, hi, with_time=False).orderBy(WORKFLOW.key).limit(n_keys)
    keys = [r[0] for r in first.collect()]
    return with_key_list(_children(spark, tables_dir), FAMILY.foreign_key, keys)


FILTER_KEY_LIST_SQL = """
SELECT * FROM task_result WHERE workflow_id_id IN (
  SELECT workflow_id FROM workflow
  WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-06 00:00:00'
  ORDER BY workflow_id LIMIT 200
)
"""


def lookup_by_key(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The source parent row with one key; by default the parent with the most children (ties: smallest key)."""
    parents = _parents(spark, tables_dir)
    if key is None:
        counts = parents_with_child_counts(parents.select(WORKFLOW.key), _children(spark, tables_dir), FAMILY)
        top = counts.orderBy(F.col("n_children").desc(), F.col(WORKFLOW.key).asc()).limit(1).collect()
        if not top:
            return parents.limit(0)
        key = top[0][0]
    return lookup(parents, WORKFLOW.key, key)


LOOKUP_BY_KEY_SQL = """
SELECT * FROM workflow WHERE workflow_id = (
  SELECT w.workflow_id FROM workflow w JOIN task_result t ON t.workflow_id_id = w.workflow_id
  GROUP BY w.workflow_id ORDER BY count(*) DESC, w.workflow_id LIMIT 1
)
"""


def require_not_null(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 6)) -> DataFrame:
    """Children created in a window with ``id`` and ``create_time`` declared required.

    The returned frame's schema marks both columns non-nullable; a NULL in
    either fails the job when the rows are written or collected.
    """
    rows = in_range(_children(spark, tables_dir), RESULT.time_col, start, end)
    return guard_required(rows, list(RESULT.required), context="task_result write")


REQUIRE_NOT_NULL_SQL = """
SELECT * FROM task_result
WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-06 00:00:00'
"""


def filter_age_window(spark: SparkSession, tables_dir: str, as_of=D(2024, 1, 5), age_days: int = 30) -> DataFrame:
    """Parents of the one local day that turned ``age_days`` old at ``as_of``."""
    lo, hi = aged_window(as_of, age_days)
    return in_range(_parents(spark, tables_dir), WORKFLOW.time_col, lo, hi)


FILTER_AGE_WINDOW_SQL = """
SELECT * FROM workflow
WHERE create_time >= TIMESTAMP '2024-01-05 00:00:00' - INTERVAL 31 DAY
  AND create_time < TIMESTAMP '2024-01-05 00:00:00' - INTERVAL 30 DAY
"""


def filter_closed_day_span(spark: SparkSession, tables_dir: str, day=D(2023, 12, 5)) -> DataFrame:
    """Children of parents created from a day's 00:00:00 through the next day's 23:59:59 (closed)."""
    lo, _ = through_window(day, day)
    hi = lo + dt.timedelta(days=2) - dt.timedelta(seconds=1)
    parents = in_closed_range(_parents(spark, tables_dir), WORKFLOW.time_col, lo, hi).select(WORKFLOW.key)
    return children_of(_children(spark, tables_dir), parents, FAMILY)


FILTER_CLOSED_DAY_SPAN_SQL = f"""
SELECT {_CHILD_COLS} FROM task_result t WHERE t.workflow_id_id IN (
  SELECT workflow_id FROM workflow
  WHERE create_time BETWEEN TIMESTAMP '2023-12-05 00:00:00' AND TIMESTAMP '2023-12-06 23:59:59'
)
"""


def join_children_by_parent_time(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 6)) -> DataFrame:
    """Children of parents created in a window, with the parent's creation time."""
    parents = in_range(_parents(spark, tables_dir), WORKFLOW.time_col, start, end)
    return children_of(_children(spark, tables_dir), parents, FAMILY, {WORKFLOW.time_col: "parent_create_time"}).select(
        *RESULT.columns, "parent_create_time"
    )


JOIN_CHILDREN_BY_PARENT_TIME_SQL = f"""
SELECT {_CHILD_COLS}, w.create_time AS parent_create_time
FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
WHERE w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-06 00:00:00'
"""


def project_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The child side of the child/parent join: the 11 child columns of children with a parent."""
    return children_of(_children(spark, tables_dir), _parents(spark, tables_dir).select(WORKFLOW.key), FAMILY).select(*RESULT.columns)


PROJECT_PASSTHROUGH_SQL = f"""
SELECT {_CHILD_COLS} FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
"""


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent columns in archive order with ``tag`` renamed ``_tag``, values and types unchanged."""
    return project_renamed(_parents(spark, tables_dir), WORKFLOW)


PROJECT_RENAME_SQL = """
SELECT workflow_id, workflow_type, workflow_name, "user", workflow_input, workflow_output, log, workflow_status,
       priority, tag AS _tag, create_time, update_time, batch_id_id, hook, device, tos_id, device_num,
       data_source, category, upload_ttl, bag_nums, metric
FROM workflow
"""


def orphan_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children whose parent key is NULL or names no parent; no purge ever reaches them."""
    return orphans(_children(spark, tables_dir), _parents(spark, tables_dir), FAMILY).select(RESULT.key, FAMILY.foreign_key)


ORPHAN_CHILDREN_SQL = """
SELECT id, workflow_id_id FROM task_result t
WHERE NOT EXISTS (SELECT 1 FROM workflow w WHERE w.workflow_id = t.workflow_id_id)
"""


def semi_join_children(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 6)) -> DataFrame:
    """Children whose parent key is in a key table (parents created in a window); each child once."""
    keys = window_keys(_parents(spark, tables_dir), FAMILY, start, end, with_time=False)
    return keep_children_of(_children(spark, tables_dir), keys, FAMILY)


SEMI_JOIN_CHILDREN_SQL = f"""
SELECT {_CHILD_COLS} FROM task_result t WHERE t.workflow_id_id IN (
  SELECT workflow_id FROM workflow
  WHERE create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-06 00:00:00'
)
"""


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored archive child with the source row of the same key attached, or nothing."""
    archive = table(spark, tables_dir, "result_archive").select(RESULT.key, F.col("log").alias("archive_log"))
    source = _children(spark, tables_dir).select(RESULT.key, F.col("log").alias("source_log"), F.lit(True).alias("_hit"))
    return attach_by_key(archive, source, RESULT.key).select(
        RESULT.key, "archive_log", "source_log", F.coalesce(F.col("_hit"), F.lit(False)).alias("found")
    )


LOOKUP_JOIN_SQL = """
SELECT a.id, a.log AS archive_log, t.log AS source_log, t.id IS NOT NULL AS found
FROM result_archive a LEFT JOIN task_result t ON t.id = a.id
"""


def anti_join_survivors(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 11, 3)) -> DataFrame:
    """Children left after a cascading delete of the parents created in a window."""
    keys = window_keys(_parents(spark, tables_dir), FAMILY, start, end, with_time=False)
    return drop_children_of(_children(spark, tables_dir), keys, FAMILY).select(*RESULT.columns)


ANTI_JOIN_SURVIVORS_SQL = f"""
SELECT {_CHILD_COLS} FROM task_result t
WHERE NOT EXISTS (
  SELECT 1 FROM workflow w WHERE w.workflow_id = t.workflow_id_id
    AND w.create_time >= TIMESTAMP '2023-11-01 00:00:00' AND w.create_time < TIMESTAMP '2023-11-03 00:00:00'
)
"""


def childless_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parents that no child row points to."""
    return childless(_parents(spark, tables_dir), _children(spark, tables_dir), FAMILY).select(WORKFLOW.key, WORKFLOW.time_col)


CHILDLESS_PARENTS_SQL = """
SELECT workflow_id, create_time FROM workflow w
WHERE NOT EXISTS (SELECT 1 FROM task_result t WHERE t.workflow_id_id = w.workflow_id)
"""


