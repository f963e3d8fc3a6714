"""Purges of the source: ranges, the retention day, missed days and archived families.

Each job purges a working copy of the two source tables made for the run
(the operational tables themselves are not touched here; against the
database, :func:`stowage.plans.purge.purge_jdbc` deletes in one
transaction), deletes children before parents and returns one row per
deleted row: ``table, key, workflow_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators.selection import window_keys
from stowage.plans.purge import (
    aged_keys,
    archived_families,
    archived_orphans,
    expired_before,
    keys_in_range,
    purge,
    purge_children,
)
from stowage.runbook.common import D, T, scratch, table
from stowage.sources.store import ParquetStore
from stowage.spec import FAMILY


# The working copy is partitioned by each table's local creation day, so a
# purge rewrites only the days holding deleted parents and children.
_BY_DAY = {"workflow": "create_time", "task_result": "create_time"}


def _store(spark: SparkSession, tables_dir: str, label: str) -> ParquetStore:
    return ParquetStore.copy_of(spark, tables_dir, ["workflow", "task_result"], scratch(spark, label), _BY_DAY)


def purge_range(spark: SparkSession, tables_dir: str, start=T(2023, 11, 1), end=T(2023, 11, 3, 7, 30)) -> DataFrame:
    """Delete parents created in ``[start, end)`` and their children, children first."""
    store = _store(spark, tables_dir, "purge_range")
    return purge(store, FAMILY, keys_in_range(store.read("workflow"), FAMILY, start, end))


def _deleted_sql(parent_where: str) -> str:
    return f"""
SELECT 'task_result' AS "table", t.id AS key, t.workflow_id_id AS workflow_id
FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id WHERE {parent_where}
UNION ALL
SELECT 'workflow' AS "table", w.workflow_id AS key, w.workflow_id FROM workflow w WHERE {parent_where}
"""


PURGE_RANGE_SQL = _deleted_sql("w.create_time >= TIMESTAMP '2023-11-01 00:00:00' AND w.create_time < TIMESTAMP '2023-11-03 07:30:00'")


def purge_expired(spark: SparkSession, tables_dir: str, as_of=D(2024, 3, 5), retention_days: int = 90) -> DataFrame:
    """Purge the one day that just turned ``retention_days`` old at ``as_of``."""
    store = _store(spark, tables_dir, "purge_expired")
    return purge(store, FAMILY, aged_keys(store.read("workflow"), FAMILY, as_of, retention_days))


PURGE_EXPIRED_SQL = _deleted_sql(
    "w.create_time >= TIMESTAMP '2024-03-05 00:00:00' - INTERVAL 91 DAY "
    "AND w.create_time < TIMESTAMP '2024-03-05 00:00:00' - INTERVAL 90 DAY"
)


def purge_dry_run(spark: SparkSession, tables_dir: str, start=T(2023, 11, 1), end=T(2023, 11, 3, 7, 30)) -> DataFrame:
    """What a purge of ``[start, end)`` would delete; nothing is deleted."""
    store = ParquetStore(spark, tables_dir)
    return purge(store, FAMILY, keys_in_range(store.read("workflow"), FAMILY, start, end), dry_run=True)


PURGE_DRY_RUN_SQL = PURGE_RANGE_SQL


def purge_catch_up(spark: SparkSession, tables_dir: str, as_of=D(2024, 1, 5), retention_days: int = 30) -> DataFrame:
    """Purge every source day older than the retention, including days earlier purges missed."""
    store = _store(spark, tables_dir, "purge_catch_up")
    return purge(store, FAMILY, expired_before(store.read("workflow"), FAMILY, as_of, retention_days))


PURGE_CATCH_UP_SQL = _deleted_sql("w.create_time < TIMESTAMP '2024-01-05 00:00:00' - INTERVAL 30 DAY")


def purge_archived_only(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 11, 8)) -> DataFrame:
    """Purge a range, but only families whose parent and every child are in the archives."""
    store = _store(spark, tables_dir, "purge_archived_only")
    candidates = keys_in_range(store.read("workflow"), FAMILY, start, end)
    keys = archived_families(candidates, store.read("task_result"), table(spark, tables_dir, "workflow_archive"),
                             table(spark, tables_dir, "result_archive"), FAMILY)
    return purge(store, FAMILY, keys)


PURGE_ARCHIVED_ONLY_SQL = _deleted_sql(
    "w.create_time >= TIMESTAMP '2023-11-01 00:00:00' AND w.create_time < TIMESTAMP '2023-11-08 00:00:00' "
    "AND w.workflow_id IN (SELECT workflow_id FROM workflow_archive) "
    "AND NOT EXISTS (SELECT 1 FROM task_result t3 WHERE t3.workflow_id_id = w.workflow_id "
    "AND t3.id NOT IN (SELECT id FROM result_archive))"
)


def delete_by_keys(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 11, 2)) -> DataFrame:
    """Delete children whose parent key is in a key set; returns the rewritten child table."""
    store = _store(spark, tables_dir, "delete_by_keys")
    keys = window_keys(store.read("workflow"), FAMILY, start, end, with_time=False)
    store.delete_matching("task_result", FAMILY.foreign_key, keys)
    return store.read("task_result")


DELETE_BY_KEYS_SQL = """
SELECT * FROM task_result t WHERE NOT EXISTS (
  SELECT 1 FROM workflow w WHERE w.workflow_id = t.workflow_id_id
    AND w.create_time >= TIMESTAMP '2023-11-01 00:00:00' AND w.create_time < TIMESTAMP '2023-11-02 00:00:00'
)
"""


def purge_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete source children whose parent is missing (or NULL), once the child archive holds them.

    No cascading purge reaches these rows: they name no parent created in
    any window. Children not yet archived are kept for a later run.
    """
    store = _store(spark, tables_dir, "purge_orphans")
    keys = archived_orphans(store.read("task_result"), store.read("workflow"),
                            table(spark, tables_dir, "result_archive"), FAMILY)
    return purge_children(store, FAMILY, keys)


PURGE_ORPHANS_SQL = """
SELECT 'task_result' AS "table", t.id AS key, t.workflow_id_id AS workflow_id FROM task_result t
WHERE NOT EXISTS (SELECT 1 FROM workflow w WHERE w.workflow_id = t.workflow_id_id)
  AND t.id IN (SELECT id FROM result_archive)
"""
