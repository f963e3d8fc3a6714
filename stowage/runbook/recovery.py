"""Corrections across source, archives and change logs: erase a user, undo a release, recover lost rows.

Each job works on copies of the tables made for the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.changelog import TS
from stowage.plans.erase import Holding, erase_families
from stowage.plans.recover import recover_family
from stowage.plans.undo import undo_changes as undo
from stowage.runbook.common import D, scratch, table
from stowage.sources.store import ParquetStore
from stowage.spec import ARCHIVE_DATE, FAMILY, RESULT, WORKFLOW

_BY_DAY = {"workflow": "create_time", "task_result": "create_time", "workflow_changes": TS, "task_result_changes": TS}
_ARCHIVES = ("workflow_archive", "result_archive")


def _copy_archives(spark: SparkSession, tables_dir: str, root: str) -> list[Holding]:
    """Copies of both archives under ``root``, partitioned by date."""
    out = []
    for name in _ARCHIVES:
        stored = table(spark, tables_dir, name)
        stored.hint("rebalance", ARCHIVE_DATE).write.partitionBy(ARCHIVE_DATE).parquet(f"{root}/{name}")
        out.append(Holding(name, f"{root}/{name}", stored.schema, ARCHIVE_DATE))
    return out


def erase_user(spark: SparkSession, tables_dir: str, user: str = "u0001") -> DataFrame:
    """Erase a user's jobs and their results from the source, both archives and both change logs.

    A job is the user's if any stored row of it, an older image included, names
    the user. Returns ``table, key, row_count`` of the erased rows.
    """
    root = scratch(spark, "erase_user")
    store = ParquetStore.copy_of(spark, tables_dir, list(_BY_DAY), root, _BY_DAY)
    parent_archive, child_archive = _copy_archives(spark, tables_dir, root)
    parents = [*map(store.holding, ("workflow", "workflow_changes")), parent_archive]
    children = [*map(store.holding, ("task_result", "task_result_changes")), child_archive]
    return erase_families(spark, parents, children, FAMILY, "user", user, f"{root}/erased_keys")


ERASE_USER_SQL = """
WITH parents AS (
  SELECT workflow_id AS key FROM workflow WHERE "user" = 'u0001'
  UNION SELECT workflow_id FROM workflow_archive WHERE "user" = 'u0001'
  UNION SELECT workflow_id FROM workflow_changes WHERE "user" = 'u0001'
),
children AS (
  SELECT id AS key FROM task_result WHERE workflow_id_id IN (FROM parents)
  UNION SELECT id FROM result_archive WHERE workflow_id_id IN (FROM parents)
  UNION SELECT id FROM task_result_changes WHERE workflow_id_id IN (FROM parents)
)
SELECT 'workflow' AS "table", workflow_id AS key, count(*) AS row_count FROM workflow WHERE workflow_id IN (FROM parents) GROUP BY ALL
UNION ALL SELECT 'workflow_archive', workflow_id, count(*) FROM workflow_archive WHERE workflow_id IN (FROM parents) GROUP BY ALL
UNION ALL SELECT 'workflow_changes', workflow_id, count(*) FROM workflow_changes WHERE workflow_id IN (FROM parents) GROUP BY ALL
UNION ALL SELECT 'task_result', id, count(*) FROM task_result WHERE id IN (FROM children) GROUP BY ALL
UNION ALL SELECT 'result_archive', id, count(*) FROM result_archive WHERE id IN (FROM children) GROUP BY ALL
UNION ALL SELECT 'task_result_changes', id, count(*) FROM task_result_changes WHERE id IN (FROM children) GROUP BY ALL
"""


def undo_changes(spark: SparkSession, tables_dir: str, since=D(2023, 12, 15)) -> DataFrame:
    """Put every source row changed since a moment back to what the change logs held before; ``table, key, action, _seq``."""
    store = ParquetStore.copy_of(spark, tables_dir, ["workflow", "task_result"], scratch(spark, "undo_changes"), _BY_DAY)
    undone = [
        undo(store, table(spark, tables_dir, f"{spec.name}_changes"), spec, since).select(F.lit(spec.name).alias("table"), "key", "action", "_seq")
        for spec in (WORKFLOW, RESULT)
    ]
    return undone[0].unionByName(undone[1])


def _undo_sql(spec) -> str:
    columns = ", ".join('"user"' if c == "user" else c for c in spec.columns)
    return f"""
SELECT '{spec.name}' AS "table", t.key,
       CASE WHEN e._seq IS NULL THEN 'deleted' WHEN s.key IS NULL THEN 'inserted' ELSE 'updated' END AS action, e._seq
FROM (SELECT DISTINCT {spec.key} AS key FROM {spec.name}_changes WHERE _ts >= TIMESTAMP '2023-12-15') t
LEFT JOIN (
  SELECT {spec.key} AS key, _seq, image FROM (
    SELECT {spec.key}, _seq, _op, row({columns}) AS image FROM {spec.name}_changes WHERE _op <> '-U' AND _ts < TIMESTAMP '2023-12-15'
    QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY _seq DESC) = 1
  ) WHERE _op <> '-D'
) e ON e.key = t.key
LEFT JOIN (SELECT {spec.key} AS key, row({columns}) AS image FROM {spec.name}) s ON s.key = t.key
WHERE (e._seq IS NOT NULL OR s.key IS NOT NULL) AND e.image IS DISTINCT FROM s.image
"""


UNDO_CHANGES_SQL = f"{_undo_sql(WORKFLOW)} UNION ALL {_undo_sql(RESULT)}"


def recover_deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the rows that the source deleted before any copy reached the archives; ``table, key, _seq, archive_date``.

    They come from the change logs. Rows whose parent's creation date is not known are listed with a NULL date and not added.
    """
    parent_archive, child_archive = _copy_archives(spark, tables_dir, scratch(spark, "recover_deleted_rows"))
    parents, children = recover_family(
        (table(spark, tables_dir, "workflow_changes"), table(spark, tables_dir, "workflow"), parent_archive.read(spark)),
        (table(spark, tables_dir, "task_result_changes"), table(spark, tables_dir, "task_result"), child_archive.read(spark)),
        FAMILY, parent_archive.path, child_archive.path,
    )
    found = [rows.select(F.lit(spec.ledger_name).alias("table"), "key", "_seq", ARCHIVE_DATE) for spec, rows in ((WORKFLOW, parents), (RESULT, children))]
    return found[0].unionByName(found[1])


RECOVER_DELETED_ROWS_SQL = """
WITH parents AS (
  SELECT workflow_id, _seq, CAST(create_time AS DATE) AS day FROM workflow_changes WHERE _op IN ('+I', '+U')
  QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
),
children AS (
  SELECT id, _seq, workflow_id_id FROM task_result_changes WHERE _op IN ('+I', '+U')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1
)
SELECT 'workflow' AS "table", workflow_id AS key, _seq, day AS archive_date FROM parents
WHERE workflow_id NOT IN (SELECT workflow_id FROM workflow UNION ALL SELECT workflow_id FROM workflow_archive)
UNION ALL
SELECT 'result', c.id, c._seq, p.day FROM children c LEFT JOIN parents p ON p.workflow_id = c.workflow_id_id
WHERE c.id NOT IN (SELECT id FROM task_result UNION ALL SELECT id FROM result_archive)
"""
