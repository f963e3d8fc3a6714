"""Jobs over the parent change log: stream reads, the retaining mirror and log checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stowage.operators.changelog import (
    arrival_order,
    deleted_keys,
    drop_deletes as without_deletes,
    kind_of,
    materialize,
    replay_findings,
)
from stowage.runbook.common import scratch, table
from stowage.sources.tables import is_folder, table_path
from stowage.spec import CHANGE_SCHEMA, RESULT_CHANGE_SCHEMA, WORKFLOW
from stowage.streaming.cdc import (
    change_stream,
    read_keyed,
    read_mirror,
    run_keyed_sink,
    run_mirror,
    run_to_files,
)

CHANGES = "workflow_changes"

# Setting for the buckets of the mirror table: fixed for the table's life.
# A bucket is what one batch rewrites at least; several tasks write each.
MIRROR_BUCKETS = "spark.stowage.mirror.buckets"


def mirror_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(MIRROR_BUCKETS, "16"))


_SCHEMAS = {CHANGES: CHANGE_SCHEMA, "task_result_changes": RESULT_CHANGE_SCHEMA}


def stored_stream(spark: SparkSession, tables_dir: str, name: str = CHANGES) -> DataFrame:
    """A stored change log as a stream, whether it is one file or a folder of files."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return change_stream(spark, path, _SCHEMAS[name])
    # A stream reads folders only: name the file within its folder.
    folder, file = os.path.split(path)
    return change_stream(spark, folder, _SCHEMAS[name], file_glob=file)


def cdc_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log read as a stream under its declared schema, every stored row, into a file sink."""
    root = scratch(spark, "cdc_source")
    run_to_files(stored_stream(spark, tables_dir), f"{root}/changes", f"{root}/checkpoint")
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/changes")


CDC_SOURCE_SQL = "SELECT * FROM workflow_changes"


def drop_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change stream without delete rows; update-before rows pass."""
    root = scratch(spark, "drop_deletes")
    run_to_files(without_deletes(stored_stream(spark, tables_dir)), f"{root}/changes", f"{root}/checkpoint")
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/changes")


DROP_DELETES_SQL = "SELECT * FROM workflow_changes WHERE _op <> '-D'"

_KIND_SCHEMA = T.StructType([
    T.StructField("_seq", T.LongType()), T.StructField("workflow_id", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("workflow_status", T.StringType()),
])


def to_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows as kind-tagged rows (insert, update_before, update_after, delete), one per ``_seq``."""
    root = scratch(spark, "to_changelog")
    kinds = stored_stream(spark, tables_dir).select("_seq", "workflow_id", kind_of("_op").alias("kind"), "workflow_status")
    run_keyed_sink(kinds, "_seq", f"{root}/kinds", f"{root}/checkpoint", _KIND_SCHEMA)
    return read_keyed(spark, f"{root}/kinds", _KIND_SCHEMA, "_seq")


TO_CHANGELOG_SQL = """
SELECT DISTINCT _seq, workflow_id,
  CASE _op WHEN '+I' THEN 'insert' WHEN '-U' THEN 'update_before' WHEN '+U' THEN 'update_after' WHEN '-D' THEN 'delete' END AS kind,
  workflow_status
FROM workflow_changes
"""


def cdc_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retaining parent mirror kept current from the change stream; deleted keys keep their last image."""
    root = scratch(spark, "cdc_mirror")
    run_mirror(stored_stream(spark, tables_dir), WORKFLOW, f"{root}/mirror", f"{root}/checkpoint", buckets=mirror_buckets(spark))
    return read_mirror(spark, f"{root}/mirror", WORKFLOW)


def _mirror_sql() -> str:
    from stowage.runbook.copies import _parent_archive_sql

    return f"""
WITH img AS (
  SELECT * FROM workflow_changes WHERE _op IN ('+I', '+U')
  QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
)
{_parent_archive_sql("true", rounded=True, source="img", extra=", _seq")}
"""


CDC_MIRROR_SQL = _mirror_sql()


def materialize_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state from the change log: the latest image per key, keys last deleted absent."""
    return materialize(table(spark, tables_dir, CHANGES), WORKFLOW.key).select(*WORKFLOW.columns, "_seq")


_COLS = ", ".join('"user"' if c == "user" else c for c in WORKFLOW.columns)
MATERIALIZE_CHANGELOG_SQL = f"""
SELECT {_COLS}, _seq FROM (
  SELECT * FROM workflow_changes QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
) WHERE _op <> '-D'
"""


def mirror_deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the source deleted that the mirror still holds: when, and the status of the retained image."""
    return deleted_keys(table(spark, tables_dir, CHANGES), WORKFLOW.key, "workflow_status").select(
        WORKFLOW.key, "deleted_at", "workflow_status"
    )


MIRROR_DELETED_ROWS_SQL = """
WITH last AS (
  SELECT * FROM workflow_changes QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
),
img AS (
  SELECT * FROM workflow_changes WHERE _op IN ('+I', '+U')
  QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
)
SELECT l.workflow_id, l._ts AS deleted_at, i.workflow_status
FROM last l LEFT JOIN img i ON i.workflow_id = l.workflow_id WHERE l._op = '-D'
"""


def changelog_replay_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed change rows, and rows that arrived after a later change of their key.

    Arrival order is the order the log's files landed in, then the row order
    within each file.
    """
    changes = table(spark, tables_dir, CHANGES).select("*", arrival_order().alias("_arrival"))
    return replay_findings(changes, WORKFLOW.key, "_arrival")


CHANGELOG_REPLAY_CHECK_SQL = """
WITH pos AS (SELECT *, file_row_number AS arrival FROM read_parquet(getvariable('changes_path'), file_row_number = true)),
per_seq AS (SELECT _seq, first(workflow_id) AS workflow_id, count(*)::INTEGER AS copies, min(arrival) AS first_pos FROM pos GROUP BY _seq)
SELECT _seq, 'replayed' AS finding, workflow_id, copies FROM per_seq WHERE copies > 1
UNION ALL
SELECT s._seq, 'late' AS finding, s.workflow_id, s.copies FROM per_seq s
WHERE EXISTS (SELECT 1 FROM pos p WHERE p.workflow_id = s.workflow_id AND p._seq > s._seq AND p.arrival < s.first_pos)
"""



def reconcile_mirror(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Compare the retaining mirror built from the change log with the current source table.

    Every finding of a field-by-field reconciliation (``workflow_id, finding,
    field, source_value, archive_value``): a key the source deleted shows as
    ``missing_in_source`` (the mirror retains it), and any field where the
    latest logged image differs from the source row shows as ``mismatch``.
    The mirror is computed from the log in batch form, as the stream would
    leave it.
    """
    from stowage.operators.reconcile import compare_rows
    from stowage.runbook.reconcile import field_pairs
    from stowage.streaming.cdc import mirror_rows

    mirror = mirror_rows(table(spark, tables_dir, CHANGES), WORKFLOW, zone)
    return compare_rows(table(spark, tables_dir, "workflow"), mirror, WORKFLOW.key, field_pairs(WORKFLOW, zone))


def _reconcile_mirror_sql() -> str:
    from stowage.runbook.reconcile import RECONCILE_PARENT_ROWS_SQL

    archive_filter = "SELECT * FROM workflow_archive WHERE archive_date >= DATE '2023-11-01' AND archive_date < DATE '2023-12-21'"
    source_filter = """SELECT * FROM workflow
     WHERE create_time >= TIMESTAMP '2023-11-01 00:00:00' AND create_time < TIMESTAMP '2023-12-21 00:00:00'"""
    sql = RECONCILE_PARENT_ROWS_SQL.replace(archive_filter, f"SELECT * EXCLUDE (_seq) FROM ({CDC_MIRROR_SQL})")
    return sql.replace(source_filter, "SELECT * FROM workflow")


RECONCILE_MIRROR_SQL = _reconcile_mirror_sql()
