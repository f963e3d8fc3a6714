"""Tables and checks derived from the change logs of both source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.asof import current_version
from stowage.operators.changelog import DELETE, OP, SEQ, TS, UPDATE_BEFORE, digest_gaps, image_digests
from stowage.runbook.changes import stored_stream
from stowage.runbook.common import scratch, table
from stowage.sources.archive import latest_per_key
from stowage.spec import FAMILY, RESULT, WORKFLOW
from stowage.streaming.cdc import read_keyed, run_keyed_sink
from stowage.streaming.counts import change_events, read_counts, run_counts


def counts_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of parents and of children (by their parent's day), kept from the change logs alone.

    Count checks can use them instead of counting the source tables.
    """
    root = scratch(spark, "counts_from_changes")
    events = change_events(stored_stream(spark, tables_dir, "workflow_changes"), stored_stream(spark, tables_dir, "task_result_changes"), FAMILY)
    run_counts(events, f"{root}/counts", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/counts")


COUNTS_FROM_CHANGES_SQL = """
WITH parents AS (
  SELECT * FROM workflow_changes QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
),
children AS (
  SELECT * FROM task_result_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1
)
SELECT 'workflow' AS "table", CAST(create_time AS DATE) AS day, count(*) AS row_count
FROM parents WHERE _op <> '-D' AND create_time IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'result' AS "table", CAST(p.create_time AS DATE) AS day, count(*) AS row_count
FROM children c JOIN parents p ON p.workflow_id = c.workflow_id_id
WHERE c._op <> '-D' AND p._op <> '-D' AND p.create_time IS NOT NULL GROUP BY ALL
"""


def children_with_parent_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every child with the version its parent had when the child was created.

    Shows what a result was computed from, though its job may have changed
    since. A child whose parent did not exist at that time gets NULLs.
    """
    children = table(spark, tables_dir, "task_result").select(RESULT.key, FAMILY.foreign_key, RESULT.time_col)
    log = table(spark, tables_dir, "workflow_changes").where(F.col(OP) != UPDATE_BEFORE)
    found = current_version(children, FAMILY.foreign_key, RESULT.time_col, log, WORKFLOW.key, TS, SEQ)
    versions = latest_per_key(log.where(F.col(OP) != DELETE).select(SEQ, TS, "workflow_status", "workflow_input"), SEQ, SEQ)
    versions = versions.select(F.col(SEQ).alias("_version"), F.col(TS).alias("valid_from"), "workflow_status", "workflow_input")
    return found.join(versions, F.col(SEQ) == F.col("_version"), "left").select(
        *children.columns, F.col("_version").alias(SEQ), "valid_from", "workflow_status", "workflow_input"
    )


CHILDREN_WITH_PARENT_VERSION_SQL = """
WITH log AS (SELECT DISTINCT _seq, _op, _ts, workflow_id, workflow_status, workflow_input FROM workflow_changes WHERE _op <> '-U'),
found AS (
  SELECT t.id, max(l._seq) AS _seq FROM task_result t JOIN log l ON l.workflow_id = t.workflow_id_id AND l._ts <= t.create_time GROUP BY t.id
)
SELECT t.id, t.workflow_id_id, t.create_time, l._seq, l._ts AS valid_from, l.workflow_status, l.workflow_input
FROM task_result t LEFT JOIN found f ON f.id = t.id LEFT JOIN log l ON l._seq = f._seq AND l._op <> '-D'
"""


def find_log_gaps(spark: SparkSession, parent_log: DataFrame, child_log: DataFrame) -> DataFrame:
    """Where the change logs, given as streams, lost rows: ``table, _seq, finding, key, previous_seq``.

    Rows are stored once as they arrive, with a digest in place of their image, and
    judged in the order of ``_seq``, so late rows and replays make no difference,
    nor how the log is cut into batches.
    """
    found = None
    for name, log, spec in (("workflow", parent_log, WORKFLOW), ("result", child_log, RESULT)):
        root = scratch(spark, "log_gaps")
        digests = image_digests(log, spec.key, spec.columns)
        run_keyed_sink(digests, SEQ, f"{root}/changes", f"{root}/checkpoint", digests.schema)
        gaps = digest_gaps(read_keyed(spark, f"{root}/changes", digests.schema, SEQ), spec.key)
        gaps = gaps.select(F.lit(name).alias("table"), SEQ, "finding", F.col(spec.key).alias("key"), "previous_seq")
        found = gaps if found is None else found.unionByName(gaps)
    return found


def change_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored change logs lost rows; a mirror built from them would be wrong there."""
    return find_log_gaps(spark, stored_stream(spark, tables_dir, "workflow_changes"), stored_stream(spark, tables_dir, "task_result_changes"))
