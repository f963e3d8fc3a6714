"""Copies into the archives: backfills, snapshot, aged archive, run ledger and sinks."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.times import through_window

from stowage.operators.conform import archive_shape, quarantine_reasons, split_valid
from stowage.operators.selection import children_of, in_range
from stowage.plans.archive import archive_family, archive_window, catch_up
from stowage.plans.backfill import Targets, backfill, child_schema, family_rows, parent_schema
from stowage.plans.ledger import next_attempts, pending_hours
from stowage.plans.snapshot import snapshot
from stowage.runbook.common import D, T, scratch, table
from stowage.sources.archive import append_by_name as append_named, insert_by_position as insert_positional
from stowage.sources.archive import latest_per_key, replace_rows, upsert_by_key
from stowage.sources.tables import archive_range, read_partitioned
from stowage.spec import ARCHIVE_DATE, FAMILY, LOCAL_ZONE, RESULT, WORKFLOW

_Q = {"user": '"user"'}


def _cols(spec, prefix: str = "") -> str:
    return ", ".join(prefix + _Q.get(c, c) for c in spec.columns)


def _instant(col: str) -> str:
    return f"timezone('Asia/Shanghai', {col})"


def _parent_archive_sql(where: str, rounded: bool, source: str = "workflow", extra: str = "") -> str:
    cols = []
    for c in WORKFLOW.columns:
        if c == "tag":
            cols.append("tag AS _tag")
        elif c in ("create_time", "update_time"):
            cols.append(f"{_instant(c)} AS {c}")
        elif c == "upload_ttl" and rounded:
            cols.append("CASE WHEN upload_ttl IS NULL OR isnan(upload_ttl) OR round(upload_ttl) > 2147483647 "
                        "OR round(upload_ttl) < -2147483648 THEN NULL ELSE CAST(round(upload_ttl) AS INTEGER) END AS upload_ttl")
        else:
            cols.append(_Q.get(c, c))
    return f"SELECT {', '.join(cols)}, CAST(create_time AS DATE) AS archive_date{extra} FROM {source} WHERE {where}"


def _child_archive_sql(parent_where: str, reject_broken: bool = True) -> str:
    cols = ", ".join(f"{_instant('t.' + c)} AS {c}" if c in ("create_time", "update_time") else f"t.{c}" for c in RESULT.columns)
    return f"""SELECT {cols}, CAST(w.create_time AS DATE) AS archive_date
FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
WHERE {parent_where}{" AND t.create_time IS NOT NULL" if reject_broken else ""}"""


def _wall_clock() -> dt.datetime:
    """Now, on the clock the run log is kept in."""
    return dt.datetime.now(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None, microsecond=0)


def _targets(spark: SparkSession, label: str) -> Targets:
    root = scratch(spark, label)
    return Targets(children=f"{root}/result_archive", parents=f"{root}/workflow_archive", ledger=f"{root}/copy_ledger")


def _read_children(spark, path):
    df = read_partitioned(spark, path, child_schema(FAMILY))
    return df if df is not None else spark.createDataFrame([], child_schema(FAMILY))


def _read_parents(spark, path, rounded):
    df = read_partitioned(spark, path, parent_schema(FAMILY, rounded))
    return df if df is not None else spark.createDataFrame([], parent_schema(FAMILY, rounded))


def backfill_parents(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), through=D(2023, 12, 6)) -> DataFrame:
    """Copy parents of a local date range (last date included) into a parent archive; ttl kept as double."""
    lo, hi = through_window(start, through)
    targets = _targets(spark, "backfill_parents")
    backfill(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, lo, hi, targets,
             copy_children=False, copy_parents=True, round_doubles=False)
    return _read_parents(spark, targets.parents, rounded=False)


BACKFILL_PARENTS_SQL = _parent_archive_sql(
    "create_time >= TIMESTAMP '2023-12-05 00:00:00' AND create_time < TIMESTAMP '2023-12-07 00:00:00'", rounded=False
)


def copy_children(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), through=D(2023, 12, 6)) -> tuple[DataFrame, DataFrame]:
    """:func:`backfill_children`, with the hours that failed: ``window_start, window_end, rows_rejected``."""
    lo, hi = through_window(start, through)
    targets = _targets(spark, "backfill_children")
    ledger = backfill(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, lo, hi, targets,
                      copy_children=True, copy_parents=False)
    failed = ledger.where(F.col("status") == "failed").select("window_start", "window_end", "rows_rejected")
    return _read_children(spark, targets.children), failed


def backfill_children(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), through=D(2023, 12, 6)) -> DataFrame:
    """Copy children of parents created in a local date range (by parent time) into a child archive.

    A child with a NULL required column is not written and fails its hour.
    :func:`copy_children` also returns those hours.
    """
    return copy_children(spark, tables_dir, start, through)[0]


BACKFILL_CHILDREN_SQL = _child_archive_sql(
    "w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-07 00:00:00'"
)


def backfill_family(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 7)) -> DataFrame:
    """Back-fill parents and their children together; one row per written row: table, key, archive_date."""
    targets = _targets(spark, "backfill_family")
    backfill(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end, targets)
    kids = _read_children(spark, targets.children).select(F.lit("result").alias("table"), F.col("id").alias("key"), ARCHIVE_DATE)
    pars = _read_parents(spark, targets.parents, False).select(F.lit("workflow").alias("table"), F.col("workflow_id").alias("key"), ARCHIVE_DATE)
    return kids.unionByName(pars)


_FAMILY_WHERE = "w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-07 00:00:00'"
BACKFILL_FAMILY_SQL = f"""
SELECT 'result' AS "table", id AS key, archive_date FROM ({_child_archive_sql(_FAMILY_WHERE)})
UNION ALL
SELECT 'workflow' AS "table", workflow_id AS key, CAST(create_time AS DATE) AS archive_date FROM workflow w WHERE {_FAMILY_WHERE}
"""


def snapshot_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the whole child table once, orphans included, both times as six-digit text."""
    target = scratch(spark, "snapshot_children") + "/result_snapshot"
    snapshot(table(spark, tables_dir, "task_result"), RESULT, target)
    return spark.read.parquet(target)


SNAPSHOT_CHILDREN_SQL = """
SELECT id, input_md5, output_md5, log, metric, strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') AS create_time,
       strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') AS update_time, workflow_id_id, error_details, error_stage, error_type
FROM task_result
"""


def _kinds(spark, targets) -> DataFrame:
    kids = _read_children(spark, targets.children).select(
        F.lit("child").alias("kind"), F.col("id").alias("key"), F.col("workflow_id_id").alias("workflow_id"), ARCHIVE_DATE)
    pars = _read_parents(spark, targets.parents, True).select(
        F.lit("parent").alias("kind"), F.col("workflow_id").alias("key"), "workflow_id", ARCHIVE_DATE)
    return kids.unionByName(pars)


def archive_aged_day(spark: SparkSession, tables_dir: str, as_of=D(2024, 1, 5), age_days: int = 30,
                     start=None, end=None) -> DataFrame:
    """Archive the parents that just turned ``age_days`` old with their children; ttl rounded to int.

    Both archives are written by key, so the hourly schedule rerunning it on
    the same day lands each row once. Returns both archives read back,
    tagged ``child`` or ``parent``.
    """
    lo, hi = archive_window(as_of, age_days, start, end)
    targets = _targets(spark, "archive_aged_day")
    archive_family(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, lo, hi, targets)
    return _kinds(spark, targets)


_AGED_WHERE = "w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-06 00:00:00'"
ARCHIVE_AGED_DAY_SQL = f"""
SELECT 'child' AS kind, id AS key, workflow_id_id AS workflow_id, archive_date FROM ({_child_archive_sql(_AGED_WHERE, reject_broken=False)})
UNION ALL
SELECT 'parent' AS kind, workflow_id AS key, workflow_id, CAST(create_time AS DATE) AS archive_date FROM workflow w WHERE {_AGED_WHERE}
"""


def archive_catch_up(spark: SparkSession, tables_dir: str, as_of=D(2024, 1, 31), age_days: int = 30) -> DataFrame:
    """Archive every aged day that the parent archive lacks; ``day, parents, children``.

    The given archives are only read; the missing days land in folders of their own.
    """
    return catch_up(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"),
                    table(spark, tables_dir, "workflow_archive"), FAMILY, as_of, _targets(spark, "archive_catch_up"), age_days)


ARCHIVE_CATCH_UP_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(create_time AS DATE) AS day FROM workflow
  WHERE create_time < TIMESTAMP '2024-01-01 00:00:00'
    AND CAST(create_time AS DATE) NOT IN (SELECT archive_date FROM workflow_archive)
)
SELECT d.day,
  (SELECT count(*) FROM workflow w WHERE CAST(w.create_time AS DATE) = d.day)::BIGINT AS parents,
  (SELECT count(*) FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
   WHERE CAST(w.create_time AS DATE) = d.day)::BIGINT AS children
FROM days d
"""


def backfill_ledger(spark: SparkSession, tables_dir: str, start=D(2023, 12, 5), end=D(2023, 12, 7)) -> DataFrame:
    """Back-fill children and parents of a range and return the run ledger: status and rows per table and hour."""
    targets = _targets(spark, "backfill_ledger")
    backfill(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end, targets)
    return spark.read.parquet(targets.ledger)


def _ledger_sql(spine_filter: str = "") -> str:
    return f"""
WITH hours AS (
  SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end
  FROM range(TIMESTAMP '{{lo}}', TIMESTAMP '{{hi}}', INTERVAL 1 HOUR) t(ws)
),
kids AS (
  SELECT date_trunc('hour', w.create_time) AS h, count(*) AS n,
         count(*) FILTER (WHERE t.id IS NULL OR t.create_time IS NULL) AS broken
  FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id GROUP BY 1
),
pars AS (SELECT date_trunc('hour', create_time) AS h, count(*) AS n FROM workflow GROUP BY 1),
ledger AS (
  SELECT 'result' AS table_name, s.window_start, s.window_end,
         CASE WHEN coalesce(k.broken, 0) > 0 THEN 'failed' WHEN coalesce(k.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
         CASE WHEN coalesce(k.broken, 0) > 0 THEN 0 ELSE coalesce(k.n, 0) END::BIGINT AS rows_written
  FROM hours s LEFT JOIN kids k ON k.h = s.window_start
  UNION ALL
  SELECT 'workflow', s.window_start, s.window_end,
         CASE WHEN coalesce(p.n, 0) = 0 THEN 'empty' ELSE 'ok' END, coalesce(p.n, 0)::BIGINT
  FROM hours s LEFT JOIN pars p ON p.h = s.window_start
)
SELECT * FROM ledger {spine_filter}
"""


BACKFILL_LEDGER_SQL = _ledger_sql().format(lo="2023-12-05 00:00:00", hi="2023-12-07 00:00:00")


def backfill_resume(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21)) -> DataFrame:
    """Restart a stopped backfill: copy only the hours the run log does not show as done.

    Reads the earlier run log, copies the pending hours of each table
    (children first), appends the new attempts to a working copy of the run
    log and returns the new attempts: ``table_name, window_start,
    window_end, status, rows_copied``.
    """
    run_log = table(spark, tables_dir, "copy_ledger")
    pending = pending_hours(spark, run_log, start, end, ("result", "workflow"))
    targets = _targets(spark, "backfill_resume")
    run_log.write.parquet(targets.ledger)
    hours = {name: pending.where(F.col("table_name") == name).select("window_start") for name in ("result", "workflow")}
    started = _wall_clock()
    ledger = backfill(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end,
                      Targets(targets.children, targets.parents), hours=hours)
    attempts = next_attempts(run_log, ledger, started, _wall_clock())
    attempts.write.mode("append").parquet(targets.ledger)
    return ledger.select("table_name", "window_start", "window_end", "status", F.col("rows_written").alias("rows_copied"))


BACKFILL_RESUME_SQL = f"""
WITH spine AS (
  SELECT v.tn AS table_name, r.ws AS window_start
  FROM range(TIMESTAMP '2023-11-01 00:00:00', TIMESTAMP '2023-12-21 00:00:00', INTERVAL 1 HOUR) r(ws),
       (VALUES ('result'), ('workflow')) v(tn)
),
pend AS (
  SELECT * FROM spine s WHERE NOT EXISTS (
    SELECT 1 FROM copy_ledger c WHERE c.table_name = s.table_name AND c.window_start = s.window_start
      AND c.window_end = s.window_start + INTERVAL 1 HOUR AND c.status IN ('ok', 'empty'))
),
l AS ({_ledger_sql().format(lo="2023-11-01 00:00:00", hi="2023-12-21 00:00:00")})
SELECT l.table_name, l.window_start, l.window_end, l.status, l.rows_written AS rows_copied
FROM l JOIN pend p ON p.table_name = l.table_name AND p.window_start = l.window_start
"""


def _archive_copy(spark: SparkSession, tables_dir: str, name: str, label: str) -> str:
    target = scratch(spark, label) + f"/{name}"
    table(spark, tables_dir, name).write.partitionBy(ARCHIVE_DATE).parquet(target)
    return target


def append_by_name(spark: SparkSession, tables_dir: str, day=D(2023, 12, 21)) -> DataFrame:
    """Append a day's parents in archive shape to a copy of the parent archive, columns matched by name."""
    target = _archive_copy(spark, tables_dir, "workflow_archive", "append_by_name")
    lo, hi = through_window(day, day)
    batch = archive_shape(in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, lo, hi), WORKFLOW)
    shuffled = batch.select(*reversed(batch.columns))
    append_named(shuffled, target, parent_schema(FAMILY, True))
    return _read_parents(spark, target, True)


_DAY21 = "create_time >= TIMESTAMP '2023-12-21 00:00:00' AND create_time < TIMESTAMP '2023-12-22 00:00:00'"
APPEND_BY_NAME_SQL = f"SELECT * FROM workflow_archive UNION ALL {_parent_archive_sql(_DAY21, rounded=True)}"


def insert_by_position(spark: SparkSession, tables_dir: str, day=D(2023, 12, 21)) -> DataFrame:
    """Insert a day's parents (source columns in source order, ttl rounded) into a copy of the archive by position."""
    target = _archive_copy(spark, tables_dir, "workflow_archive", "insert_by_position")
    lo, hi = through_window(day, day)
    src = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, lo, hi)
    shaped = archive_shape(src, WORKFLOW)
    positional = shaped.toDF(*WORKFLOW.columns, "day")
    insert_positional(positional, target, parent_schema(FAMILY, True))
    return _read_parents(spark, target, True)


INSERT_BY_POSITION_SQL = APPEND_BY_NAME_SQL


def upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change log's latest insert/update-after images to a keyed copy of the parent archive."""
    from stowage.operators.changelog import after_images

    schema = parent_schema(FAMILY, True)
    target = scratch(spark, "upsert_sink") + "/workflow_archive"
    one_per_key = latest_per_key(table(spark, tables_dir, "workflow_archive").withColumn("_any", F.lit(0)), "workflow_id", "_any")
    one_per_key.drop("_any").write.partitionBy(ARCHIVE_DATE).parquet(target)
    images = archive_shape(after_images(table(spark, tables_dir, "workflow_changes")), WORKFLOW, keep=("_seq",))
    upsert_by_key(images, target, "workflow_id", "_seq", schema)
    return _read_parents(spark, target, True)


UPSERT_SINK_SQL = f"""
WITH img AS (
  SELECT * FROM workflow_changes WHERE _op IN ('+I', '+U')
  QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY _seq DESC) = 1
),
shaped AS ({_parent_archive_sql("true", rounded=True, source="img")}),
arch AS (SELECT * FROM workflow_archive QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY archive_date) = 1)
SELECT * FROM shaped UNION ALL SELECT * FROM arch WHERE workflow_id NOT IN (SELECT workflow_id FROM shaped)
"""


def replace_window(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5, 0), end=T(2023, 12, 5, 1)) -> DataFrame:
    """Write one window of children into a copy of the child archive twice; it lands once."""
    target = _archive_copy(spark, tables_dir, "result_archive", "replace_window")
    _, tagged = family_rows(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end)
    rows = archive_shape(tagged, RESULT, date_from="_parent_time")
    for _ in range(2):
        replace_rows(rows, target, RESULT.key, child_schema(FAMILY))
    return _read_children(spark, target)


_WINDOW_WHERE = "w.create_time >= TIMESTAMP '2023-12-05 00:00:00' AND w.create_time < TIMESTAMP '2023-12-05 01:00:00'"
REPLACE_WINDOW_SQL = f"""
WITH win AS ({_child_archive_sql(_WINDOW_WHERE, reject_broken=False)})
SELECT * FROM result_archive WHERE id NOT IN (SELECT id FROM win)
UNION ALL SELECT * FROM win
"""


def archive_scan(spark: SparkSession, tables_dir: str, first=D(2023, 12, 5), last=D(2023, 12, 7)) -> DataFrame:
    """Child archive rows with ``archive_date`` in ``[first, last]``, read with the predicate on the partition column."""
    return archive_range(table(spark, tables_dir, "result_archive"), first, last)


ARCHIVE_SCAN_SQL = "SELECT * FROM result_archive WHERE archive_date BETWEEN DATE '2023-12-05' AND DATE '2023-12-07'"


def jdbc_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole child table under its declared 11-column schema.

    Reads the Parquet copy of the table; :func:`stowage.sources.jdbc.read_jdbc_table`
    is the same read against the operational database.
    """
    return table(spark, tables_dir, "task_result")


JDBC_TABLE_SCAN_SQL = "SELECT * FROM task_result"


def jdbc_query_scan(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5, 0), end=T(2023, 12, 5, 1)) -> DataFrame:
    """Children of parents created in a window: the windowed join a database source would evaluate."""
    parents = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end).select(WORKFLOW.key)
    return children_of(table(spark, tables_dir, "task_result"), parents, FAMILY)


JDBC_QUERY_SCAN_SQL = f"""
SELECT {_cols(RESULT, 't.')} FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
WHERE {_WINDOW_WHERE}
"""


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children breaking a required-column rule, one row per rule broken: ``id, reason``.

    The reasons are written to a quarantine table, the valid rows unchanged
    to a table beside it, from which an archive writer goes on.
    """
    rules = {"null_create_time": "create_time", "null_parent": "workflow_id_id"}
    root = scratch(spark, "quarantine")
    children = table(spark, tables_dir, "task_result")
    valid, _ = split_valid(children, rules)
    valid.write.parquet(f"{root}/task_result")
    quarantine_reasons(children, RESULT.key, rules).write.parquet(f"{root}/task_result_quarantine")
    return spark.read.parquet(f"{root}/task_result_quarantine")


QUARANTINE_INVALID_ROWS_SQL = """
SELECT id, 'null_create_time' AS reason FROM task_result WHERE create_time IS NULL
UNION ALL
SELECT id, 'null_parent' AS reason FROM task_result WHERE workflow_id_id IS NULL
"""

