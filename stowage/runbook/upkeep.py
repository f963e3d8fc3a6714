"""Keeping archives right over time: audits, repairs, restores and version history."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions.times import hour_start, instant_to_local
from stowage.operators.changelog import DELETE, OP, SEQ, TS, after_images
from stowage.operators.conform import archive_shape
from stowage.plans.backfill import PARENT_TIME, child_schema, family_rows, parent_schema
from stowage.plans.compact import compact, partition_files
from stowage.plans.ledger import DONE, coverage
from stowage.plans.pages import copy_pages
from stowage.plans.purge import keys_in_range, purge
from stowage.plans.repair import repair_archive as repair
from stowage.plans.unify import unify
from stowage.runbook.common import D, T, scratch, table
from stowage.sources.archive import latest_per_key
from stowage.sources.store import ParquetStore
from stowage.spec import ARCHIVE_DATE, FAMILY, LOCAL_ZONE, RESULT, WORKFLOW


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that the run log calls copied, with the rows it counted and those the source has today.

    An hour is copied in slices and done once every slice is; a slice counts
    what its latest finished attempt copied. Output: ``table_name,
    window_start, window_end, rows_copied, source_rows, match``.
    """
    runs = table(spark, tables_dir, "copy_runs").where(
        (F.col("window_end") == F.col("window_start") + F.expr("INTERVAL 1 HOUR")) & (hour_start("window_start") == F.col("window_start"))
    )
    finished = F.when(F.col("status").isin(*DONE), F.col("attempt_id"))
    slices = runs.groupBy("table_name", "window_start", "window_end", "slice").agg(
        F.count(finished).alias("_done"), F.max_by(F.coalesce("rows_copied", F.lit(0)), finished).alias("_rows"))
    hours = slices.groupBy("table_name", "window_start", "window_end").agg(
        F.min("_done").alias("_done"), F.sum("_rows").cast("long").alias("rows_copied")).where("_done > 0").drop("_done")
    parents = table(spark, tables_dir, "workflow").select(
        F.col(WORKFLOW.key).alias(FAMILY.foreign_key), hour_start(WORKFLOW.time_col).alias("window_start"))
    # Children are counted per parent first: a hot parent is one row in the join.
    kids = table(spark, tables_dir, "task_result").groupBy(FAMILY.foreign_key).agg(F.count(F.lit(1)).alias("_n"))
    per_hour = parents.select(F.lit(WORKFLOW.ledger_name).alias("table_name"), "window_start", F.lit(1).cast("long").alias("_n")).unionByName(
        kids.join(parents, FAMILY.foreign_key).select(F.lit(RESULT.ledger_name).alias("table_name"), "window_start", "_n"))
    source = per_hour.groupBy("table_name", "window_start").agg(F.sum("_n").alias("source_rows"))
    joined = hours.join(source, ["table_name", "window_start"], "left").withColumn("source_rows", F.coalesce("source_rows", F.lit(0)))
    return joined.select("table_name", "window_start", "window_end", "rows_copied", "source_rows",
                         (F.col("rows_copied") == F.col("source_rows")).alias("match"))


LEDGER_AUDIT_SQL = """
WITH hours AS (
  SELECT table_name, window_start, window_end, slice, max(attempt_id) FILTER (WHERE status IN ('ok', 'empty')) AS last_done,
         arg_max(coalesce(rows_copied, 0), attempt_id) FILTER (WHERE status IN ('ok', 'empty')) AS n
  FROM copy_runs WHERE window_end = window_start + INTERVAL 1 HOUR AND date_trunc('hour', window_start) = window_start
  GROUP BY ALL
),
src AS (
  SELECT 'workflow' AS table_name, date_trunc('hour', create_time) AS h, count(*) AS n FROM workflow GROUP BY ALL
  UNION ALL
  SELECT 'result', date_trunc('hour', w.create_time), count(*)
  FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id GROUP BY ALL
)
SELECT h.table_name, h.window_start, h.window_end, sum(h.n)::BIGINT AS rows_copied,
       coalesce(any_value(s.n), 0)::BIGINT AS source_rows, sum(h.n) = coalesce(any_value(s.n), 0) AS match
FROM hours h LEFT JOIN src s ON s.table_name = h.table_name AND s.h = h.window_start
GROUP BY h.table_name, h.window_start, h.window_end HAVING count(*) = count(h.last_done)
"""


def ledger_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which spans of time earlier copy runs covered and where they left gaps; ``table_name, span_start, span_end, covered``.

    An hour that failed as a whole but was copied in parts is no gap.
    """
    return coverage(table(spark, tables_dir, "copy_ledger"))


# Cuts time at every bound of a window, looks at each piece and joins neighbours that are alike.
LEDGER_COVERAGE_SQL = """
WITH points AS (SELECT table_name, window_start AS t FROM copy_ledger UNION SELECT table_name, window_end FROM copy_ledger),
pieces AS (SELECT table_name, t, lead(t) OVER (PARTITION BY table_name ORDER BY t) AS next FROM points),
judged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM copy_ledger c WHERE c.table_name = p.table_name AND c.status IN ('ok', 'empty')
    AND c.window_start <= p.t AND c.window_end >= p.next) AS covered
  FROM pieces p WHERE next IS NOT NULL
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY t) - row_number() OVER (PARTITION BY table_name, covered ORDER BY t) AS run
  FROM judged
)
SELECT table_name, min(t) AS span_start, max(next) AS span_end, covered FROM runs GROUP BY table_name, covered, run
"""


def parent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version a parent had, with the time it was valid, written as a history table.

    Versions follow ``_seq``: late and replayed change rows make no
    difference. A version ends with the parent's next image or deletion
    (``end_op``); the latest one of a living parent has no end.
    """
    changes = table(spark, tables_dir, "workflow_changes").select(SEQ, OP, TS, *WORKFLOW.columns).where(F.col(OP).isin("+I", "+U", DELETE))
    by_key = Window.partitionBy(WORKFLOW.key).orderBy(SEQ)
    once = latest_per_key(changes, SEQ, SEQ)
    ended = once.withColumn("valid_to", F.lead(TS).over(by_key)).withColumn("end_op", F.lead(OP).over(by_key))
    target = scratch(spark, "parent_history") + "/workflow_history"
    after_images(ended).select(*WORKFLOW.columns, SEQ, F.col(TS).alias("valid_from"), "valid_to", "end_op").write.parquet(target)
    return spark.read.parquet(target)


_IMAGE = ", ".join('"user"' if c == "user" else c for c in WORKFLOW.columns)
PARENT_HISTORY_SQL = f"""
SELECT {_IMAGE}, _seq, _ts AS valid_from, valid_to, end_op FROM (
  SELECT *, lead(_ts) OVER w AS valid_to, lead(_op) OVER w AS end_op
  FROM (SELECT * FROM workflow_changes WHERE _op <> '-U' QUALIFY row_number() OVER (PARTITION BY _seq ORDER BY _ts) = 1)
  WINDOW w AS (PARTITION BY workflow_id ORDER BY _seq)
) WHERE _op <> '-D'
"""


def backfill_pages(spark: SparkSession, tables_dir: str, start=T(2023, 12, 5, 0, 12, 9), end=T(2023, 12, 5, 0, 12, 11),
                   page_rows: int = 5000) -> DataFrame:
    """Copy the children of an oversized window page by page; returns the page ledger.

    The copy stops after its first page and is started again, as a run that
    was cut off would be: finished pages are not copied again.
    """
    root = scratch(spark, "backfill_pages")
    rows = table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result")
    for most in (1, None):
        ledger = copy_pages(*rows, FAMILY, start, end, f"{root}/result_archive", f"{root}/page_ledger", page_rows, most)
    return ledger


BACKFILL_PAGES_SQL = """
SELECT page, min(id) AS first_id, max(id) AS last_id, count(create_time)::BIGINT AS rows_copied,
       count(*) FILTER (WHERE create_time IS NULL)::BIGINT AS rows_rejected
FROM (
  SELECT t.id, t.create_time, ((row_number() OVER (ORDER BY t.id) - 1) // 5000)::INTEGER AS page
  FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
  WHERE w.create_time >= TIMESTAMP '2023-12-05 00:12:09' AND w.create_time < TIMESTAMP '2023-12-05 00:12:11'
) GROUP BY page
"""


def _family_in_archive_shape(spark: SparkSession, tables_dir: str, start, end) -> tuple[DataFrame, DataFrame]:
    """(parents, children) of ``[start, end)`` as the archives store them."""
    parents, children = family_rows(table(spark, tables_dir, "workflow"), table(spark, tables_dir, "task_result"), FAMILY, start, end)
    return archive_shape(parents, WORKFLOW), archive_shape(children, RESULT, date_from=PARENT_TIME)


def repair_archive(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21)) -> DataFrame:
    """Repair copies of both archives where they disagree with the source; ``table, key, action``.

    Rows of keys the source no longer has are kept as stored.
    """
    root = scratch(spark, "repair_archive")
    parents, children = _family_in_archive_shape(spark, tables_dir, start, end)
    repairs = []
    for name, archive, key, expected in (
        (RESULT.ledger_name, "result_archive", RESULT.key, children), (WORKFLOW.ledger_name, "workflow_archive", WORKFLOW.key, parents)
    ):
        table(spark, tables_dir, archive).hint("rebalance", ARCHIVE_DATE).write.partitionBy(ARCHIVE_DATE).parquet(f"{root}/{archive}")
        repairs.append(repair(expected, f"{root}/{archive}", key).select(F.lit(name).alias("table"), "key", "action"))
    return repairs[0].unionByName(repairs[1])


def restore_purged(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21)) -> DataFrame:
    """Purge a copy of the source, then put back from the archives every row it lacks; ``table, key, outcome``.

    ``outcome`` is ``restored``, or ``lost`` for purged rows that no archive holds.
    """
    by_day = {"workflow": "create_time", "task_result": "create_time"}
    store = ParquetStore.copy_of(spark, tables_dir, ["workflow", "task_result"], scratch(spark, "restore_purged"), by_day)
    purged = purge(store, FAMILY, keys_in_range(store.read("workflow"), FAMILY, start, end))
    outcomes = []
    for spec, archive in ((WORKFLOW, "workflow_archive"), (RESULT, "result_archive")):
        stored = table(spark, tables_dir, archive)
        missing = stored.join(store.read(spec.name).select(spec.key), spec.key, "left_anti")
        one = latest_per_key(missing, spec.key, ARCHIVE_DATE)
        rows = one.select(*[
            (instant_to_local(F.col(spec.archive_name(f.name)), LOCAL_ZONE) if f.name in spec.time_columns else F.col(spec.archive_name(f.name)))
            .cast(f.dataType).alias(f.name) for f in spec.schema.fields
        ])
        restored = store.append(spec.name, rows).select(F.col(spec.key).alias("key"))
        lost = purged.where(F.col("table") == spec.name).select("key").join(restored, "key", "left_anti")
        outcomes += [restored.select(F.lit(spec.name).alias("table"), "key", F.lit("restored").alias("outcome")),
                     lost.select(F.lit(spec.name).alias("table"), "key", F.lit("lost").alias("outcome"))]
    result = outcomes[0]
    for more in outcomes[1:]:
        result = result.unionByName(more)
    return result


RESTORE_PURGED_SQL = """
WITH gone AS (
  SELECT workflow_id FROM workflow WHERE create_time >= TIMESTAMP '2023-11-01' AND create_time < TIMESTAMP '2023-12-21'
),
parents AS (SELECT workflow_id AS key FROM workflow WHERE workflow_id NOT IN (FROM gone)),
children AS (SELECT id AS key FROM task_result WHERE workflow_id_id IS NULL OR workflow_id_id NOT IN (FROM gone))
SELECT DISTINCT 'workflow' AS "table", workflow_id AS key, 'restored' AS outcome FROM workflow_archive WHERE workflow_id NOT IN (FROM parents)
UNION ALL
SELECT 'workflow', workflow_id, 'lost' FROM gone WHERE workflow_id NOT IN (SELECT workflow_id FROM workflow_archive)
UNION ALL
SELECT DISTINCT 'task_result', id, 'restored' FROM result_archive WHERE id NOT IN (FROM children)
UNION ALL
SELECT 'task_result', id, 'lost' FROM task_result WHERE workflow_id_id IN (FROM gone) AND id NOT IN (SELECT id FROM result_archive)
"""


def archive_to_catalog(spark: SparkSession, tables_dir: str, start=D(2023, 12, 21), end=D(2024, 1, 1)) -> DataFrame:
    """Keep both archives as catalog tables, add the days they lack and read them back by name.

    Each folder of tables has its own pair of catalog tables. They are
    created from the stored archives when missing; rows whose key they
    already hold are not added again.
    """
    suffix = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    parents, children = _family_in_archive_shape(spark, tables_dir, start, end)
    out = []
    for label, archive, spec, new, owner, schema in (
        (RESULT.ledger_name, "result_archive", RESULT, children, FAMILY.foreign_key, child_schema(FAMILY)),
        (WORKFLOW.ledger_name, "workflow_archive", WORKFLOW, parents, WORKFLOW.key, parent_schema(FAMILY, True)),
    ):
        name = f"{archive}_{suffix}"
        if not spark.catalog.tableExists(name):
            stored = table(spark, tables_dir, archive).select(*schema.fieldNames()).hint("rebalance", ARCHIVE_DATE)
            stored.write.partitionBy(ARCHIVE_DATE).option("path", f"{scratch(spark, 'catalog')}/{archive}").saveAsTable(name)
        added = new.join(spark.table(name).select(spec.key), spec.key, "left_anti")
        added.select(*spark.table(name).columns).hint("rebalance", ARCHIVE_DATE).write.insertInto(name)
        out.append(spark.table(name).select(F.lit(label).alias("table"), F.col(spec.key).alias("key"), F.col(owner).alias("workflow_id"), ARCHIVE_DATE))
    return out[0].unionByName(out[1])


ARCHIVE_TO_CATALOG_SQL = """
WITH fresh AS (SELECT workflow_id, CAST(create_time AS DATE) AS day FROM workflow
  WHERE create_time >= TIMESTAMP '2023-12-21' AND create_time < TIMESTAMP '2024-01-01')
SELECT 'workflow' AS "table", workflow_id AS key, workflow_id, archive_date FROM workflow_archive
UNION ALL SELECT 'workflow', workflow_id, workflow_id, day FROM fresh
UNION ALL SELECT 'result', id, workflow_id_id, archive_date FROM result_archive
UNION ALL SELECT 'result', t.id, t.workflow_id_id, f.day FROM task_result t JOIN fresh f ON t.workflow_id_id = f.workflow_id
"""


def compacted_archives(spark: SparkSession, archives_dir: str) -> DataFrame:
    """Merge the files of each day of both archives; ``table, archive_date, row_count, files_before, files_after``.

    The archives are the folders ``workflow_archive`` and ``result_archive``; no row changes.
    """
    reports = []
    for spec, archive, schema in ((WORKFLOW, "workflow_archive", parent_schema(FAMILY, True)), (RESULT, "result_archive", child_schema(FAMILY))):
        path = f"{archives_dir}/{archive}"
        merged = compact(spark, path, schema, spec.key).select(F.col(ARCHIVE_DATE).alias("_day"), F.col("files").alias("files_before"))
        rows = spark.read.schema(schema).parquet(path).groupBy(F.col(ARCHIVE_DATE).alias("_stored")).agg(F.count(F.lit(1)).alias("row_count"))
        days = partition_files(spark, path).join(F.broadcast(merged), F.col(ARCHIVE_DATE).eqNullSafe(F.col("_day")), "left")
        days = days.join(F.broadcast(rows), F.col(ARCHIVE_DATE).eqNullSafe(F.col("_stored")))
        reports.append(days.select(F.lit(spec.ledger_name).alias("table"), ARCHIVE_DATE, "row_count",
                                   F.coalesce("files_before", "files").alias("files_before"), F.col("files").alias("files_after")))
    return reports[0].unionByName(reports[1])


def all_results(sources: tuple[DataFrame, DataFrame], archives: tuple[DataFrame, DataFrame], target: str) -> DataFrame:
    """Write one table of all results, live or purged, each with its job; both pairs are ``(workflow, results)``."""
    job = {c: c for c in ("workflow_type", "workflow_name", "user", "workflow_status", "tag")} | {"create_time": "job_create_time"}
    return unify(sources, archives, FAMILY, job, target)
