"""Operational reports: retention schedule, archive health and cross-day children."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from stowage.operators.counting import count_by_day, parents_with_child_counts
from stowage.runbook.common import table
from stowage.spec import ARCHIVE_DATE, FAMILY, LOCAL_ZONE, WORKFLOW


def retention_schedule(spark: SparkSession, tables_dir: str, retention_days: int = 90) -> DataFrame:
    """For each local day with source parents: when its purge is due and how many rows it will remove.

    ``purge_on`` is the date at which the day turns ``retention_days`` old
    (the scheduled purge of that date selects it); ``parents`` and
    ``children`` count the source rows a purge would delete then.
    """
    parents = table(spark, tables_dir, "workflow").select(WORKFLOW.key, WORKFLOW.time_col)
    weighted = parents_with_child_counts(parents, table(spark, tables_dir, "task_result"), FAMILY)
    kids = count_by_day(weighted, WORKFLOW.time_col, col="children", weight_col="n_children")
    pars = count_by_day(parents, WORKFLOW.time_col, col="parents")
    return (
        pars.join(kids, "day", "left")
        .select("day", F.date_add("day", retention_days + 1).alias("purge_on"), "parents",
                F.coalesce("children", F.lit(0)).cast("long").alias("children"))
    )


RETENTION_SCHEDULE_SQL = """
WITH p AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS n FROM workflow WHERE create_time IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(w.create_time AS DATE) AS day, count(*) AS n
      FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id WHERE w.create_time IS NOT NULL GROUP BY 1)
SELECT p.day, p.day + 91 AS purge_on, p.n::BIGINT AS parents, coalesce(c.n, 0)::BIGINT AS children
FROM p LEFT JOIN c ON c.day = p.day
"""


def archive_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day and table: stored rows, distinct keys and repeated rows (what a dedupe would drop)."""
    out = None
    for name, key, label in (("workflow_archive", "workflow_id", "workflow"), ("result_archive", "id", "result")):
        per_key = table(spark, tables_dir, name).groupBy(ARCHIVE_DATE, key).agg(F.count(F.lit(1)).alias("_copies"))
        day = per_key.groupBy(ARCHIVE_DATE).agg(
            F.sum("_copies").cast("long").alias("stored_rows"), F.count(F.lit(1)).cast("long").alias("distinct_keys")
        ).select(F.lit(label).alias("table_name"), F.col(ARCHIVE_DATE).alias("day"), "stored_rows", "distinct_keys",
                 (F.col("stored_rows") - F.col("distinct_keys")).alias("repeated_rows"))
        out = day if out is None else out.unionByName(day)
    return out


ARCHIVE_HEALTH_SQL = """
SELECT 'workflow' AS table_name, archive_date AS day, count(*)::BIGINT AS stored_rows,
       count(DISTINCT workflow_id)::BIGINT AS distinct_keys, (count(*) - count(DISTINCT workflow_id))::BIGINT AS repeated_rows
FROM workflow_archive GROUP BY archive_date
UNION ALL
SELECT 'result', archive_date, count(*)::BIGINT, count(DISTINCT id)::BIGINT, (count(*) - count(DISTINCT id))::BIGINT
FROM result_archive GROUP BY archive_date
"""


def cross_day_children(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per parent local day: children created on a later local day than their parent, by days late.

    These rows are why counting the archive by the child's own time
    disagrees with counting the source by the parent's time.
    Output: ``parent_day, days_late, children``.
    """
    parents = table(spark, tables_dir, "workflow").select(
        F.col(WORKFLOW.key).alias(FAMILY.foreign_key), F.to_date(WORKFLOW.time_col).alias("parent_day"))
    # Children counted per parent and own day first: a hot parent is a handful of rows before the join.
    kids = table(spark, tables_dir, "task_result").groupBy(
        FAMILY.foreign_key, F.to_date("create_time").alias("own_day")).agg(F.count(F.lit(1)).alias("_n"))
    joined = kids.join(parents, FAMILY.foreign_key, "inner")
    late = joined.where(F.col("own_day") > F.col("parent_day"))
    return late.groupBy("parent_day", F.datediff("own_day", "parent_day").alias("days_late")).agg(
        F.sum("_n").cast("long").alias("children"))


CROSS_DAY_CHILDREN_SQL = """
SELECT CAST(w.create_time AS DATE) AS parent_day,
       CAST(datediff('day', CAST(w.create_time AS DATE), CAST(t.create_time AS DATE)) AS INTEGER) AS days_late,
       count(*)::BIGINT AS children
FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
WHERE CAST(t.create_time AS DATE) > CAST(w.create_time AS DATE)
GROUP BY 1, 2
"""

