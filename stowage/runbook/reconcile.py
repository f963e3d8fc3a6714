"""Row-level reconciliation of the archives with the source, and archive repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.numbers import round_half_away_to_int
from stowage.functions.times import instant_to_local
from stowage.operators.hash_tree import compare_by_hash_tree
from stowage.operators.reconcile import FieldPair, compare_rows
from stowage.operators.selection import children_of, in_range
from stowage.plans.dedupe import dedupe_archive as rewrite_deduped
from stowage.runbook.common import D, scratch, table
from stowage.sources.tables import archive_schema_of, read_partitioned
from stowage.spec import ARCHIVE_DATE, FAMILY, LOCAL_ZONE, RESULT, WORKFLOW, TableSpec


def field_pairs(spec: TableSpec, zone: str = LOCAL_ZONE, round_doubles: bool = True) -> list[FieldPair]:
    """The non-key fields of a spec as (archive column, source value) pairs.

    Archive instants are shown in ``zone``; rounded columns compare with the
    rounded source value; renamed columns compare with their source column.
    """
    pairs = []
    for f in spec.schema.fields:
        if f.name == spec.key:
            continue
        name = spec.archive_name(f.name)
        src, arch, dtype = F.col(f.name), F.col(name), f.dataType
        if isinstance(dtype, T.TimestampNTZType):
            arch = instant_to_local(arch, zone)
        if round_doubles and f.name in spec.rounded:
            src, dtype = round_half_away_to_int(src), T.IntegerType()
        pairs.append(FieldPair(name=name, source=src, archive=arch, data_type=dtype))
    return pairs


def reconcile_child_rows(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                         zone: str = LOCAL_ZONE) -> DataFrame:
    """Every finding between source children (by parent time) and the child archive (by archive_date)."""
    parents = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end).select(WORKFLOW.key)
    source = children_of(table(spark, tables_dir, "task_result"), parents, FAMILY)
    archive = table(spark, tables_dir, "result_archive").where(
        (F.col(ARCHIVE_DATE) >= F.lit(start)) & (F.col(ARCHIVE_DATE) < F.lit(end))
    )
    return compare_rows(source, archive, RESULT.key, field_pairs(RESULT, zone))


def reconcile_by_hash_tree(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                           zone: str = LOCAL_ZONE) -> DataFrame:
    """The findings of :func:`reconcile_child_rows`; only rows of days and key slices whose hashes differ are compared."""
    parents = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end)
    parents = parents.select(WORKFLOW.key, F.col(WORKFLOW.time_col).cast("date").alias(ARCHIVE_DATE))
    source = children_of(table(spark, tables_dir, "task_result"), parents, FAMILY, {ARCHIVE_DATE: ARCHIVE_DATE})
    archive = table(spark, tables_dir, "result_archive").where(
        (F.col(ARCHIVE_DATE) >= F.lit(start)) & (F.col(ARCHIVE_DATE) < F.lit(end))
    )
    return compare_by_hash_tree(source, archive, RESULT.key, field_pairs(RESULT, zone), ARCHIVE_DATE)


def reconcile_parent_rows(spark: SparkSession, tables_dir: str, start=D(2023, 11, 1), end=D(2023, 12, 21),
                          zone: str = LOCAL_ZONE) -> DataFrame:
    """Every finding between source parents and the parent archive; ``_tag`` against ``tag``, ttl rounded."""
    source = in_range(table(spark, tables_dir, "workflow"), WORKFLOW.time_col, start, end)
    archive = table(spark, tables_dir, "workflow_archive").where(
        (F.col(ARCHIVE_DATE) >= F.lit(start)) & (F.col(ARCHIVE_DATE) < F.lit(end))
    )
    return compare_rows(source, archive, WORKFLOW.key, field_pairs(WORKFLOW, zone))


def null_safe_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For stored archive children with a source row: are the logs equal (NULLs equal, byte for byte)?"""
    a = table(spark, tables_dir, "result_archive").select("id", F.col("log").alias("a_log"))
    s = table(spark, tables_dir, "task_result").select("id", F.col("log").alias("s_log"))
    return a.join(s, "id", "inner").select("id", F.col("a_log").eqNullSafe(F.col("s_log")).alias("same"))


NULL_SAFE_EQUAL_SQL = """
SELECT a.id, a.log IS NOT DISTINCT FROM t.log AS same FROM result_archive a JOIN task_result t ON t.id = a.id
"""


def dedupe_archive(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rewrite a working copy of the child archive with each key once (a copy equal to the source if any)."""
    schema = archive_schema_of(RESULT.schema, RESULT.renames)
    target = scratch(spark, "dedupe_archive") + "/result_archive"
    table(spark, tables_dir, "result_archive").write.partitionBy(ARCHIVE_DATE).parquet(target)
    archive = read_partitioned(spark, target, schema)
    rewrite_deduped(archive, table(spark, tables_dir, "task_result"), RESULT, target, zone)
    return read_partitioned(spark, target, schema)


def _findings_sql(spec: TableSpec, source_sql: str, archive_table: str, key: str) -> str:
    """SQL stating the findings of a row reconciliation (times as text, Asia/Shanghai = UTC+8)."""
    rows = []
    for f in spec.schema.fields:
        if f.name == spec.key:
            continue
        name = spec.archive_name(f.name)
        s, a = f's."{f.name}"', f'a."{name}"'
        if isinstance(f.dataType, T.TimestampNTZType):
            s = f"strftime({s}, '%Y-%m-%d %H:%M:%S.%f')"
            a = f"strftime(make_timestamp(epoch_us({a}) + 28800000000), '%Y-%m-%d %H:%M:%S.%f')"
        elif f.name in spec.rounded:
            s = (f"CAST(CASE WHEN {s} IS NULL OR isnan({s}) OR round({s}) > 2147483647 OR round({s}) < -2147483648 "
                 f"THEN NULL ELSE CAST(round({s}) AS INTEGER) END AS VARCHAR)")
            a = f"CAST({a} AS VARCHAR)"
        elif not isinstance(f.dataType, T.StringType):
            s, a = f"CAST({s} AS VARCHAR)", f"CAST({a} AS VARCHAR)"
        rows.append(f"('{name}', {s}, {a})")
    values = ",\n      ".join(rows)
    nulls = "CAST(NULL AS VARCHAR) AS field, CAST(NULL AS VARCHAR) AS source_value, CAST(NULL AS VARCHAR) AS archive_value"
    return f"""
WITH s AS ({source_sql}),
a AS (SELECT * FROM {archive_table} WHERE archive_date >= DATE '2023-11-01' AND archive_date < DATE '2023-12-21'),
pairs AS (
  SELECT a.{key} AS {key}, f.field, f.sv, f.av
  FROM a JOIN s ON s.{key} = a.{key},
  LATERAL (VALUES
      {values}
  ) f(field, sv, av)
  WHERE f.sv IS DISTINCT FROM f.av
)
SELECT {key}, 'missing_in_archive' AS finding, {nulls} FROM s WHERE {key} NOT IN (SELECT {key} FROM a)
UNION ALL
SELECT DISTINCT {key}, 'missing_in_source' AS finding, {nulls} FROM a WHERE {key} NOT IN (SELECT {key} FROM s)
UNION ALL
SELECT {key}, 'duplicate_key' AS finding, {nulls} FROM a GROUP BY {key} HAVING count(*) > 1
UNION ALL
SELECT {key}, 'mismatch' AS finding, field, first(sv) AS source_value, min(av) AS archive_value FROM pairs GROUP BY {key}, field
"""


RECONCILE_CHILD_ROWS_SQL = _findings_sql(
    RESULT,
    """SELECT t.* FROM task_result t JOIN workflow w ON t.workflow_id_id = w.workflow_id
     WHERE w.create_time >= TIMESTAMP '2023-11-01 00:00:00' AND w.create_time < TIMESTAMP '2023-12-21 00:00:00'""",
    "result_archive",
    "id",
)

RECONCILE_PARENT_ROWS_SQL = _findings_sql(
    WORKFLOW,
    """SELECT * FROM workflow
     WHERE create_time >= TIMESTAMP '2023-11-01 00:00:00' AND create_time < TIMESTAMP '2023-12-21 00:00:00'""",
    "workflow_archive",
    "workflow_id",
)
