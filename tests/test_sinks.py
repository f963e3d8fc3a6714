"""Archive sinks on small hand-built tables, and the JDBC statements the readers send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from stowage.sources.archive import insert_by_position, replace_rows, upsert_by_key
from stowage.sources.jdbc import (
    _custom_schema,
    delete_in_statement,
    identifier_quoter,
    window_join_query,
    window_predicates,
)
from stowage.sources.tables import read_partitioned
from stowage.spec import FAMILY, RESULT_SCHEMA

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("v", T.StringType()), T.StructField("archive_date", T.DateType()),
])
D1, D2 = dt.date(2023, 12, 5), dt.date(2023, 12, 6)


def _rows(spark, path):
    df = read_partitioned(spark, path, SCHEMA)
    return sorted(tuple(r) for r in df.collect()) if df is not None else []


def test_upsert_moving_a_key_empties_its_old_partition(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([("a", "old", D1), ("b", "keep", D2)], SCHEMA).write.partitionBy("archive_date").parquet(target)
    update = spark.createDataFrame([("a", "new", D2, 5)], "k string, v string, archive_date date, seq int")
    upsert_by_key(update, target, "k", "seq", SCHEMA)
    assert _rows(spark, target) == [("a", "new", D2), ("b", "keep", D2)]


def test_replace_rows_twice_lands_once_and_keeps_other_keys(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([("a", "old", D1), ("a", "old", D1), ("c", "other", D1), ("z", "far", D2)], SCHEMA).write.partitionBy(
        "archive_date").parquet(target)
    batch = spark.createDataFrame([("a", "new", D1), ("b", "new", D1)], SCHEMA)
    for _ in range(2):
        replace_rows(batch, target, "k", SCHEMA)
    assert _rows(spark, target) == [("a", "new", D1), ("b", "new", D1), ("c", "other", D1), ("z", "far", D2)]


def test_insert_by_position_ignores_names(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([("x", "y", D1)], "first string, second string, third date")
    insert_by_position(df, target, SCHEMA)
    assert _rows(spark, target) == [("x", "y", D1)]


def test_jdbc_statements():
    assert _custom_schema(RESULT_SCHEMA).startswith("`id` STRING, `input_md5` STRING")
    assert "TIMESTAMP_NTZ" in _custom_schema(RESULT_SCHEMA)
    q = window_join_query(FAMILY, "workflow", "result")
    assert 'ON c."workflow_id_id" = p."workflow_id"' in q and 'p."create_time" AS "parent_time"' in q


def test_jdbc_statements_quote_as_the_database_does(spark):
    import datetime as dt

    mysql = identifier_quoter(spark, "jdbc:mysql://db.example:3306/jobs")
    postgres = identifier_quoter(spark, "jdbc:postgresql://db.example:5432/jobs")
    assert mysql("workflow_id") == "`workflow_id`" and postgres("workflow_id") == '"workflow_id"'
    q = window_join_query(FAMILY, "workflow", "result", mysql)
    assert "ON c.`workflow_id_id` = p.`workflow_id`" in q and "p.`create_time` AS `parent_time`" in q
    (pred,) = window_predicates([(dt.datetime(2023, 12, 5), dt.datetime(2023, 12, 5, 1))], mysql)
    assert pred == "`parent_time` >= TIMESTAMP '2023-12-05 00:00:00' AND `parent_time` < TIMESTAMP '2023-12-05 01:00:00'"
    assert delete_in_statement("result", "workflow_id_id", "stage", "workflow_id", mysql) == (
        "DELETE FROM result WHERE `workflow_id_id` IN (SELECT `workflow_id` FROM stage)")


def test_partition_folder_names_follow_spark(spark, tmp_path):
    from stowage.sources.archive import partition_folder

    assert partition_folder("archive_date", D1) == "archive_date=2023-12-05"
    assert partition_folder("b", None) == "b=__HIVE_DEFAULT_PARTITION__"
    df = spark.createDataFrame([("x", "a/b:c")], "v string, p string")
    df.write.partitionBy("p").parquet(str(tmp_path / "t"))
    import os

    assert partition_folder("p", "a/b:c") in os.listdir(tmp_path / "t")
