"""Purge jobs against their SQL statements, and the conservation of rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stowage.plans.purge import archived_orphans, keys_in_range, purge, purge_children
from stowage.runbook import purges as p
from stowage.runbook.common import T, table
from stowage.sources.store import ParquetStore
from stowage.spec import FAMILY
from tests.conftest import assert_same, data_root, duck

CASES = [
    (p.purge_range, p.PURGE_RANGE_SQL),
    (p.purge_expired, p.PURGE_EXPIRED_SQL),
    (p.purge_dry_run, p.PURGE_DRY_RUN_SQL),
    (p.purge_catch_up, p.PURGE_CATCH_UP_SQL),
    (p.purge_archived_only, p.PURGE_ARCHIVED_ONLY_SQL),
    (p.delete_by_keys, p.DELETE_BY_KEYS_SQL),
    (p.purge_orphans, p.PURGE_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("by_day", [None, {"workflow": "create_time", "task_result": "create_time"}])
def test_survivors_plus_deleted_equal_input(spark, sf01, tmp_path, by_day):
    store = ParquetStore.copy_of(spark, sf01, ["workflow", "task_result"], str(tmp_path / "store"), by_day)
    before_files = _files(tmp_path / "store")
    deleted = purge(store, FAMILY, keys_in_range(store.read("workflow"), FAMILY, T(2023, 11, 1), T(2023, 11, 3, 7, 30)))
    n_deleted = {r["table"]: r["count"] for r in deleted.groupBy("table").count().collect()}
    for name, key in (("task_result", "id"), ("workflow", "workflow_id")):
        before = table(spark, sf01, name)
        after = store.read(name)
        assert after.count() + n_deleted.get(name, 0) == before.count()
        gone = deleted.where(deleted["table"] == name).select("key")
        assert after.join(gone, after[key] == gone["key"], "inner").count() == 0
        assert before.join(gone, before[key] == gone["key"], "left_anti").exceptAll(after).count() == 0
    if by_day:
        after_files = _files(tmp_path / "store")
        kept = {d for d, names in before_files.items() if after_files.get(d) == names}
        assert any("2023-12-1" in d for d in kept), "days without deleted rows keep their files"


def _files(root):
    out = {}
    for dirpath, _, names in os.walk(root):
        if "_day=" in dirpath:
            out[dirpath] = sorted(n for n in names if n.endswith(".parquet"))
    return out


def test_dry_run_changes_nothing(spark, sf01):
    before = table(spark, sf01, "workflow").count()
    p.purge_dry_run(spark, sf01).count()
    assert table(spark, sf01, "workflow").count() == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphan_purge_removes_only_archived_orphans(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    store = ParquetStore.copy_of(spark, tables, ["workflow", "task_result"], str(tmp_path / "store"),
                                 {"task_result": "create_time"})
    archive_ids = {r[0] for r in table(spark, tables, "result_archive").select("id").collect()}
    parent_ids = {r[0] for r in table(spark, tables, "workflow").select("workflow_id").collect()}
    before = table(spark, tables, "task_result").collect()
    expected_gone = [r for r in before if r["workflow_id_id"] not in parent_ids and r["id"] in archive_ids]

    keys = archived_orphans(store.read("task_result"), store.read("workflow"),
                            table(spark, tables, "result_archive"), FAMILY)
    deleted = purge_children(store, FAMILY, keys).collect()

    assert sorted(r["key"] for r in deleted) == sorted(r["id"] for r in expected_gone)
    gone = {r["id"] for r in expected_gone}
    after = sorted(tuple(r) for r in store.read("task_result").collect())
    assert after == sorted(tuple(r) for r in before if r["id"] not in gone)
    assert store.read("workflow").count() == len(parent_ids)


def test_orphan_purge_on_hand_built_rows(spark, tmp_path):
    import datetime as dt

    from stowage.spec import RESULT_SCHEMA, WORKFLOW_SCHEMA

    t = dt.datetime(2023, 12, 5, 10)

    def child(cid, parent, day_offset=0):
        return (cid, None, None, None, None, t + dt.timedelta(days=day_offset), None, parent, None, None, None)

    parent = tuple(["p1"] + [None] * 8 + [None, t, None] + [None] * 10)
    children = [
        child("a", "p1"),                    # has a parent: kept
        child("b", "gone"),                  # orphan, archived twice: deleted
        child("c", "gone", day_offset=1),    # orphan on another day, archived: deleted
        child("d", None),                    # NULL parent key, archived: deleted
        child("e", "gone"),                  # orphan not archived yet: kept
        child("f", "P1"),                    # keys match exactly, case included: orphan, archived: deleted
    ]
    src = tmp_path / "src"
    spark.createDataFrame([parent], WORKFLOW_SCHEMA).write.parquet(str(src / "workflow.parquet"))
    spark.createDataFrame(children, RESULT_SCHEMA).write.parquet(str(src / "task_result.parquet"))
    archive = spark.createDataFrame([("b",), ("b",), ("c",), ("d",), ("f",), ("a",)], "id string")

    store = ParquetStore.copy_of(spark, str(src), ["workflow", "task_result"], str(tmp_path / "store"),
                                 {"task_result": "create_time"})
    keys = archived_orphans(store.read("task_result"), store.read("workflow"), archive, FAMILY)
    deleted = sorted((r["key"], r["workflow_id"]) for r in purge_children(store, FAMILY, keys).collect())

    assert deleted == [("b", "gone"), ("c", "gone"), ("d", None), ("f", "P1")]
    assert sorted(r["id"] for r in store.read("task_result").collect()) == ["a", "e"]
    assert [r["workflow_id"] for r in store.read("workflow").collect()] == ["p1"]


def test_finding_touched_days_filters_the_store_in_place(spark, sf01, tmp_path):
    store = ParquetStore.copy_of(spark, sf01, ["workflow", "task_result"], str(tmp_path / "store"),
                                 {"task_result": "create_time"})
    keys = keys_in_range(store.read("workflow"), FAMILY, T(2023, 11, 1), T(2023, 11, 3, 7, 30))
    days = store.days_holding("task_result", FAMILY.foreign_key, keys)
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert days.count() > 0


def test_a_purge_searches_the_store_once(spark, sf01, tmp_path, monkeypatch):
    store = ParquetStore.copy_of(spark, sf01, ["workflow", "task_result"], str(tmp_path / "store"),
                                 {"workflow": "create_time", "task_result": "create_time"})
    monkeypatch.setattr(ParquetStore, "_days_holding", None)  # the second search for the days of deleted rows
    before = {name: store.read(name).count() for name in ("workflow", "task_result")}
    deleted = purge(store, FAMILY, keys_in_range(store.read("workflow"), FAMILY, T(2023, 11, 1), T(2023, 11, 3, 7, 30)))
    assert deleted.columns == ["table", "key", "workflow_id"]
    for name, n in before.items():
        assert store.read(name).count() == n - deleted.where(F.col("table") == name).count() < n
