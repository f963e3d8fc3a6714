"""Erasing users, undoing changes, recovering lost rows, merging files and the table of all results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stowage.plans import compact as merging
from stowage.plans.compact import compact, partition_files
from stowage.plans.erase import erase, erase_families
from stowage.plans.recover import recover_family
from stowage.plans.undo import undo_changes
from stowage.plans.unify import unify
from stowage.runbook import recovery as r
from stowage.runbook.common import table
from stowage.sources.store import ParquetStore
from stowage.spec import CHANGE_SCHEMA, FAMILY, RESULT, RESULT_CHANGE_SCHEMA, RESULT_SCHEMA, WORKFLOW, WORKFLOW_SCHEMA
from tests.conftest import assert_same, duck

CASES = [(r.erase_user, r.ERASE_USER_SQL), (r.undo_changes, r.UNDO_CHANGES_SQL), (r.recover_deleted_rows, r.RECOVER_DELETED_ROWS_SQL)]
NOON = dt.datetime(2023, 12, 1, 12)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), duck(sf01), sql) > 0


def rows(spark, schema, *values):
    """Rows that name only some columns; the others are NULL."""
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_erased_families_leave_every_table_and_nothing_else_does(spark, sf001, tmp_path):
    days = {"workflow": "create_time", "task_result": "create_time", "workflow_changes": "_ts", "task_result_changes": "_ts"}
    store = ParquetStore.copy_of(spark, sf001, list(days), str(tmp_path / "store"), days)
    parents, children = [[store.holding(n) for n in names] for names in (("workflow", "workflow_changes"), ("task_result", "task_result_changes"))]
    gone = {(x["table"], x["key"]) for x in erase_families(spark, parents, children, FAMILY, "user", "u0001", str(tmp_path / "keys")).collect()}
    for holdings, spec in ((parents, WORKFLOW), (children, RESULT)):
        keys = spark.read.parquet(str(tmp_path / "keys" / spec.name))
        for h in holdings:
            assert {k for name, k in gone if name == h.name}
            assert same(store.read(h.name), table(spark, sf001, h.name).join(keys, spec.key, "left_anti").select(*store.read(h.name).columns))
            assert erase(spark, h, spec.key, keys).isEmpty()
    assert store.read("workflow").where("user = 'u0001'").isEmpty()


def test_an_erasure_that_failed_halfway_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    store = ParquetStore(spark, str(tmp_path / "store"), {"workflow": "create_time", "workflow_changes": "_ts", "task_result": "create_time"})
    # Only the log still shows that the job was once the user's.
    store.rewrite("workflow", rows(spark, WORKFLOW_SCHEMA, {"workflow_id": "p", "user": "other"}, {"workflow_id": "q", "user": "other"}))
    store.rewrite("workflow_changes", rows(spark, CHANGE_SCHEMA, {"_seq": 1, "_op": "+I", "_ts": NOON, "workflow_id": "p", "user": "gone"}))
    store.rewrite("task_result", rows(spark, RESULT_SCHEMA, {"id": "c", "workflow_id_id": "p"}, {"id": "d", "workflow_id_id": "q"}))

    def run():
        parents = [store.holding("workflow"), store.holding("workflow_changes")]
        return erase_families(spark, parents, [store.holding("task_result")], FAMILY, "user", "gone", str(tmp_path / "keys"))

    def failing(session, holding, key, keys):
        if holding.name == "workflow":
            raise OSError("made up")
        return erase(session, holding, key, keys)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("stowage.plans.erase.erase", failing)
        run()
    assert store.read("workflow_changes").isEmpty() and store.read("workflow").count() == 2
    assert [tuple(x) for x in run().collect()] == [("workflow", "p", 1)]
    assert [x[0] for x in store.read("workflow").select("workflow_id").collect()] == ["q"]
    assert [x[0] for x in store.read("task_result").select("id").collect()] == ["d"]


@pytest.mark.parametrize("by_day", [{}, {"workflow": "create_time"}])
def test_undone_table_holds_the_earlier_images(spark, tmp_path, by_day):
    def change(seq, op, key, status, hours):
        return {"_seq": seq, "_op": op, "_ts": NOON + dt.timedelta(hours=hours), "workflow_id": key, "workflow_status": status, "create_time": NOON, "upload_ttl": float("nan")}

    log = [change(1, "+I", "updated", "OLD", -2), change(2, "-U", "updated", "OLD", 1), change(3, "+U", "updated", "NEW", 1),
           change(4, "+I", "dropped", "OLD", -1), change(5, "-D", "dropped", "OLD", 0),
           change(6, "+I", "born", "NEW", 0), change(7, "+I", "calm", "OLD", -1),
           change(8, "+I", "back again", "OLD", -3), change(9, "-D", "back again", "OLD", -2), change(10, "+I", "back again", "NEW", 2),
           change(11, "+I", "as before", "OLD", -3), change(12, "-U", "as before", "OLD", 1), change(13, "+U", "as before", "OLD", 1)]
    changes = rows(spark, CHANGE_SCHEMA, *log, log[0], log[2])  # two rows arrive again, late
    now = {"updated": "NEW", "born": "NEW", "calm": "NOT LOGGED", "back again": "NEW", "as before": "OLD"}
    store = ParquetStore(spark, str(tmp_path), by_day)
    store.rewrite("workflow", rows(spark, WORKFLOW_SCHEMA, *({"workflow_id": k, "workflow_status": s, "create_time": NOON, "upload_ttl": float("nan")} for k, s in now.items())))
    undone = {tuple(x) for x in undo_changes(store, changes, WORKFLOW, NOON).collect()}
    assert undone == {("updated", "updated", 1), ("dropped", "inserted", 4), ("born", "deleted", None), ("back again", "deleted", None)}
    after = {x["workflow_id"]: x["workflow_status"] for x in store.read("workflow").collect()}
    assert after == {"updated": "OLD", "dropped": "OLD", "calm": "NOT LOGGED", "as before": "OLD"}
    assert undo_changes(store, changes, WORKFLOW, NOON).isEmpty()


def test_lost_rows_are_archived_once_under_the_day_of_their_parent(spark, tmp_path):
    late = dt.datetime(2023, 12, 1, 23, 30)
    parent_log = rows(spark, CHANGE_SCHEMA,
                      {"_seq": 1, "_op": "+I", "workflow_id": "p", "create_time": late, "tag": "t", "upload_ttl": 2.5},
                      {"_seq": 2, "_op": "-D", "workflow_id": "p", "create_time": late},
                      {"_seq": 3, "_op": "+I", "workflow_id": "undated"}, {"_seq": 4, "_op": "-D", "workflow_id": "only deleted"},
                      {"_seq": 5, "_op": "+I", "workflow_id": "alive", "create_time": late})
    child_log = rows(spark, RESULT_CHANGE_SCHEMA, {"_seq": 1, "_op": "+I", "id": "c", "workflow_id_id": "p"},
                     {"_seq": 2, "_op": "+I", "id": "orphan", "workflow_id_id": None}, {"_seq": 3, "_op": "+I", "id": "kept", "workflow_id_id": "p"})
    source = rows(spark, WORKFLOW_SCHEMA, {"workflow_id": "alive"}), rows(spark, RESULT_SCHEMA, {"id": "kept"})
    parents, children = str(tmp_path / "parents"), str(tmp_path / "children")

    def run():
        held = [spark.read.parquet(p) if n else rows(spark, s, {}) for n, p, s in ((again, parents, WORKFLOW_SCHEMA), (again, children, RESULT_SCHEMA))]
        found = recover_family((parent_log, source[0], held[0]), (child_log, source[1], held[1]), FAMILY, parents, children)
        return [{tuple(x) for x in f.collect()} for f in found]

    day, again = late.date(), False
    assert run() == [{("p", 1, day), ("undated", 3, None)}, {("c", 1, day), ("orphan", 2, None)}]
    again = True
    assert run() == [{("undated", 3, None)}, {("orphan", 2, None)}]
    assert [(x["workflow_id"], x["_tag"], x["upload_ttl"]) for x in spark.read.parquet(parents).collect()] == [("p", "t", 3)]


def test_merged_days_keep_their_rows_and_are_merged_once(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "archive")
    data = spark.range(3000).select(F.col("id").cast("string"), F.when(F.col("id") % 7 > 0, F.sha2(F.col("id").cast("string"), 512)).alias("v"),
                                    F.when(F.col("id") % 3 > 0, F.date_add(F.lit("2023-12-01"), (F.col("id") % 3).cast("int"))).alias("archive_date"))
    data = data.union(data.where("id < 50"))
    data.repartition(20).write.partitionBy("archive_date").parquet(target)
    before = {x["archive_date"]: x["files"] for x in partition_files(spark, target).collect()}
    assert set(before.values()) == {20}

    digest, calls = merging._digest, []
    monkeypatch.setattr(merging, "_digest", lambda *a: calls.append(1) or len(calls))  # no two digests are equal
    with pytest.raises(RuntimeError):
        compact(spark, target, data.schema, "id")
    assert {x["archive_date"]: x["files"] for x in partition_files(spark, target).collect()} == before
    monkeypatch.setattr(merging, "_digest", digest)

    assert {x["archive_date"]: x["files"] for x in compact(spark, target, data.schema, "id", file_bytes=60_000).collect()} == before
    files = partition_files(spark, target).collect()
    assert all(1 < x["files"] < 5 and x["smallest"] > 15_000 for x in files)
    assert {x["files"] for x in compact(spark, target, data.schema, "id").collect()} == {x["files"] for x in files}
    assert {x["files"] for x in partition_files(spark, target).collect()} == {1}
    assert compact(spark, target, data.schema, "id").isEmpty()
    assert same(spark.read.schema(data.schema).parquet(target), data)


def test_every_result_is_listed_once_with_its_job(spark, tmp_path):
    instant = "timestamp'2023-12-01 04:00:00Z'"

    def archived(schema, *values):
        return rows(spark, schema, *values).withColumn("create_time", F.expr(instant)).withColumn("update_time", F.expr(instant))

    day = F.lit(dt.date(2023, 12, 1)).alias("archive_date")
    parents = archived(WORKFLOW_SCHEMA, {"workflow_id": "p", "tag": "old"}, {"workflow_id": "q", "tag": "only here"}).withColumnRenamed("tag", "_tag").select("*", day)
    children = archived(RESULT_SCHEMA, *({"id": i, "workflow_id_id": p, "log": "old"} for i, p in (("a", "p"), ("b", "q"), ("b", "q"), ("c", "p")))).select("*", day)
    source = rows(spark, WORKFLOW_SCHEMA, {"workflow_id": "p", "tag": "new"}), rows(spark, RESULT_SCHEMA, {"id": "a", "workflow_id_id": "p"}, {"id": "d"}, {"id": "e", "workflow_id_id": "x"})
    found = unify(source, (parents, children), FAMILY, {"tag": "tag", "create_time": "job_create_time"}, str(tmp_path / "all"))
    assert {x["id"]: (x["log"], x["create_time"], x["origin"], x["tag"], x["job_create_time"], x["job_origin"]) for x in found.collect()} == {
        "a": (None, None, "source", "new", None, "source"), "b": ("old", NOON, "archive", "only here", NOON, "archive"),
        "c": ("old", NOON, "archive", "new", None, "source"), "d": (None, None, "source", None, None, None), "e": (None, None, "source", None, None, None),
    }
    assert found.count() == 5
