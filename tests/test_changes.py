"""Change-log jobs against their SQL statements, and the mirror's batch-split invariance."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stowage.runbook import changes as c
from stowage.runbook.common import table
from stowage.spec import CHANGE_SCHEMA, WORKFLOW
from stowage.streaming.cdc import change_stream, read_mirror, run_mirror
from tests.conftest import assert_same, duck

CASES = [
    (c.cdc_source, c.CDC_SOURCE_SQL),
    (c.drop_deletes, c.DROP_DELETES_SQL),
    (c.to_changelog, c.TO_CHANGELOG_SQL),
    (c.cdc_mirror, c.CDC_MIRROR_SQL),
    (c.materialize_changelog, c.MATERIALIZE_CHANGELOG_SQL),
    (c.mirror_deleted_rows, c.MIRROR_DELETED_ROWS_SQL),
    (c.changelog_replay_check, c.CHANGELOG_REPLAY_CHECK_SQL),
    (c.reconcile_mirror, c.RECONCILE_MIRROR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    con = duck(sf01)
    con.execute("SET VARIABLE changes_path = ?", [os.path.join(sf01, "workflow_changes.parquet")])
    assert_same(job(spark, sf01), con, sql)


def test_replay_check_same_when_log_lands_in_many_files(spark, sf01, tmp_path):
    from stowage.operators.changelog import arrival_order, replay_findings

    changes = table(spark, sf01, "workflow_changes").select("*", F.col("_metadata.row_index").alias("_pos"))
    n = changes.count()
    cuts = [0, n // 3, n // 3 + 11, 2 * n // 3, n]
    landing = tmp_path / "landing"
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = changes.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        part.coalesce(1).write.parquet(str(landing / f"batch={i:03d}"))
    landed = spark.read.schema(CHANGE_SCHEMA).parquet(str(landing / "*")).select("*", arrival_order().alias("_arrival"))
    split = replay_findings(landed, WORKFLOW.key, "_arrival")
    whole = c.changelog_replay_check(spark, sf01)
    assert split.count() == whole.count() > 0
    assert split.exceptAll(whole).count() == 0


def test_mirror_same_for_any_batch_split(spark, sf01, tmp_path):
    changes = table(spark, sf01, "workflow_changes").select("*", F.col("_metadata.row_index").alias("_pos"))
    landing = tmp_path / "landing"
    n = changes.count()
    cuts = [0, n // 5, n // 2, n // 2 + 7, n]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = changes.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        part.coalesce(1).write.parquet(str(landing / f"batch={i:03d}"))
    # replay one batch on top, as a retried delivery would
    changes.where(F.col("_pos") < cuts[1]).drop("_pos").coalesce(1).write.parquet(str(landing / "batch=999"))
    files = str(landing / "*")
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(files)
    run_mirror(stream, WORKFLOW, str(tmp_path / "mirror"), str(tmp_path / "ckpt"), buckets=8)
    split = read_mirror(spark, str(tmp_path / "mirror"), WORKFLOW)
    whole = c.cdc_mirror(spark, sf01)
    assert split.count() == whole.count()
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_append_mode_mirror_equals_merge_mode(spark, sf01, tmp_path):
    from stowage.streaming.cdc import compact_mirror

    stream = change_stream(spark, sf01, CHANGE_SCHEMA, file_glob="workflow_changes.parquet")
    target, other = str(tmp_path / "mirror"), str(tmp_path / "other")
    run_mirror(stream, WORKFLOW, target, str(tmp_path / "ckpt"), buckets=8)
    run_mirror(stream, WORKFLOW, target, str(tmp_path / "ckpt2"), buckets=8)  # a full replay
    run_mirror(stream, WORKFLOW, other, str(tmp_path / "ckpt3"), buckets=8, mode="merge")
    appended, merged = read_mirror(spark, target, WORKFLOW), read_mirror(spark, other, WORKFLOW, mode="merge")
    assert appended.exceptAll(merged).count() == 0 and merged.exceptAll(appended).count() == 0
    compact_mirror(spark, target, WORKFLOW)
    folded = read_mirror(spark, target, WORKFLOW, mode="merge")
    assert folded.count() == merged.count()
    assert folded.exceptAll(merged).count() == 0


def test_a_batch_writes_its_changes_and_not_the_table(spark, sf01, tmp_path):
    target, landing = str(tmp_path / "mirror"), str(tmp_path / "landing")
    changes = table(spark, sf01, "workflow_changes")
    inserts = changes.where("_op = '+I'")
    inserts.coalesce(1).write.parquet(f"{landing}/1")
    stream = change_stream(spark, f"{landing}/*", CHANGE_SCHEMA, max_files_per_trigger=1)
    run_mirror(stream, WORKFLOW, target, str(tmp_path / "ckpt"), buckets=4, compact_every=3)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "mirror").rglob("*.parquet")}
    for batch in (2, 3):
        changes.where("_op = '+U'").limit(5).coalesce(1).write.parquet(f"{landing}/{batch}")
        run_mirror(stream, WORKFLOW, target, str(tmp_path / "ckpt"), buckets=4, compact_every=3)
        after = {p: p.stat().st_mtime_ns for p in (tmp_path / "mirror").rglob("*.parquet")}
        if batch == 2:  # the old files are there untouched, the new ones hold the changes
            assert before.items() <= after.items()
            added = spark.read.parquet(*(str(p) for p in after.keys() - before.keys()))
            assert 0 < added.count() <= 5
    # The third batch folded the table.
    assert not before.keys() & after.keys()
    assert spark.read.parquet(target).count() == inserts.select("workflow_id").distinct().count()
