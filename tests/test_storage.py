"""Results do not depend on how tables are stored, how large a key set is or where the session runs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stowage.functions.text import micro_text, second_text
from stowage.operators import selection as sel
from stowage.operators.changelog import arrival_order, replay_findings
from stowage.plans.archive import catch_up
from stowage.plans.backfill import Targets, child_schema
from stowage.runbook import changes, copies, counts, purges, reports, selection
from stowage.runbook.common import table
from stowage.sources.archive import append_by_name, merge_latest, replace_rows
from stowage.sources.tables import read_partitioned
from stowage.spec import FAMILY
from tests.conftest import spark_rows

DAY, NEXT = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
ROWS = "id string, v int, archive_date date"


def same(a, b) -> bool:
    return Counter(map(str, spark_rows(a))) == Counter(map(str, spark_rows(b)))


@pytest.fixture(scope="module")
def log_in_files(spark, sf001, tmp_path_factory):
    """A table folder whose change log is a folder of four files, in arrival order."""
    root = tmp_path_factory.mktemp("tables")
    log = spark.read.parquet(os.path.join(sf001, "workflow_changes.parquet"))
    placed = log.select("*", F.col("_metadata.row_index").alias("_at"))
    n = log.count()
    os.mkdir(root / "workflow_changes.parquet")
    for i in range(4):
        part = placed.where((F.col("_at") >= n * i // 4) & (F.col("_at") < n * (i + 1) // 4)).orderBy("_at").drop("_at")
        part.coalesce(1).write.parquet(str(root / f"part{i}"))
        shutil.copy(glob.glob(str(root / f"part{i}" / "part-*"))[0], root / "workflow_changes.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [changes.cdc_source, changes.drop_deletes, changes.to_changelog, changes.cdc_mirror, changes.changelog_replay_check])
def test_a_log_of_several_files_gives_the_same(spark, sf001, log_in_files, job):
    result = job(spark, log_in_files)
    assert result.count() > 0
    assert same(result, job(spark, sf001))


def test_file_times_do_not_change_the_order_of_arrival(spark, log_in_files):
    log = table(spark, log_in_files, "workflow_changes")
    findings = lambda: spark_rows(replay_findings(log.withColumn("_p", arrival_order()), "workflow_id", "_p"))
    before = findings()
    for i, path in enumerate(sorted(glob.glob(f"{log_in_files}/workflow_changes.parquet/*.parquet"))):
        os.utime(path, (10**9 - i, 10**9 - i))
    log = table(spark, log_in_files, "workflow_changes")
    assert sorted(findings()) == sorted(before)


def test_a_key_that_moves_to_another_day_is_stored_once(spark, tmp_path):
    target = str(tmp_path / "archive")
    stored = spark.createDataFrame([("a", 1, DAY), ("b", 1, DAY), ("c", 1, NEXT), ("only", 1, dt.date(2023, 1, 3))], ROWS)
    schema = stored.schema
    append_by_name(stored, target, schema)
    moved = [("a", 2, NEXT), ("only", 2, NEXT)]
    replace_rows(spark.createDataFrame(moved, ROWS), target, "id", schema)
    after = read_partitioned(spark, target, schema)
    assert same(after, spark.createDataFrame([("b", 1, DAY), ("c", 1, NEXT), *moved], ROWS))


def test_few_files_per_day_but_several_for_a_hot_day(spark, tmp_path):
    rows = spark.range(0, 60_000, 1, 40).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id"), F.lit(1).alias("v"),
        F.date_add(F.lit(DAY), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50).cast("int")).alias("archive_date"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        append_by_name(rows, str(tmp_path / "archive"), rows.schema)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = Counter(os.path.basename(os.path.dirname(p)) for p in glob.glob(str(tmp_path / "archive/*/*.parquet")))
    # A day that shares the hot day's partition is split with it; 40 tasks writing 26 days would make about 1,000 files.
    assert files[f"archive_date={DAY}"] > 1 and sum(files.values()) < 60


def test_a_bucket_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").cast("string"), F.lit(1).alias("v"), F.col("id").alias("seq"))
    merge_latest(rows, str(tmp_path / "mirror"), "id", "seq", rows.schema, "_bucket", 2)
    merge_latest(rows, str(tmp_path / "mirror"), "id", "seq", rows.schema, "_bucket", 2)
    stored = spark.read.parquet(str(tmp_path / "mirror"))
    assert stored.count() == 2000
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in the batches of a stream
    try:
        merge_latest(rows, str(tmp_path / "other"), "id", "seq", rows.schema, "_bucket", 2)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(glob.glob(str(tmp_path / "other/*/*.parquet"))) > 2


@pytest.mark.parametrize("job", [selection.semi_join_children, copies.replace_window, purges.purge_range])
def test_large_key_sets_are_shuffled_with_the_same_result(spark, sf001, monkeypatch, job):
    small = job(spark, sf001)
    monkeypatch.setattr(sel, "MAX_BROADCAST_ROWS", 0)
    assert same(job(spark, sf001), small)


def test_times_are_told_as_stored_in_any_zone(spark):
    # The first time does not exist in Los Angeles, the zone of this session.
    rows = spark.sql("SELECT TIMESTAMP_NTZ '2023-03-12 02:30:00.5' AS t UNION ALL SELECT TIMESTAMP_NTZ '2023-12-05 00:00:00' UNION ALL SELECT NULL")
    texts = {tuple(r) for r in rows.select(micro_text("t"), second_text("t")).collect()}
    assert texts == {("2023-03-12 02:30:00.500000", "2023-03-12 02:30:00"), ("2023-12-05 00:00:00.000000", "2023-12-05 00:00:00"), (None, None)}


def test_catch_up_copies_the_removed_days_whole(spark, sf01, tmp_path):
    parents, children = table(spark, sf01, "workflow"), table(spark, sf01, "task_result")
    broken = children.where("create_time IS NULL").join(parents.select(F.col("workflow_id").alias("workflow_id_id"), F.to_date("create_time").alias("d")), "workflow_id_id")
    gone = [broken.where("d < '2023-12-06'").first()["d"], dt.date(2023, 11, 20)]
    archive = table(spark, sf01, "workflow_archive").where(~F.col("archive_date").isin(gone))
    targets = Targets(str(tmp_path / "c"), str(tmp_path / "p"))
    report = {r["day"]: r for r in catch_up(parents, children, archive, FAMILY, dt.date(2024, 1, 5), targets).collect()}
    assert set(report) == set(gone)
    stored = read_partitioned(spark, targets.children, child_schema(FAMILY))
    of_day = children.join(parents.select(F.col("workflow_id").alias("workflow_id_id"), F.to_date("create_time").alias("d")), "workflow_id_id")
    for day, row in report.items():
        assert row["parents"] == parents.where(F.to_date("create_time") == F.lit(day)).count()
        assert row["children"] == of_day.where(F.col("d") == F.lit(day)).count() == stored.where(F.col("archive_date") == F.lit(day)).count()
    assert stored.where("create_time IS NULL").count() > 0


def test_valid_rows_go_on_beside_the_quarantine(spark, sf01):
    bad = copies.quarantine_invalid_rows(spark, sf01)
    folder = os.path.dirname(bad.inputFiles()[0]).removeprefix("file://")
    valid = spark.read.parquet(os.path.join(os.path.dirname(folder), "task_result"))
    source = table(spark, sf01, "task_result")
    assert valid.count() + bad.select("id").distinct().count() == source.count()
    assert valid.where("create_time IS NULL OR workflow_id_id IS NULL").count() == 0


def test_only_later_days_count_as_late(spark, sf01, tmp_path):
    assert reports.cross_day_children(spark, sf01).where("days_late <= 0").count() == 0


def test_reports_of_a_range_read_that_range_and_few_columns(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    counted = plan(counts.reconcile_counts_parents(spark, sf001))
    assert counted.count("GreaterThanOrEqual(create_time") >= 2  # source and archive
    deleted = plan(changes.mirror_deleted_rows(spark, sf001))
    assert "workflow_input" not in deleted and deleted.count("FileScan") == 1
