"""Behaviour of the end-to-end jobs: reruns, failed hours, the hot parent, plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stowage.plans.backfill import BackfillFailed, Targets, backfill, child_schema, parent_schema
from stowage.runbook import copies, counts, selection, windows
from stowage.runbook.common import D, table
from stowage.sources.tables import read_partitioned
from stowage.spec import FAMILY


def _run(spark, sf01, targets, **kw):
    return backfill(table(spark, sf01, "workflow"), table(spark, sf01, "task_result"), FAMILY,
                    dt.datetime(2023, 12, 5), dt.datetime(2023, 12, 7), targets, **kw)


def test_backfill_rerun_lands_once_and_reports_failed_hours(spark, sf01, tmp_path):
    targets = Targets(str(tmp_path / "c"), str(tmp_path / "p"), str(tmp_path / "l"))
    ledger = _run(spark, sf01, targets)
    kids = read_partitioned(spark, targets.children, child_schema(FAMILY))
    first = sorted(r.id for r in kids.select("id").collect())
    failed = ledger.where(F.col("status") == "failed").count()
    assert failed >= 1
    with pytest.raises(BackfillFailed):
        _run(spark, sf01, targets, raise_on_failure=True)
    again = read_partitioned(spark, targets.children, child_schema(FAMILY))
    assert sorted(r.id for r in again.select("id").collect()) == first
    pars = read_partitioned(spark, targets.parents, parent_schema(FAMILY, False))
    assert pars.count() == pars.select("workflow_id").distinct().count()
    assert spark.read.parquet(targets.ledger).count() == 2 * ledger.count()


def test_hot_parent_children_all_written(spark, sf001):
    # At this scale the hot parent's hour holds no child with a NULL required column.
    hot = selection.lookup_by_key(spark, sf001).first().workflow_id
    written = copies.backfill_children(spark, sf001).where(F.col("workflow_id_id") == hot).count()
    source = table(spark, sf001, "task_result").where(F.col("workflow_id_id") == hot).count()
    assert written == source > 0


def test_broken_child_fails_its_parent_hour(spark, sf01):
    written = copies.backfill_children(spark, sf01)
    broken_hours = (
        table(spark, sf01, "task_result").where(F.col("create_time").isNull())
        .join(table(spark, sf01, "workflow").select(F.col("workflow_id").alias("workflow_id_id"), F.col("create_time").alias("pt")), "workflow_id_id")
        .select(F.date_format("pt", "yyyy-MM-dd HH").alias("h")).distinct().collect()
    )
    assert broken_hours
    assert written.where(F.col("create_time").isNull()).count() == 0
    ledger = copies.backfill_ledger(spark, sf01)
    failed = {r.window_start.strftime("%Y-%m-%d %H") for r in ledger.where(F.col("status") == "failed").collect()}
    assert {r.h for r in broken_hours} & failed


def test_failed_hours_and_rejected_children_are_returned(spark, sf01):
    archive, failed = copies.copy_children(spark, sf01)
    parents = table(spark, sf01, "workflow").where("create_time >= '2023-12-05' AND create_time < '2023-12-07'")
    due = table(spark, sf01, "task_result").join(parents.select(F.col("workflow_id").alias("workflow_id_id")), "workflow_id_id")
    hours = failed.collect()
    assert hours and all(r["window_end"] - r["window_start"] == dt.timedelta(hours=1) and r["rows_rejected"] > 0 for r in hours)
    assert archive.count() + sum(r["rows_rejected"] for r in hours) == due.count()


def test_other_days_untouched_by_window_replacement(spark, sf01):
    before = table(spark, sf01, "result_archive")
    after = copies.replace_window(spark, sf01)
    other = F.col("archive_date") != F.lit(dt.date(2023, 12, 5))
    assert before.where(other).exceptAll(after.where(other)).count() == 0
    assert after.where(other).exceptAll(before.where(other)).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [windows.hourly_buckets, counts.count_join_window, selection.join_children_by_parent_time,
                                 counts.reconcile_counts_children])
def test_plans_push_filters_and_stay_in_jvm(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "PushedFilters: [IsNotNull(create_time), GreaterThanOrEqual(create_time" in plan or "archive_date" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_zone_of_session_does_not_matter(spark, sf01):
    base = sorted(copies.backfill_parents(spark, sf01).select("workflow_id", F.unix_micros("create_time")).collect())
    spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    try:
        other = sorted(copies.backfill_parents(spark, sf01).select("workflow_id", F.unix_micros("create_time")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert base == other


def test_archive_dates_are_parent_days(spark, sf01):
    kids = copies.backfill_children(spark, sf01)
    parents = table(spark, sf01, "workflow").select(F.col("workflow_id").alias("workflow_id_id"), F.to_date("create_time").alias("d"))
    assert kids.join(parents, "workflow_id_id").where(F.col("d") != F.col("archive_date")).count() == 0
    assert kids.where(F.col("archive_date") > D(2023, 12, 6)).count() == 0


def test_dedupe_keeps_one_copy_per_key_preferring_the_source_image(spark, sf01):
    from stowage.plans.dedupe import equals_source
    from stowage.spec import RESULT

    archive = table(spark, sf01, "result_archive")
    out = copies_dedupe(spark, sf01)
    assert out.count() == archive.select("id").distinct().count()
    assert out.groupBy("id").count().where(F.col("count") > 1).count() == 0
    could = equals_source(archive, table(spark, sf01, "task_result"), RESULT).where("_same").select("id").distinct()
    kept = equals_source(out, table(spark, sf01, "task_result"), RESULT).where("_same").select("id")
    assert could.exceptAll(kept).count() == 0
    repeated = archive.groupBy("id").count().where(F.col("count") > 1).select("id")
    clean_days = archive.select("archive_date").distinct().exceptAll(
        archive.join(repeated, "id", "left_semi").select("archive_date").distinct())
    before = archive.join(clean_days, "archive_date", "left_semi")
    after = out.join(clean_days, "archive_date", "left_semi")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def copies_dedupe(spark, folder):
    from stowage.runbook.reconcile import dedupe_archive

    return dedupe_archive(spark, folder)


def test_aged_archive_rerun_lands_once(spark, sf01, tmp_path):
    from stowage.functions.times import aged_window
    from stowage.plans.archive import archive_family

    targets = Targets(str(tmp_path / "c"), str(tmp_path / "p"))
    lo, hi = aged_window(D(2024, 1, 5), 30)
    parents, children = table(spark, sf01, "workflow"), table(spark, sf01, "task_result")
    archive_family(parents, children, FAMILY, lo, hi, targets)
    first_c = read_partitioned(spark, targets.children, child_schema(FAMILY)).count()
    first_p = read_partitioned(spark, targets.parents, parent_schema(FAMILY, True)).count()
    for _ in range(2):
        archive_family(parents, children, FAMILY, lo, hi, targets)
    kids = read_partitioned(spark, targets.children, child_schema(FAMILY))
    pars = read_partitioned(spark, targets.parents, parent_schema(FAMILY, True))
    assert (kids.count(), pars.count()) == (first_c, first_p)
    assert kids.select("id").distinct().count() == first_c
    assert dict(pars.dtypes)["upload_ttl"] == "int"
