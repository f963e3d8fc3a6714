"""Audits, repairs, restores, page copies and version history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stowage.plans.ledger import coverage
from stowage.plans.pages import copy_pages
from stowage.plans.repair import repair_archive
from stowage.runbook import upkeep as u
from stowage.runbook.common import table
from stowage.spec import FAMILY
from tests.conftest import assert_same, duck

CASES = [
    (u.ledger_audit, u.LEDGER_AUDIT_SQL),
    (u.ledger_coverage, u.LEDGER_COVERAGE_SQL),
    (u.parent_history, u.PARENT_HISTORY_SQL),
    (u.backfill_pages, u.BACKFILL_PAGES_SQL),
    (u.restore_purged, u.RESTORE_PURGED_SQL),
    (u.archive_to_catalog, u.ARCHIVE_TO_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), duck(sf01), sql) > 0


def test_coverage_of_overlapping_windows(spark):
    def window(start, end, status, name="t"):
        return name, dt.datetime(2023, 1, 1, start), dt.datetime(2023, 1, 1, end), status

    log = [window(0, 1, "failed"), window(1, 9, "ok"), window(2, 3, "ok"), window(2, 3, "ok"), window(9, 10, "empty"), window(12, 13, "ok"),
           window(11, 14, "failed"), window(0, 2, "failed", "never copied"), window(5, 5, "ok", "empty windows")]
    found = coverage(spark.createDataFrame(log, "table_name string, window_start timestamp_ntz, window_end timestamp_ntz, status string"))
    assert sorted((r[0], r[1].hour, r[2].hour, r[3]) for r in found.collect()) == [
        ("never copied", 0, 2, False), ("t", 0, 1, False), ("t", 1, 10, True), ("t", 10, 12, False), ("t", 12, 13, True), ("t", 13, 14, False)]


def test_catalog_tables_grow_once(spark, sf01):
    assert u.archive_to_catalog(spark, sf01).count() == u.archive_to_catalog(spark, sf01).count()


@pytest.mark.parametrize("group", [2, 20])
@pytest.mark.parametrize("stops", [(None,), (1, None), (3, 2, None)])
def test_pages_are_the_same_wherever_the_copy_stops(spark, sf01, tmp_path, stops, monkeypatch, group):
    monkeypatch.setattr("stowage.plans.pages.GROUP_PAGES", group)
    rows = table(spark, sf01, "workflow"), table(spark, sf01, "task_result")
    window = dt.datetime(2023, 12, 5, 0, 12, 9), dt.datetime(2023, 12, 5, 0, 12, 11)
    target, ledger = str(tmp_path / "archive"), str(tmp_path / "ledger")
    for n, most in enumerate(stops):
        done = copy_pages(*rows, FAMILY, *window, target, ledger, page_rows=90, most=most)
        if most:  # stopped after the last page was written, before it was noted
            ledger = str(tmp_path / f"ledger{n}")
            done.where(F.col("page") < done.count() - 1).write.parquet(ledger)
    pages = done.orderBy("page").collect()
    assert [p["page"] for p in pages] == list(range(len(pages))) and len(pages) > 3
    assert all(a["last_id"] < b["first_id"] for a, b in zip(pages, pages[1:]))
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("id").distinct().count() == sum(p["rows_copied"] for p in pages)


def test_repair_of_a_hand_made_archive(spark, tmp_path):
    schema = "id string, v int, archive_date date"
    day, other = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    stored = [("right", 1, day), ("wrong", 0, day), ("moved", 3, other), ("twice", 4, day), ("twice", 4, day), ("purged", 9, day), ("purged", 9, day), ("null", None, day)]
    expected = [("right", 1, day), ("wrong", 2, day), ("moved", 3, day), ("twice", 4, day), ("new", 5, other), ("null", None, day)]
    target = str(tmp_path / "archive")
    spark.createDataFrame(stored, schema).write.partitionBy("archive_date").parquet(target)
    want = spark.createDataFrame(expected, schema)
    found = {r["key"]: r["action"] for r in repair_archive(want, target, "id").collect()}
    assert found == {"wrong": "replaced", "moved": "replaced", "twice": "deduplicated", "new": "added"}
    after = spark.read.schema(schema).parquet(target)
    assert sorted(map(str, after.collect())) == sorted(map(str, want.union(spark.createDataFrame(stored[5:7], schema)).collect()))
    assert repair_archive(want, target, "id").count() == 0


def test_repaired_archives_hold_every_source_row_once(spark, sf001):
    repairs = u.repair_archive(spark, sf001)
    assert {r["action"] for r in repairs.select("action").distinct().collect()} == {"added", "replaced", "deduplicated"}
    assert repairs.groupBy("table", "key").count().where(F.col("count") > 1).count() == 0
