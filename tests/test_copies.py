"""Archive-writing jobs: read back after the run and compared with SQL statements."""

from __future__ import annotations

import pytest

from stowage.runbook import copies as c
from tests.conftest import assert_same, duck

CASES = [
    (c.backfill_parents, c.BACKFILL_PARENTS_SQL),
    (c.backfill_children, c.BACKFILL_CHILDREN_SQL),
    (c.backfill_family, c.BACKFILL_FAMILY_SQL),
    (c.snapshot_children, c.SNAPSHOT_CHILDREN_SQL),
    (c.archive_aged_day, c.ARCHIVE_AGED_DAY_SQL),
    (c.archive_catch_up, c.ARCHIVE_CATCH_UP_SQL),
    (c.backfill_ledger, c.BACKFILL_LEDGER_SQL),
    (c.backfill_resume, c.BACKFILL_RESUME_SQL),
    (c.append_by_name, c.APPEND_BY_NAME_SQL),
    (c.insert_by_position, c.INSERT_BY_POSITION_SQL),
    (c.replace_window, c.REPLACE_WINDOW_SQL),
    (c.upsert_sink, c.UPSERT_SINK_SQL),
    (c.archive_scan, c.ARCHIVE_SCAN_SQL),
    (c.jdbc_table_scan, c.JDBC_TABLE_SCAN_SQL),
    (c.jdbc_query_scan, c.JDBC_QUERY_SCAN_SQL),
    (c.quarantine_invalid_rows, c.QUARANTINE_INVALID_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
