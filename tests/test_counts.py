"""Counts and count reconciliation against their SQL statements."""

from __future__ import annotations

import pytest

from stowage.runbook import counts as c
from tests.conftest import assert_same, duck

CASES = [
    (c.count_window, c.COUNT_WINDOW_SQL),
    (c.count_join_window, c.COUNT_JOIN_WINDOW_SQL),
    (c.count_hourly_to_daily, c.COUNT_HOURLY_TO_DAILY_SQL),
    (c.count_archive_by_local_day, c.COUNT_ARCHIVE_BY_LOCAL_DAY_SQL),
    (c.count_affected_parents, c.COUNT_AFFECTED_PARENTS_SQL),
    (c.count_archive_by_month, c.COUNT_ARCHIVE_BY_MONTH_SQL),
    (c.reconcile_counts_children, c.RECONCILE_COUNTS_CHILDREN_SQL),
    (c.reconcile_counts_parents, c.RECONCILE_COUNTS_PARENTS_SQL),
    (c.reconcile_counts_own_basis, c.RECONCILE_COUNTS_OWN_BASIS_SQL),
    (c.day_archive_complete, c.DAY_ARCHIVE_COMPLETE_SQL),
    (c.reconcile_counts, c.RECONCILE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
