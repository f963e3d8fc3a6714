"""Operational reports against their SQL statements."""

from __future__ import annotations

import pytest

from stowage.runbook import reports as r
from tests.conftest import assert_same, duck

CASES = [
    (r.retention_schedule, r.RETENTION_SCHEDULE_SQL),
    (r.archive_health, r.ARCHIVE_HEALTH_SQL),
    (r.cross_day_children, r.CROSS_DAY_CHILDREN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
