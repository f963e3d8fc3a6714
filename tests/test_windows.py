"""Windows, buckets, batches and pages against their SQL statements."""

from __future__ import annotations

import pytest

from stowage.runbook import windows as w
from tests.conftest import assert_same, duck

CASES = [
    (w.hourly_buckets, w.HOURLY_BUCKETS_SQL),
    (w.stepped_buckets, w.STEPPED_BUCKETS_SQL),
    (w.equal_width_buckets, w.EQUAL_WIDTH_BUCKETS_SQL),
    (w.adaptive_time_buckets, w.ADAPTIVE_TIME_BUCKETS_SQL),
    (w.key_batches, w.KEY_BATCHES_SQL),
    (w.page_rows, w.PAGE_ROWS_SQL),
    (w.resume_from_offset, w.RESUME_FROM_OFFSET_SQL),
    (w.preview_rows, w.PREVIEW_ROWS_SQL),
    (w.pending_windows, w.PENDING_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
