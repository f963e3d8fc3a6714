"""Selections, projections and joins against their SQL statements."""

from __future__ import annotations

import pytest

from stowage.runbook import selection as s
from tests.conftest import assert_same, duck

CASES = [
    (s.filter_time_range, s.FILTER_TIME_RANGE_SQL),
    (s.filter_zoned_range, s.FILTER_ZONED_RANGE_SQL),
    (s.select_window_keys, s.SELECT_WINDOW_KEYS_SQL),
    (s.filter_key_list, s.FILTER_KEY_LIST_SQL),
    (s.lookup_by_key, s.LOOKUP_BY_KEY_SQL),
    (s.require_not_null, s.REQUIRE_NOT_NULL_SQL),
    (s.filter_age_window, s.FILTER_AGE_WINDOW_SQL),
    (s.filter_closed_day_span, s.FILTER_CLOSED_DAY_SPAN_SQL),
    (s.join_children_by_parent_time, s.JOIN_CHILDREN_BY_PARENT_TIME_SQL),
    (s.project_passthrough, s.PROJECT_PASSTHROUGH_SQL),
    (s.project_rename, s.PROJECT_RENAME_SQL),
    (s.orphan_children, s.ORPHAN_CHILDREN_SQL),
    (s.semi_join_children, s.SEMI_JOIN_CHILDREN_SQL),
    (s.lookup_join, s.LOOKUP_JOIN_SQL),
    (s.anti_join_survivors, s.ANTI_JOIN_SURVIVORS_SQL),
    (s.childless_parents, s.CHILDLESS_PARENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


def test_require_not_null_declares_and_fails(spark, sf01):
    df = s.require_not_null(spark, sf01)
    fields = {f.name: f.nullable for f in df.schema.fields}
    assert fields["id"] is False and fields["create_time"] is False
    from stowage.operators.conform import require_not_null
    from stowage.runbook.common import table

    whole = require_not_null(table(spark, sf01, "task_result"), ["id", "create_time"])
    with pytest.raises(Exception, match="required column create_time"):
        whole.write.format("noop").mode("overwrite").save()
