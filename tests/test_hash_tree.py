"""Comparison by hashes against the comparison of all rows; as-of joins against a search of all versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators.asof import current_version
from stowage.operators.hash_tree import compare_by_hash_tree, suspect_keys
from stowage.operators.reconcile import FieldPair, compare_rows
from stowage.runbook.reconcile import RECONCILE_CHILD_ROWS_SQL, reconcile_by_hash_tree
from tests.conftest import assert_same, duck, spark_rows

def fields():
    return [FieldPair(c, F.col(c), F.col(c), t) for c, t in (("a", T.StringType()), ("b", T.StringType()), ("n", T.DoubleType()))]


def test_same_findings_as_comparing_all_rows(spark, sf01):
    assert assert_same(reconcile_by_hash_tree(spark, sf01), duck(sf01), RECONCILE_CHILD_ROWS_SQL) > 0


def sides(spark, damage):
    """Made-up rows, and a copy of them with ``damage`` done to some."""
    day = dt.date(2024, 1, 1)
    rows = [(f"k{i}", day + dt.timedelta(i % 20), f"a{i}" if i % 7 else None, None if i % 5 else "b", float(i % 3)) for i in range(2000)]
    copy = [x for r in rows for x in damage(r)]
    schema = "id string, day date, a string, b string, n double"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)


@pytest.mark.parametrize(
    "damage",
    [
        lambda r: [r],
        lambda r: [] if r[0] == "k7" else [r],
        lambda r: [r, r] if r[0] == "k8" else [r],
        lambda r: [(r[0], r[1], r[3], r[2], r[4])] if r[0] == "k35" else [r],  # a value and a NULL change places
        lambda r: [r, (r[0], r[1] + dt.timedelta(1), "other", *r[3:])] if r[0] == "k9" else [r],  # a copy under another day
        lambda r: [(*r[:4], float("nan") if r[0] == "k1" else r[4])],
    ],
)
def test_single_differences_are_found(spark, damage):
    source, archive = sides(spark, damage)
    got = spark_rows(compare_by_hash_tree(source, archive, "id", fields(), "day"))
    assert sorted(map(str, got)) == sorted(map(str, spark_rows(compare_rows(source, archive, "id", fields()))))
    # One difference makes a few slices suspect, each of less than one row on average.
    assert suspect_keys(source, archive, "id", fields(), "day").count() <= 10


def test_versions_equal_those_of_a_full_search(spark):
    draw = random.Random(1)
    begin = dt.datetime(2024, 1, 1)

    def moment():
        return None if draw.random() < 0.05 else begin + dt.timedelta(minutes=draw.randrange(60))

    keys = ["hot"] * 10 + ["a", "b", "c", None]
    rows = [(i, draw.choice(keys), moment()) for i in range(400)]
    versions = [(draw.choice(keys), moment(), draw.randrange(1000)) for _ in range(150)]
    versions += versions[:9]
    expected = []
    for i, key, time in rows:
        fits = [n for k, t, n in versions if key is not None and k == key and time is not None and t is not None and t <= time]
        expected.append((i, key, time, max(fits, default=None)))
    got = current_version(
        spark.createDataFrame(rows, "id long, key string, time timestamp_ntz").repartition(4), "key", "time",
        spark.createDataFrame(versions, "k string, t timestamp_ntz, number long").repartition(3), "k", "t", "number",
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)
