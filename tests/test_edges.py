"""Hand-written edge cases and properties, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowage.operators.buckets import adaptive_buckets, count_per_window, equal_width_span, key_batches, pages
from stowage.operators.changelog import deleted_keys, latest_images, materialize, replay_findings
from stowage.operators.ranking import min_before, rank_within
from stowage.operators.selection import in_range
from stowage.spec import CHANGE_SCHEMA

T0 = dt.datetime(2023, 12, 5)
US = dt.timedelta(microseconds=1)


def ntz_rows(spark, times, extra=None):
    rows = [(i, t.isoformat(sep=" ") if t else None) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "k long, s string")
    return df.select("k", F.col("s").cast("timestamp_ntz").alias("t"))


def test_half_open_bounds(spark):
    start, end = T0, T0 + dt.timedelta(hours=1)
    df = ntz_rows(spark, [start, start - US, end, end - US, None])
    kept = sorted(r.k for r in in_range(df, "t", start, end).collect())
    assert kept == [0, 3]


def test_stepped_windows_clamp_last(spark):
    start, end = T0 + dt.timedelta(minutes=8), T0 + dt.timedelta(hours=2, minutes=30)
    df = ntz_rows(spark, [end - US, end, start])
    out = count_per_window(df, "t", start, end, dt.timedelta(hours=1)).orderBy("window_start").collect()
    assert [r.window_end for r in out][-1] == end
    assert len(out) == 3 and sum(r.n for r in out) == 2


def test_equal_width_last_span_absorbs_remainder(spark):
    start, end = T0, T0 + dt.timedelta(microseconds=10)
    df = ntz_rows(spark, [start + US * i for i in range(10)])
    got = [r[0] for r in df.orderBy("k").select(equal_width_span("t", start, end, 3)).collect()]
    assert got == [0, 0, 0, 1, 1, 1, 2, 2, 2, 2]


@pytest.mark.parametrize("n", [0, 199, 200, 201, 401])
def test_key_batches_sizes(spark, n):
    keys = [f"k{i:04d}" for i in range(n)] + (["it's"] if n else [])
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    out = {r.key: r.batch for r in key_batches(df, "key", 200).collect()}
    expected = {k: i // 200 for i, k in enumerate(sorted(keys))}
    assert out == expected


def _brute_buckets(seconds: list[int], lo: int, hi: int, cap: int, min_span: int):
    n = sum(1 for s in seconds if lo <= s < hi)
    if n == 0:
        return []
    if n <= cap or hi - lo <= min_span:
        return [(lo, hi, n)]
    mid = lo + (hi - lo) // 2
    return _brute_buckets(seconds, lo, mid, cap, min_span) + _brute_buckets(seconds, mid, hi, cap, min_span)


@pytest.mark.parametrize("cap", [1, 2, 5, 50])
def test_adaptive_buckets_match_recursion(spark, cap):
    rnd = random.Random(cap)
    base = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    seconds = [base + rnd.randrange(0, 7200) for _ in range(300)] + [base + 729] * 40 + [base + 730] * 40
    times = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s, microseconds=rnd.randrange(10**6)) for s in seconds]
    df = ntz_rows(spark, times)
    got = sorted(
        (int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()),
         int((r.window_end - dt.datetime(1970, 1, 1)).total_seconds()), r.n, r.pages)
        for r in adaptive_buckets(df, "t", T0, T0 + dt.timedelta(hours=2), cap=cap).collect()
    )
    want = []
    for h in range(2):
        for lo, hi, n in _brute_buckets(seconds, base + 3600 * h, base + 3600 * (h + 1), cap, 2):
            want.append((lo, hi, n, -(-n // cap)))
    assert got == sorted(want)
    assert sum(x[2] for x in got) == len(seconds)


@pytest.mark.parametrize("total", [0, 5000, 5001, 12345])
def test_pages_hold_cap(spark, total):
    df = spark.range(total).select(F.format_string("%08d", F.col("id")).alias("id"))
    sizes = {r.page: r["count"] for r in pages(df, "id", 5000).groupBy("page").count().collect()}
    assert sum(sizes.values()) == total
    if total:
        last = max(sizes)
        assert all(sizes[p] == 5000 for p in sizes if p != last) and 0 < sizes[last] <= 5000


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 50)), max_size=60))
def test_rank_within_equals_row_number(spark, rows):
    # the "hot" group gets a share of rows the way one busy key would
    rows = rows + [("hot", 1000 + i) for i in range(40)]
    data = [(g, f"{v:05d}-{i}") for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, o string")
    got = {(r.g, r.o, r["rank"]) for r in rank_within(df, "o", ["g"], partitions=5).collect()}
    want = set()
    for g in {x[0] for x in data}:
        for i, o in enumerate(sorted(o for gg, o in data if gg == g)):
            want.add((g, o, i + 1))
    assert got == want


def test_min_before_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["x", "y", "hot", "hot", "hot"]), i, rnd.randrange(100)) for i in range(200)]
    df = spark.createDataFrame(data, "g string, o long, v long")
    got = {(r.g, r.o): r.m for r in min_before(df, "v", "o", ["g"], "m", descending=True, partitions=6).collect()}
    for g, o, _ in data:
        later = [v for gg, oo, v in data if gg == g and oo > o]
        assert got[(g, o)] == (min(later) if later else None)


def _changes(spark, rows):
    full = []
    for seq, op, key, status in rows:
        rec = {f.name: None for f in CHANGE_SCHEMA.fields}
        rec.update({"_seq": seq, "_op": op, "_ts": dt.datetime(2023, 12, 5, 0, 0, seq), "workflow_id": key, "workflow_status": status})
        full.append(tuple(rec[f.name] for f in CHANGE_SCHEMA.fields))
    return spark.createDataFrame(full, CHANGE_SCHEMA)


def test_changelog_corner_cases(spark):
    log = _changes(spark, [
        (1, "-D", "only_delete", "X"),
        (2, "+I", "k", "NEW"), (3, "-U", "k", "NEW"), (4, "+U", "k", "DONE"),
        (3, "-U", "k", "NEW"),  # replayed row
        (5, "+I", "gone", "NEW"), (6, "-D", "gone", "NEW"),
        (7, "+I", "back", "NEW"), (8, "-D", "back", "NEW"), (9, "+I", "back", "RETRY"),
    ])
    images = {r.workflow_id: (r._seq, r.workflow_status) for r in latest_images(log, "workflow_id").collect()}
    assert images == {"k": (4, "DONE"), "gone": (5, "NEW"), "back": (9, "RETRY")}
    state = {r.workflow_id for r in materialize(log, "workflow_id").collect()}
    assert state == {"k", "back"}
    deleted = {r.workflow_id: r.workflow_status for r in deleted_keys(log, "workflow_id", "workflow_status").collect()}
    assert deleted == {"only_delete": None, "gone": "NEW"}


def test_replay_findings(spark):
    log = _changes(spark, [(1, "+I", "a", "N"), (3, "+U", "a", "D"), (2, "-U", "a", "N"), (1, "+I", "a", "N"), (4, "+I", "b", "N")])
    with_pos = log.withColumn("_pos", F.monotonically_increasing_id())
    found = sorted((r._seq, r.finding, r.copies) for r in replay_findings(with_pos.coalesce(1), "workflow_id", "_pos").collect())
    assert found == [(1, "replayed", 2), (2, "late", 1)]


def test_envelope_to_changelog(spark):
    from stowage.operators.changelog import envelope_to_changelog

    schema = "seq long, op string, before struct<k:string,v:string>, after struct<k:string,v:string>"
    events = spark.createDataFrame([
        (1, "r", None, ("a", "1")),
        (2, "c", None, ("b", "1")),
        (3, "u", ("a", "1"), ("a", "2")),
        (4, "d", ("b", "1"), None),
    ], schema)
    rows = sorted(tuple(r) for r in envelope_to_changelog(events, "seq").collect())
    assert rows == [(1, "+I", "a", "1"), (2, "+I", "b", "1"), (3, "+U", "a", "2"), (3, "-U", "a", "1"), (4, "-D", "b", "1")]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "hot"]), st.sampled_from(["+I", "-U", "+U", "-D"])),
             min_size=1, max_size=25),
    st.lists(st.integers(0, 25), max_size=3),
    st.randoms(use_true_random=False),
)
def test_merge_is_the_same_for_any_split_order_and_replay(spark, tmp_path_factory, ops, cuts, rnd):
    from stowage.sources.archive import merge_latest
    from stowage.sources.tables import read_partitioned
    from stowage.streaming.cdc import mirror_rows, mirror_schema
    from stowage.spec import WORKFLOW

    # synthetic change rows: _seq is the log position; a batch may arrive late or twice
    log = _changes(spark, [(i + 1, op, key, f"s{i}") for i, (key, op) in enumerate(ops)])
    rows = log.collect()
    bounds = sorted({0, len(rows), *[c for c in cuts if c < len(rows)]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    rnd.shuffle(batches)
    batches.append(batches[0])
    target = str(tmp_path_factory.mktemp("merge") / "t")
    schema = mirror_schema(WORKFLOW)
    for b in batches:
        merge_latest(mirror_rows(spark.createDataFrame(b, CHANGE_SCHEMA), WORKFLOW), target, "workflow_id", "_seq", schema, "_b", 4)
    stored = read_partitioned(spark, target)
    got = {(r.workflow_id, r._seq, r.workflow_status) for r in stored.collect()} if stored is not None else set()
    want = {(r.workflow_id, r._seq, r.workflow_status) for r in latest_images(log, "workflow_id").collect()}
    assert got == want


def test_ranking_offsets_are_broadcast_not_shuffled_with_the_rows(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"))
    ranked = rank_within(df, "o", ["g"])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    got = {(r.g, r.o): r["rank"] for r in ranked.collect()}
    assert all(got[(g, o)] == o // 3 + 1 for g, o in got)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["+I", "-U", "+U", "-D"])), min_size=1, max_size=20),
    st.dictionaries(st.sampled_from(["a", "b", "c", "z"]), st.integers(0, 25), max_size=4),
    st.integers(0, 3),
)
def test_mirror_lag_matches_brute_force(spark, log, held, replays):
    from stowage.spec import WORKFLOW
    from stowage.streaming.cdc import mirror_lag

    base = dt.datetime(2023, 12, 5, 23, 10)
    rows = []
    for i, (key, op) in enumerate(log):
        rec = {f.name: None for f in CHANGE_SCHEMA.fields}
        rec.update({"_seq": i + 1, "_op": op, "_ts": base + dt.timedelta(minutes=17 * i), "workflow_id": key})
        rows.append(tuple(rec[f.name] for f in CHANGE_SCHEMA.fields))
    rows += rows[:replays]  # replayed deliveries repeat whole rows
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    mirror = spark.createDataFrame([(k, s) for k, s in held.items()], "workflow_id string, _seq long")

    expected = {}
    for i, (key, op) in enumerate(log):
        hour = (base + dt.timedelta(minutes=17 * i)).replace(minute=0, second=0, microsecond=0)
        counts = expected.setdefault(hour, [0, 0, 0])
        if op not in ("+I", "+U"):
            counts[2] += 1
        elif held.get(key, -1) >= i + 1:
            counts[0] += 1
        else:
            counts[1] += 1
    got = {r.hour_start: [r.applied, r.pending, r.skipped] for r in mirror_lag(changes, mirror, WORKFLOW).collect()}
    assert got == expected
