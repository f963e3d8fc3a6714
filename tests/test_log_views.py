"""Views kept from the change logs: against SQL, for any split into batches, and after a restart."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from stowage.operators.changelog import log_gaps
from stowage.operators.ranking import with_neighbours
from stowage.runbook import log_views as v
from stowage.spec import CHANGE_SCHEMA, RESULT_CHANGE_SCHEMA
from stowage.streaming import counts
from stowage.streaming.counts import counts_applier, read_counts
from tests.conftest import assert_same, duck

CASES = [
    (v.counts_from_changes, v.COUNTS_FROM_CHANGES_SQL),
    (v.children_with_parent_version, v.CHILDREN_WITH_PARENT_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), duck(sf01), sql) > 0


def test_stored_logs_have_no_gaps(spark, sf001):
    assert v.change_log_gaps(spark, sf001).where("finding != 'image'").count() == 0


EVENT = "is_parent boolean, _seq long, _op string, key string, day date, parent string"


def recount(events):
    """Counts by the last row of each key."""
    last = {}
    for e in events:
        if e[3] is not None and e[1] >= last.get((e[0], e[3]), e)[1]:
            last[e[0], e[3]] = e
    days = {key: e[4] for (is_parent, key), e in last.items() if is_parent and e[2] != "-D"}
    out = Counter(("workflow", d) for d in days.values())
    out.update(("result", days.get(e[5])) for (is_parent, _), e in last.items() if not is_parent and e[2] != "-D")
    return {k: n for k, n in out.items() if k[1] is not None}


def test_counts_equal_a_recount_after_every_batch(spark, tmp_path, monkeypatch):
    """Made-up changes in any order; some batches run twice, as after a failure."""
    monkeypatch.setattr(counts, "FOLD", 3)
    draw = random.Random(7)
    day = dt.date(2024, 1, 1)
    events = []
    for seq in draw.sample(range(1000), 160):
        is_parent, op = draw.random() < 0.4, draw.choice(["+I", "-U", "+U", "+U", "-D"])
        when = None if draw.random() < 0.1 else day + dt.timedelta(draw.randrange(3))
        key = f"{'p' if is_parent else 'c'}{draw.randrange(6 if is_parent else 25)}"
        events.append((is_parent, seq, op, key, when, None) if is_parent else (is_parent, seq, op, key, None, draw.choice(["p0", "p0", "p1", "p2", "p9", None])))
    events += events[:10] + [(True, 5000, "+I", None, day, None)]
    apply, folder, done = counts_applier(str(tmp_path)), str(tmp_path), 0
    assert read_counts(spark, folder).count() == 0
    for number, size in enumerate([60, 1, 40, 30, 40]):
        batch = spark.createDataFrame(events[done : done + size], EVENT)
        for _ in range(1 + number % 2):
            apply(batch, number)
        done += size
        assert {(r["table"], r["day"]): r["row_count"] for r in read_counts(spark, folder).collect()} == recount(events[:done])
    assert done == len(events)


def test_each_kind_of_gap(spark):
    rows = [
        (1, "+I", "a", "x", 1.0), (2, "-U", "a", "x", 1.0), (3, "+U", "a", "y", None), (4, "-D", "a", "y", None), (5, "+I", "a", "z", 0.0),
        (6, "-U", "b", "x", 1.0),
        (7, "+I", "c", "x", float("nan")), (8, "-U", "c", "x", float("nan")), (9, "-D", "c", "x", 1.0),
        (10, "+I", "d", None, -0.0), (11, "-D", "d", None, 0.0), (12, "-D", "d", "x", 0.0),
        (13, "+I", "e", "", 1.0), (14, "-U", "e", None, 1.0),
    ]
    found = log_gaps(spark.createDataFrame(rows, "_seq long, _op string, k string, a string, n double").repartition(3), "k", ["k", "a", "n"])
    assert sorted(map(tuple, found.select("_seq", "finding", "k", "previous_seq").collect())) == [
        (6, "open", "b", None), (6, "order", "b", None), (9, "order", "c", 8), (12, "order", "d", 11), (14, "image", "e", 13), (14, "open", "e", 13),
    ]


def test_gap_check_does_not_store_images(spark, tmp_path, monkeypatch):
    """Made-up changes whose texts are far larger than their keys."""
    draw, moment, size = random.Random(3), dt.datetime(2024, 1, 1), 100_000
    logs = []
    for schema in (CHANGE_SCHEMA, RESULT_CHANGE_SCHEMA):
        rows = [{"_seq": i, "_op": op, "_ts": moment, schema.names[3]: "k", "log": text * 2}
                for text in [draw.randbytes(size // 2).hex()] for i, op in enumerate(["+I", "-U", "-D"])]
        folder = str(tmp_path / schema.names[3])
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(folder)
        logs.append(spark.readStream.schema(schema).parquet(folder))
    work = iter([tmp_path / "work1", tmp_path / "work2"])
    monkeypatch.setattr(v, "scratch", lambda *_: str(next(work)))
    found = v.find_log_gaps(spark, *logs)
    assert sorted(map(tuple, found.collect())) == [("result", 2, "order", "k", 1), ("workflow", 2, "order", "k", 1)]
    stored = [sum(f.stat().st_size for f in (tmp_path / w / "changes").rglob("*.parquet")) for w in ("work1", "work2")]
    assert 0 < max(stored) < size // 2


def test_neighbours_across_tasks(spark):
    """Made-up rows: one group larger than a task's share, small ones, and rows without a group."""
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "m", "m", "m", "m", "m", "z", f"g{i % 40}", None])) for i in range(400)]
    earlier, last = {}, {}
    expected = {}
    for i, g in rows:
        expected[i] = None if g is None else earlier.get(g)
        earlier[g] = last[g] = i
    found = with_neighbours(spark.createDataFrame(rows, "n long, g string"), "n", "g", "before", "is_last", partitions=16).collect()
    assert {r.n: r.before and r.before.n for r in found} == expected and len(found) == len(rows)
    assert {r.n for r in found if r.is_last} == set(last.values())
