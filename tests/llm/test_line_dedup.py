import hashlib
import os

from pyspark.sql import functions as F

from stowage.llm import line_dedup
from stowage.llm.common import saved
from stowage.llm.line_dedup import LineRuns, drop_repeated_lines
from stowage.session import checkpoint_root
from tests.llm.rows import documents, frame, ordered

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def expected(rows):
    first = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or first.get(key(x), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def test_lines_go_but_in_their_first_document(spark):
    line = "A line that many documents share"
    rows = documents() + [(1000 + i, f"{line}\nown line number {i}\n  {line.upper()}\t\nÀ short", "xx", "s", 0) for i in range(30)]
    rows += [(2000, "ÀÉ ACCENTED CAPITALS", "xx", "s", 0), (2001, "àé accented capitals", "xx", "s", 0), (2002, "ÀÉ accented capitals", "xx", "s", 0)]
    out = drop_repeated_lines(frame(spark, rows), n_lines="lines", n_dropped="dropped")
    got = out.select("doc_id", "lines", "dropped", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert ordered(got) == ordered(expected(rows))


def test_rows_of_a_common_line_stay_in_the_tasks_that_read_them(spark, monkeypatch):
    written = []
    monkeypatch.setattr(line_dedup, "saved", lambda df, label: written.append(df) or saved(df, label))
    docs = frame(spark, [(i, "A line that all documents share", "xx", "s", 0) for i in range(30)])
    drop_repeated_lines(docs, batches=1)
    assert written[0].select(F.spark_partition_id()).distinct().count() == 3


def test_batches_and_merged_runs_make_no_difference(spark):
    docs = frame(spark, documents(3))
    one, many = (drop_repeated_lines(docs, batches=n).select("doc_id", "text").collect() for n in (1, 7))
    assert ordered(one) == ordered(many)


def test_runs_are_merged_level_by_level(spark):
    runs = LineRuns(spark, 300_000, fan_in=2)
    for batch in range(5):
        lines = spark.createDataFrame([(k, 0, batch) for k in (batch, batch + 1)], "h1 long, h2 long, doc_id long")
        later = runs.add(lines)
        assert [r["h1"] for r in later.collect()] == ([batch] if batch else [])
    assert sum(map(len, runs.levels)) < 5
    folder = spark.catalog.getDatabase(runs.database).locationUri
    assert f"{checkpoint_root(spark)}/" in folder
    files = spark.table(runs.levels[0][0] if runs.levels[0] else runs.levels[1][0]).inputFiles()
    assert files and all(checkpoint_root(spark).partition(":")[2] in f for f in files)
    runs.drop()
    assert runs.levels == [] and not spark.catalog.databaseExists(runs.database)
    assert not os.path.exists(folder.partition(":")[2])


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark, documents()).withColumnsRenamed({"lang": "dropped_lines", "source": "text_hash"})
    assert drop_repeated_lines(docs).columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0
