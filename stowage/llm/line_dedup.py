"""Removing lines that earlier documents already hold.

Line keys seen so far live in levelled sorted runs: tables of key hashes,
bucketed and sorted so that a merge join reads them without a shuffle. A new
batch of documents anti-joins its keys against the runs; the keys that are
left are new, and become a run of their own. When a level holds
:data:`FAN_IN` runs, they are merged into one run of the next level, so a
batch meets few runs however many came before.

Batches arrive in ascending order of document id, so a key's first holder is
the document with the smallest id. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import SPACES, ascii_lower, free_name, let, saved
from stowage.session import work_dir
from stowage.sources.tables import read_table

MIN_KEY_CHARS = 10
BATCHES = 4
FAN_IN = 2
# Keys for which a run gets another bucket, up to the session's shuffle partitions.
BUCKET_KEYS = 100_000

_KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A to Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


class LineRuns:
    """The keys of all lines seen so far, each with the document that holds it first.

    Runs are tables of a database of their own in the shared working folder.
    """

    def __init__(self, spark: SparkSession, keys: int, fan_in: int = FAN_IN):
        """``keys``: about how many keys all batches bring."""
        self.spark = spark
        self.fan_in = fan_in
        self.buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + keys // BUCKET_KEYS)
        self.levels: list[list[str]] = []
        self.database = f"line_runs_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{work_dir(spark, 'line-runs')}'")

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of lines (``h1``, ``h2``, ``doc_id``); return those that are not their key's first.

        Every id of the batch must be larger than those of earlier batches.
        Keys are reduced to one row in each task before they are shuffled, so
        a line that many documents share costs no more than another.
        """
        self._compact()
        new = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("first_doc"))
        for run in self._runs():
            new = new.join(self.spark.table(run).hint("merge"), _KEY, "left_anti")
        run = self.spark.table(self._write(new, 0)).withColumnRenamed("first_doc", "doc_id")
        return lines.join(run, [*_KEY, "doc_id"], "left_anti")

    def drop(self) -> None:
        """Delete the runs and their database."""
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")
        self.levels = []

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _write(self, keys: DataFrame, level: int) -> str:
        run = f"{self.database}.run_{uuid.uuid4().hex}"
        # A task for each bucket: a run has one sorted file per bucket.
        keys.repartition(self.buckets, *_KEY).write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY).saveAsTable(run)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        return run

    def _compact(self) -> None:
        """Merge the runs of every full level into one run of the next. Their keys are disjoint."""
        level = 0
        while level < len(self.levels):
            full = self.levels[level]
            if len(full) >= self.fan_in:
                merged = self.spark.table(full[0])
                for run in full[1:]:
                    merged = merged.unionByName(self.spark.table(run))
                self._write(merged, level + 1)
                self.levels[level] = []
                for run in full:
                    self.spark.sql(f"DROP TABLE {run}")
            level += 1


def _keyed_lines(docs: DataFrame, doc_id: str, text: str, batches: int) -> DataFrame:
    """The lines long enough to count, as ``doc_id``, ``text_hash``, ``pos``, key hashes and ``batch``."""
    bounds = docs.agg(
        F.percentile_approx(doc_id, [i / batches for i in range(1, batches)] or [1.0]).alias("at")
    ).first()["at"]
    batch = sum(((F.col("doc_id") > at).cast("int") for at in sorted(set(bounds or []))), F.lit(0))
    lines = (
        docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
        .select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64(F.col(text)).alias("text_hash"),
            F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"),
        )
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= MIN_KEY_CHARS)
    )
    # Two hashes with different seeds: 128 bits tell any number of lines apart.
    return lines.select(
        "doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), batch.alias("batch")
    )


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Positions of the lines to drop: ``doc_id``, ``text_hash`` (of the text they stand in), ``dropped`` (array)."""
    lines = saved(_keyed_lines(docs, doc_id, text, batches), "line-keys")
    runs = LineRuns(docs.sparkSession, lines.count())
    found = None
    try:
        for batch in range(batches):
            later = saved(runs.add(lines.where(F.col("batch") == batch)), "repeated-lines")
            found = later if found is None else found.unionByName(later)
    finally:
        runs.drop()
    return found.groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n_lines: str | None = None,
    n_dropped: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """``docs`` with ``text`` less every line that a document with a smaller id already holds.

    Lines are equal when their keys are (:func:`line_key`); keys under
    :data:`MIN_KEY_CHARS` characters never count. The document with the
    smallest id keeps all its lines, repeats within it included. Kept lines
    are joined by a line feed; a text may end up empty. Rows with the same id
    count as one document. Rows with a NULL id or text stay as they are.
    ``n_lines`` and ``n_dropped`` name columns to add: lines before dropping
    and lines dropped (a NULL or empty text is one empty line).
    """
    key, text_hash, gone = (free_name(docs, x) for x in ("dropped_doc", "dropped_text_hash", "dropped_lines"))
    drops = repeated_lines(docs, doc_id, text, batches).select(
        F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash), F.col("dropped").alias(gone)
    )
    joined = docs.join(drops, (F.col(doc_id) == F.col(key)) & (F.xxhash64(F.col(text)) == F.col(text_hash)), "left")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    kept = F.when(F.col(gone).isNull(), F.col(text)).otherwise(
        let(
            lines,
            lambda x: F.array_join(
                F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col(gone)), lambda i: F.get(x, i)), "\n"
            ),
        )
    )
    columns = [kept.alias(c) if c == text else F.col(c) for c in docs.columns]
    if n_lines:
        columns.append(F.size(lines).cast("long").alias(n_lines))
    if n_dropped:
        columns.append(F.coalesce(F.array_size(gone), F.lit(0)).cast("long").alias(n_dropped))
    return joined.select(*columns)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the hash of what is left of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, n_lines="n_lines", n_dropped="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
