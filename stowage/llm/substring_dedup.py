"""Removing long passages that earlier documents already hold.

Word k-mers are the edges of a de Bruijn graph. Keeping every edge of a large
corpus is not needed: in each stretch of :data:`WINDOW` words the k-mer with
the least hash is selected, which picks the same one wherever the stretch
occurs, and successive selected k-mers overlap. K-mers of several documents
are joined with the place where they occur first. Where the next k-mers of a
document go on at the same distance from the same source, nothing branches
and they are compacted into one path: the coordinates prove that the whole
path is a copy. Only windows at the ends of paths, where copies part, are
looked up one by one.

Hashes have 64 bits; a path rests on two or more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.common import saved
from stowage.sources.tables import read_table

# Passages of so many words count. A k-mer and the selection together span it.
WINDOW = 50
KMER = WINDOW // 2 + 1
SELECT = WINDOW - KMER + 1

_FACTOR = 0x9E3779B97F4A7C15
_VOCABULARY = 500_000


class _Hashes(dict):
    """Word hashes, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _VOCABULARY:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class _Rolling:
    """Hashes of all windows of a list of words, from running sums of powers."""

    def __init__(self) -> None:
        self.words = _Hashes()
        self.powers = self.inverses = np.ones(1, np.uint64)

    def windows(self, words: list[bytes], *sizes: int) -> list[np.ndarray]:
        n = len(words)
        if len(self.powers) < n:
            steps = np.full(2 * n, _FACTOR, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_FACTOR, -1, 1 << 64)
            self.inverses = np.cumprod(steps, dtype=np.uint64)
        codes = np.fromiter(map(self.words.__getitem__, words), np.uint64, n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[:n], dtype=np.uint64)])
        out = []
        for size in sizes:
            hashes = (sums[size:] - sums[: n - size + 1]) * self.inverses[: n - size + 1]
            hashes ^= hashes >> np.uint64(32)
            out.append(hashes * np.uint64(_FACTOR))
        return out


def selected_kmers(hashes: np.ndarray) -> np.ndarray:
    """Positions of the least hash in every run of :data:`SELECT` successive ones."""
    runs = np.lib.stride_tricks.sliding_window_view(hashes, SELECT)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _place(variant: int, positions: np.ndarray) -> np.ndarray:
    """Row and word position in one number: documents that share an id are told apart by ``variant``."""
    return (np.int64(variant) << np.int64(32)) | positions.astype(np.int64)


def _emit(found: Callable[[_Rolling, dict], tuple[np.ndarray, np.ndarray] | None]):
    """An Arrow task that turns each document into rows of ``hash``, ``doc_id`` and ``place``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = _Rolling()
        for batch in batches:
            rows, held = [], 0
            for i in range(batch.num_rows):
                doc = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                if (out := found(rolling, doc)) is not None:
                    hashes, positions = out
                    rows.append((hashes.view(np.int64), np.full(len(hashes), doc["doc_id"], np.int64), _place(doc["variant"], positions)))
                    held += len(hashes)
                if held > 500_000 or rows and i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["hash", "doc_id", "place"]
                    )
                    rows, held = [], 0

    return task


_PLACES = "hash long, doc_id long, place long"


def _kmers(rolling: _Rolling, doc: dict) -> tuple[np.ndarray, np.ndarray] | None:
    words = _split(doc["text"])
    if len(words) < WINDOW:
        return None
    (hashes,) = rolling.windows(words, KMER)
    at = selected_kmers(hashes)
    return hashes[at], at


def _copied(doc_id: int, paths: list[dict], n: int) -> np.ndarray:
    """Windows (by first word) that lie inside a path copied from an earlier document."""
    inside = np.zeros(n, dtype=bool)
    for p in paths:
        if p["source"] < doc_id:
            inside[p["start"] : max(p["start"], p["last"] + KMER - WINDOW + 1)] = True
    return inside


def _open_windows(rolling: _Rolling, doc: dict) -> tuple[np.ndarray, np.ndarray] | None:
    """Windows that hold a repeated k-mer but that no path settles."""
    words = _split(doc["text"])
    n = len(words) - WINDOW + 1
    near = np.zeros(n, dtype=bool)
    for p in doc["paths"]:
        near[max(0, p["start"] - SELECT + 1) : p["last"] + 1] = True
    at = np.flatnonzero(near & ~_copied(doc["doc_id"], doc["paths"], n))
    (hashes,) = rolling.windows(words, WINDOW)
    return hashes[at], at


def repeated_paths(texts: DataFrame) -> DataFrame:
    """Compacted paths: ``doc_id``, ``variant``, ``start`` and ``last`` (first and last k-mer), ``source``.

    A path is a run of overlapping k-mers whose first occurrences follow each
    other in one document, ``source``, just as they do here.
    """
    kmers = saved(texts.mapInArrow(_emit(_kmers), _PLACES), "kmers")
    first = F.min(F.struct("doc_id", "place")).alias("first")
    sources = kmers.groupBy("hash").agg(first, F.max("doc_id").alias("last_doc")).where("first.doc_id < last_doc")
    # Written first: Spark splits the rows of a k-mer that very many documents hold only in a join of plain tables.
    sources = saved(sources.select("hash", "first"), "kmer-sources")
    low = F.lit((1 << 32) - 1)
    edges = kmers.join(sources, "hash").select(
        "doc_id",
        F.shiftright("place", 32).alias("variant"),
        F.col("place").bitwiseAND(low).alias("at"),
        F.col("first.doc_id").alias("source"),
        (F.col("first.place") - F.col("place").bitwiseAND(low)).alias("distance"),
    )
    document = Window.partitionBy("doc_id", "variant").orderBy("at")
    goes_on = (
        (F.lag("source").over(document) == F.col("source"))
        & (F.lag("distance").over(document) == F.col("distance"))
        & (F.col("at") - F.lag("at").over(document) < KMER)
    )
    numbered = edges.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("path", F.sum("starts").over(document))
    return numbered.groupBy("doc_id", "variant", "path").agg(
        F.min("at").alias("start"), F.max("at").alias("last"), F.first("source").alias("source")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words of copied windows."""
    for batch in batches:
        kept, counts, removed = [], [], []
        for doc_id, text, paths, found in zip(*(c.to_pylist() for c in batch.columns[-4:]), strict=True):
            words = _split(text)
            n = len(words)
            if paths or found:
                windows = _copied(doc_id, paths or [], max(n - WINDOW + 1, 0))
                windows[found or []] = True
                starts = np.flatnonzero(windows)
                change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
                gone = np.cumsum(change)[:n] > 0
                words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            kept.append(b" ".join(words).decode())
            counts.append(n)
            removed.append(n - len(words))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-4], pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=[*batch.schema.names[:-4], "kept", "n_words", "n_removed"],
        )


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``kept`` (the text left), ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space. A word goes if it lies in a
    window of :data:`WINDOW` words that also occurs in a document with a
    smaller id; all windows are judged on the input. Kept words are joined by
    one space. Rows that share an id don't count as copies of each other; rows
    with a NULL id keep all their words; NULL and empty texts have none. Ids
    are integers.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.xxhash64(F.col(text)).bitwiseAND(F.lit((1 << 31) - 1)).alias("variant"),
        F.col(text).alias("text"),
    )
    named = texts.where("doc_id IS NOT NULL")
    row = ["doc_id", "variant"]
    paths = saved(
        repeated_paths(named).groupBy(*row).agg(F.collect_list(F.struct("start", "last", "source")).alias("paths")), "paths"
    )
    windows = saved(texts.join(paths, row).mapInArrow(_emit(_open_windows), _PLACES), "open-windows")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    firsts = saved(firsts.select("hash", "first_doc"), "window-sources")  # as in repeated_paths
    found = (
        windows.join(firsts, "hash")
        .where(F.col("doc_id") > F.col("first_doc"))
        .groupBy("doc_id", F.shiftright("place", 32).alias("variant"))
        .agg(F.collect_list(F.col("place").bitwiseAND(F.lit((1 << 32) - 1))).alias("found"))
    )
    known = saved(paths.join(found, row, "full"), "repeats")
    joined = texts.join(known, row, "left").select(F.col("doc_id").alias("id"), "doc_id", "text", "paths", "found")
    out = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("kept", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    return joined.mapInArrow(_cut, out).withColumnRenamed("id", "doc_id")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the hash of what is left of every row of ``documents``."""
    cut = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
