"""Scoring documents for quality from how they are written.

Random Fourier features of the text statistics stand in for a Gaussian
kernel, so a linear model on them draws curved borders. Ridge regression
needs only sums over the labelled rows, which every task makes for its own
part. The scores are then calibrated: isotonic regression turns them into the
share of good documents among labelled ones with such a score, using scores
of rows that the model in question has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import saved
from stowage.llm.text_statistics import STATISTICS, statistics_of
from stowage.sources.tables import read_table

FEATURES = 128
# Distance, in standard deviations, over which the kernel falls off.
KERNEL_WIDTH = 4.0
RIDGE = 0.01
# Documents are dealt into so many folds by their id; fold 0 is never learnt from.
FOLDS = 5
MIN_SCORE = 0.3
# Raw scores are sorted into bins of this width for calibration.
BIN = 0.001


def fold_of(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


@dataclass
class FourierFeatures:
    """Cosines at random frequencies of standardized statistics, and a constant."""

    mean: np.ndarray
    spread: np.ndarray

    def __post_init__(self) -> None:
        draw = np.random.default_rng(11)
        self.frequencies = draw.normal(size=(len(self.mean), FEATURES)) / KERNEL_WIDTH
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)

    def of(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.spread, -5, 5)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])


@dataclass
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    # Calibration: raw scores and the share of good documents at each.
    raw: np.ndarray
    share: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1. Where the calibrated share is level, the raw score still decides the order."""
        raw = self.features.of(statistics) @ self.weights
        return 0.999 * np.interp(raw, self.raw, self.share) + 0.001 * np.clip(raw, 0, 1)


def _matrix(batch: pa.RecordBatch, name: str = "statistics") -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def _standardized(described: DataFrame) -> FourierFeatures:
    each = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    row = described.agg(*(F.avg(c) for c in each), *(F.stddev_pop(c) for c in each)).first()
    values = np.array([v or 0.0 for v in row])
    mean, spread = np.split(values, 2)
    return FourierFeatures(mean, np.where(spread > 1e-9, spread, 1.0))


def _normal_equations(labelled: DataFrame, features: FourierFeatures) -> dict[int, np.ndarray]:
    """For each fold, the sums over its rows of all products of features, and of features and label."""
    size = FEATURES + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            z = np.hstack([features.of(_matrix(batch)), batch.column("label").to_numpy()[:, None]])
            folds = batch.column("fold").to_numpy()
            for fold in np.unique(folds):
                part = z[folds == fold]
                total[int(fold)] = total.get(int(fold), 0) + part.T @ part
        upper = np.flatnonzero(np.triu(np.ones((size, size))))
        for fold, products in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(upper), fold, np.int64)), pa.array(upper), pa.array(products.ravel()[upper])],
                names=["fold", "cell", "value"],
            )

    cells = labelled.mapInArrow(sums, "fold long, cell long, value double").groupBy("fold", "cell").agg(F.sum("value").alias("value"))
    out: dict[int, np.ndarray] = {}
    for row in cells.collect():  # one row per fold and pair of features, however many documents
        products = out.setdefault(row["fold"], np.zeros((size, size)))
        i, j = divmod(row["cell"], size)
        products[i, j] = products[j, i] = row["value"]
    return out


def _ridge(products: np.ndarray) -> np.ndarray:
    return np.linalg.solve(products[:-1, :-1] + RIDGE * np.eye(len(products) - 1), products[:-1, -1])


def isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps that fit ``good / n`` best over sorted ``x``: their mean x and height."""
    steps: list[list[float]] = []
    for at, g, c in zip(x, good, n, strict=True):
        steps.append([at * c, g, c])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    return np.array([s[0] / s[2] for s in steps]), np.array([s[1] / s[2] for s in steps])


def fit_quality(described: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) on ``described`` (``doc_id``, ``statistics``).

    Uses every labelled row outside fold 0; a document with several labels
    counts with their mean. ``None`` if there is no such row.
    """
    labels = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.avg("label").alias("label"))
    labelled = saved(
        described.join(labels, "doc_id").withColumn("fold", fold_of(F.col("doc_id"))).where("fold != 0").select("statistics", "label", "fold"),
        "labelled-statistics",
    )
    features = _standardized(described)
    sums = _normal_equations(labelled, features)
    if not sums:
        return None
    total = sum(sums.values())
    unseen = {fold: _ridge(total - part) for fold, part in sums.items()}

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z, folds = features.of(_matrix(batch)), batch.column("fold").to_numpy()
            raw = np.zeros(len(z))
            for fold, weights in unseen.items():
                raw[folds == fold] = z[folds == fold] @ weights
            bins = np.round(np.clip(raw, -1, 2) / BIN).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label")], names=["bin", "label"])

    bins = labelled.mapInArrow(raw_scores, "bin long, label double").groupBy("bin")
    rows = bins.agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()  # at most 3 / BIN rows
    at, good, n = (np.array([r[c] for r in rows], dtype=float) for c in ("bin", "good", "n"))
    return QualityModel(features, _ridge(total), *isotonic(at * BIN, good, n))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``label`` (1: good). Scores run from 0 to 1,
    higher for better documents; ``predicted`` is 1 from :data:`MIN_SCORE` on.
    ``held_out`` marks documents whose labels are never learnt from. Only the
    text counts: NULL and empty texts score like each other, repeated rows alike, and
    further columns are ignored. An empty table gives no rows. Without
    any label to learn from, every score is 0.5.
    """
    described = saved(docs.select(F.col(doc_id).alias("doc_id"), statistics_of(F.col(text)).alias("statistics")), "text-statistics")
    model = fit_quality(described, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5) if model is None else model.score(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    id_type = described.schema["doc_id"].dataType.simpleString()
    scored = described.mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all rows of ``documents``, learnt from ``labels.quality``."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    return score_quality(read_table(spark, tables_dir, "documents"), labels)
