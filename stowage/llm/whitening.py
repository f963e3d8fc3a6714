"""Whitening of embeddings: uncorrelated components of unit variance.

Two passes over the different vectors give their mean and, from centred
values, their scatter; every task adds up its own part. The scatter is one
small matrix, however many vectors there are. Pivoted Cholesky splits it into
a triangular factor times its transpose, and one-sided Jacobi rotations make
the factor's columns orthogonal. The columns then are the eigenvectors, and
their squared lengths the eigenvalues, both as exact as the factor itself:
the rotations never square it again.

Vectors are rounded down to multiples of 1/256 first, so sums are exact and
the result doesn't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import saved
from stowage.sources.tables import read_table

SCALE = 256
COMPONENTS = 4


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``g`` with ``g @ g.T`` equal to ``a``, positive semidefinite; a column per rank, largest pivots first."""
    rest, columns = np.array(a, dtype=float), []
    least = len(a) * np.finfo(float).eps * max(np.diag(a).max(initial=0.0), 0.0)
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        # What is split off is exactly zero from now on, which makes the factor triangular.
        rest[pivot], rest[:, pivot] = 0.0, 0.0
    return np.array(columns).T.reshape(len(a), len(columns))


def one_sided_jacobi(g: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``g @ g.T``, falling, and its unit eigenvectors as columns.

    Pairs of columns are rotated until all are orthogonal; each round rotates
    disjoint pairs at once. Each eigenvector's largest entry is positive.
    """
    columns = np.hstack([g, np.zeros((len(g), g.shape[1] % 2))])
    order = np.arange(columns.shape[1])
    half, turned = len(order) // 2, len(order) > 0
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            left, right = columns[:, p], columns[:, q]
            a, b, c = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            skewed = np.abs(c) > 4 * np.finfo(float).eps * np.sqrt(a * b)
            if skewed.any():
                turned = True
                zeta = (b - a) / (2 * np.where(skewed, c, 1.0))
                tangent = np.where(skewed, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.sqrt(1 + zeta**2)), 0.0)
                cosine = 1 / np.sqrt(1 + tangent**2)
                sine = cosine * tangent
                columns[:, p], columns[:, q] = cosine * left - sine * right, sine * left + cosine * right
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    lengths = np.sqrt((columns**2).sum(0))
    falling = np.argsort(-lengths, kind="stable")[: g.shape[1]]
    vectors = columns[:, falling] / lengths[falling]
    largest = vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])] if len(falling) else np.ones(0)
    return lengths[falling] ** 2, vectors * np.sign(largest)


@dataclass
class Whitening:
    """Number and sums of the vectors fitted, and the first components of their covariance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def of(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors, a column each."""
        return (x - np.array([s / self.n for s in self.sums])) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per vector, the exact sum over its dimensions of ``(n * x - sum)`` squared."""
        largest = self.n * int(np.abs(x).max()) + max(map(abs, self.sums))
        exact = np.int64 if len(self.sums) * largest**2 < 1 << 63 else object  # Python's integers have no limit
        return ((self.n * x.astype(exact) - np.array(self.sums, dtype=exact)) ** 2).sum(1).tolist()


def integer_vector(vector: Column) -> Column:
    """``vector`` in units of 1/256, rounded down; NULL if it is empty or holds a NULL, NaN or infinite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _products(vectors: DataFrame, size: int, centred) -> np.ndarray:
    """Sum over all vectors ``x`` of the products of all pairs of entries of ``centred(x)``, which has ``size``."""
    upper = np.flatnonzero(np.triu(np.ones((size, size))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                z = centred(_matrix(batch.column(0)))
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(upper), pa.array(total.ravel()[upper])], names=["cell", "value"])

    out = np.zeros((size, size))
    for cell, value in vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        i, j = divmod(cell, size)
        out[i, j] = out[j, i] = value
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the rows of ``vectors``, a column of integer vectors of one length. ``None`` if there are no rows.

    The result has fewer ``components`` if the vectors vary in fewer directions.
    """
    name = vectors.columns[0]
    entries = vectors.select(F.posexplode(name).alias("at", "x")).groupBy("at")
    rows = entries.agg(F.sum(F.col("x").cast("decimal(28,0)")).alias("s"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    if not rows:
        return None
    n, sums = rows[0]["n"], [int(r["s"]) for r in rows]
    mean = np.array([s / n for s in sums])
    covariance = _products(vectors, len(sums), lambda x: x - mean) / n
    values, directions = one_sided_jacobi(pivoted_cholesky(covariance))
    return Whitening(n, sums, values[:components], directions[:, :components], float(np.trace(covariance)))


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of the vectors of ``rows``, one row per row and component.

    Fitted to each different vector once, however many rows hold it. Columns:
    ``key``, ``component`` (from 1), ``n`` (vectors fitted), ``deviation`` (exact
    squared distance from the mean, times ``n`` squared), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (how far the covariance of the
    fitted vectors' components is from the identity, at most).

    Left out are rows whose vector is NULL, empty or has a NULL or non-finite
    entry, and vectors of another length than most have. Repeated rows give
    repeated results. Vectors that don't vary at all have no components, so no rows.
    Entries may be as large as a million million; further columns are ignored.
    """
    kept = saved(rows.select(F.col(key).alias("key"), integer_vector(F.col(vector)).alias("x")).where("x IS NOT NULL"), "integer-vectors")
    different = saved(kept.select("x").distinct(), "different-vectors")
    sizes = different.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    different, kept = different.where(F.size("x") == size), kept.where(F.size("x") == size)
    fit = fit_whitening(different, components)
    shown = 0 if fit is None else len(fit.values)
    error = float(np.abs(_products(different, shown, fit.of) / fit.n - np.eye(shown)).max()) if shown else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (shown and batch.num_rows):
                continue
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), shown)
            deviations = pa.array([Decimal(d) for d in fit.deviations(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                    deviations.take(pa.array(each)),
                    pa.array(fit.of(x).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, len(x))),
                ],
                names=["key", "component", "deviation", "whitened", "explained"],
            )

    key_type = kept.schema["key"].dataType.simpleString()
    out = kept.mapInArrow(apply, f"key {key_type}, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select(
        F.col("key").alias(key),
        "component",
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of all rows of ``embeddings``. A deviation beyond 64 bits is NULL."""
    whitened = whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
