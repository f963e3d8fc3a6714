import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten
from tests.llm.rows import frame

VECTOR = "vec_id long, embedding array<float>, label int"


def vectors(n=300, d=9):
    """Made-up vectors that vary much more in some directions than in others."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(n, d)) * np.geomspace(1, 0.02, d) @ draw.normal(size=(d, d)) + draw.normal(size=d)
    return x.astype(np.float32).tolist()


def check(rows, got, components=4):
    """Compare with a plain computation over all different vectors."""
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v, _ in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, sums = len(fit), [int(s) for s in fit.astype(object).sum(0)]
    centred = fit - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    found = {}
    for r in got:
        found.setdefault((r["vec_id"], r["deviation"]), {}).setdefault(r["component"], []).append(r)
    assert sum(len(x) for each in found.values() for x in each.values()) == components * len(kept)
    signs = None
    for i, x in kept:
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        each = found[i, deviation]
        assert sorted(each) == list(range(1, components + 1))
        whitened = np.array([each[c][0]["whitened"] for c in sorted(each)])
        expected = (np.array(x) - np.array(sums) / n) @ directions / np.sqrt(values)
        if signs is None:
            signs = np.sign(whitened * expected)
        assert np.allclose(whitened, signs * expected, rtol=1e-7, atol=1e-9)
        assert np.allclose([each[c][0]["explained"] for c in sorted(each)], values / np.trace(covariance), rtol=1e-9)
        assert all(r["n"] == n and r["identity_error"] < 1e-9 for rs in each.values() for r in rs)


def test_components_equal_those_of_a_plain_computation(spark):
    rows = [(i, v, i) for i, v in enumerate(vectors())]
    rows += [(900 + i, rows[0][1], 0) for i in range(200)] + [rows[3], (None, rows[4][1], None)]
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [math.nan], [1.0] * 8 + [-math.inf]]
    table = frame(spark, rows + [(2000 + i, v, 1) for i, v in enumerate(odd)], VECTOR)
    table = table.withColumn("component", F.lit("another column")).withColumn("key", F.lit(1))
    check(rows, whiten(table, "vec_id", "embedding").collect())


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e9 * c for c in v], i) for i, v in enumerate(vectors(50, 5))]
    rows = [(i, np.float32(v).tolist(), x) for i, v, x in rows]
    check(rows, whiten(frame(spark, rows, VECTOR), "vec_id", "embedding").collect())


def test_vectors_that_vary_in_few_directions(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], 0) for i in range(6)] + [(9, [1.0, 2.0], 0)]
    table = frame(spark, rows, VECTOR)
    got = whiten(table, "vec_id", "embedding").collect()
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, 1) for i in range(6)}
    assert got[0]["explained"] == pytest.approx(1)
    assert whiten(table.where("vec_id = 3"), "vec_id", "embedding").count() == 0
    assert whiten(table.limit(0), "vec_id", "embedding").count() == 0


@pytest.mark.parametrize("rank", [0, 1, 4, 7, 30])
def test_factor_and_rotations(rank):
    draw = np.random.default_rng(rank)
    half = draw.normal(size=(30, rank)) * np.geomspace(1, 1e-5, rank)
    a = half @ half.T
    g = pivoted_cholesky(a)
    assert g.shape[1] <= rank and np.allclose(g @ g.T, a, atol=1e-13)
    values, directions = one_sided_jacobi(g)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][: len(values)], atol=1e-13)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(directions * values @ directions.T, a, atol=1e-13)
