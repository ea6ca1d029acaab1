"""Embedding whitening against a dense eigen decomposition of the covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import jobs
from cairn.llm.whitening import fit_whitening, whiten


def _grid(vectors):
    return np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000


def _dense(grid):
    apart = grid - grid.mean(0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(grid))
    return values[::-1], directions[:, ::-1]


def test_whitened_rows_match_a_dense_decomposition(spark, tmp_path):
    random = np.random.default_rng(1)
    good = (random.standard_normal((60, 7)) * [9, 5, 4, 3, 2, 1, 0.5]).round(3).tolist()
    good += [good[0]] * 5  # repeated rows
    odd = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [float("nan")], [float("inf")] * 7, [1.0, 2.0]]
    rows = list(enumerate(good + odd))
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    grid = _grid(good)
    values, directions = _dense(grid)
    assert {r.vec_id for r in found} == set(range(len(good))) and len(found) == 7 * len(good)
    assert {r.n for r in found} == {len(good)}
    table = np.zeros((len(good), 7))
    for r in found:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum(int(e) ** 2 for e in len(good) * grid[r.vec_id] - grid.sum(0))
        assert r.identity_error < 1e-9
    expected = (grid - grid.mean(0)) @ directions / np.sqrt(values)
    signs = np.sign((table * expected).sum(0))
    np.testing.assert_allclose(table, expected * signs, atol=1e-8)


def test_equal_variances_and_flat_directions(spark):
    """Four directions of one variance, and one more dimension that never changes."""
    corners = [[float(s * (i == d)) for i in range(4)] + [3.0] for d in range(4) for s in (-1, 1)]
    vectors = spark.createDataFrame([(v,) for v in corners], "embedding array<double>")
    model = fit_whitening(vectors)
    np.testing.assert_allclose(model.variances, [64**2 / 4] * 4)
    np.testing.assert_allclose(model.explained, [0.25] * 4)
    assert model.identity_error < 1e-12 and not np.abs(model.directions[4]).max() > 1e-12


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], "whitening int, embedding array<float>")
    model = fit_whitening(empty)
    assert model.n == 0 and whiten(empty, model).collect() == []
    equal = spark.createDataFrame([(1, [0.5, 2.0])] * 3, "whitening int, embedding array<float>")
    rows = whiten(equal, fit_whitening(equal)).collect()
    assert [(r.whitening.deviation, r.whitening.whitened) for r in rows] == [(0, [])] * 3


def test_a_few_components_of_many_dimensions_and_large_entries(spark):
    random = np.random.default_rng(2)
    rows = (random.standard_normal((300, 40)) * np.r_[50, 30, np.ones(38)]).tolist()
    vectors = spark.createDataFrame([(v,) for v in rows], "v array<double>")
    model = fit_whitening(vectors, components=2, column="v")
    values, directions = _dense(_grid(rows))
    np.testing.assert_allclose(model.variances, values[:2], rtol=1e-12)
    np.testing.assert_allclose(np.abs((model.directions * directions[:, :2]).sum(0)), 1, rtol=1e-12)
    huge = vectors.limit(2).select(F.array(F.lit(1e300), F.lit(0.0)).alias("v")).union(vectors.limit(1).select(F.array(F.lit(0.0), F.lit(0.0))))
    assert whiten(huge, fit_whitening(huge, column="v"), column="v").filter("whitening.deviation > 0").count() == 3
