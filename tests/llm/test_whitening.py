"""Whitening against a full eigendecomposition, on vectors made up for the test."""

import numpy as np
import pytest

from skyjoin.llm.whitening import Centred, leading_eigenvectors, whiten, whole_numbers


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    return (rng.normal(size=(700, 24)) * np.linspace(1, 2, 24)).astype(np.float32)


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector_id string, n int")
    return df.repartition(3).select("vec_id", whole_numbers().alias("vector"))


def test_components_equal_a_full_decomposition(spark, vectors):
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1), (901, [None] * 24, "x", 1), (902, [float("nan")] * 24, "x", 1), (903, [float("-inf")] * 24, "x", 1)]
    found = whiten(table(spark, rows + odd), components=8).collect()
    whole = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 700 * 8 and {r.n for r in found} == {700}
    got = np.empty((700, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
        assert r.deviation == sum((700 * int(x) - int(s)) ** 2 for x, s in zip(whole[r.vec_id], whole.sum(axis=0))) if r.vec_id < 5 else True
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-7


def test_passes_stay_few_where_the_spectrum_is_flat(spark, vectors):
    centred = Centred.of(table(spark, [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(vectors / np.linspace(1, 2, 24))]))
    passes, times = [], centred.times
    centred.times = lambda block: passes.append(block.shape) or times(block)
    leading_eigenvectors(centred, 8)
    assert len(passes) < 120 and all(columns <= 13 for _, columns in passes)


def test_odd_tables(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None, "x", 1)])).count() == 0
    assert whiten(table(spark, [(i, [1.0, 2.0], "x", 1) for i in range(5)])).count() == 0  # equal vectors have no variance
    assert whiten(table(spark, [(i, [], "x", 1) for i in range(5)])).count() == 0
    line = whiten(table(spark, [(None, [0.0, 1.0], "x", 1), (2, [1.0, 1.0], "x", 1), (2, [1.0, 1.0], "x", 1), (3, [0.0], "x", 1)])).collect()
    assert len(line) == 8 and {r.component for r in line} == {1, 2}
