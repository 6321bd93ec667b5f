"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from netusage.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, vector array<long>, component string"


@pytest.mark.parametrize("gap", [1.0, 1e-4, 1e-9, 0.0])
def test_eigenvectors_with_close_eigenvalues(gap):
    pick = np.random.default_rng(5)
    true = np.linalg.qr(pick.normal(size=(40, 40)))[0]
    values = np.linspace(100, 5, 40)
    values[10:14] = values[10] - gap * np.arange(4) / 4
    matrix = true * values @ true.T
    found, axes = eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-11)
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11
    apart = [*range(10), *range(14, 40)]
    assert np.abs(np.abs((axes * true).sum(axis=0))[apart] - 1).max() < 1e-12


def test_whitened_vectors(spark):
    pick = np.random.default_rng(6)
    vectors = (pick.normal(size=(300, 8)) * np.arange(1, 9) * 20).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), "x") for i in range(200)]
    odd = [(1, None, "x"), (2, [], "x"), (3, [1, None], "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=3).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 3 * len(rows)
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = found.whitened.to_numpy().reshape(-1, 3)
    assert np.abs(np.abs(got[:300]) - np.abs(want)).max() < 1e-9
    assert np.ptp(got[300:], axis=0).max() == 0 and (got[300] == got[7]).all()
    assert found.deviation.to_numpy().reshape(-1, 3)[:300, 0].tolist() == ((300 * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.explained[:3], values[::-1][:3] / values.sum())
    assert found.identity_error.max() < 1e-10 and set(found.n) == {300}


def test_vectors_without_variance_or_of_other_length(spark):
    rows = [(1, [5, 1], "x"), (2, [5, 3], "x"), (3, [9, 9, 9], "x")]
    found = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r.whitened and round(abs(r.whitened), 12) for k, r in found.items()} == {
        (1, 1): 1, (1, 2): None, (2, 1): 1, (2, 2): None, (3, 1): None, (3, 2): None, (3, 3): None,
    }
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(1, [0], "x"), (2, [4_000_000_000], "x"), (3, [2_000_000_000], "x")]
    assert {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1: None, 2: None, 3: 0}
