from __future__ import annotations

import numpy as np
import pytest

from verdant.llm.eigen import count_above, leading_eigenpairs
from verdant.llm.whitening import whiten, whitened_embeddings
from verdant.session import read_table

SCHEMA = "vec_id long, embedding array<float>, n string"


def by_definition(vectors: np.ndarray, k: int):
    """Exact deviations, and the components of NumPy's own eigenvalue routine."""
    x = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    deviation = [sum(int(a) ** 2 for a in row) for row in n * x - total]
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:k], axes.T[::-1][:k]
    return deviation, centred @ axes.T / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_equals_the_definition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(vectors)] + [(1000 + i, x, "x") for i, x in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").collect()
    assert [(row.vec_id, row.component) for row in found] == [(i, c) for i in range(300) for c in range(1, 9)]
    deviation, whitened, explained = by_definition(vectors, 8)
    assert [int(row.deviation) for row in found[::8]] == deviation
    assert {row.n for row in found} == {300}
    ours = np.array([row.whitened for row in found]).reshape(300, 8)
    signs = np.sign((ours * whitened).sum(axis=0))
    assert np.allclose(ours, whitened * signs, atol=1e-8)
    assert np.allclose([row.explained for row in found[:8]], explained, rtol=1e-9)
    errors = {row.identity_error for row in found}
    assert len(errors) == 1 and errors.pop() < 1e-9


def test_without_vectors_or_variance(spark):
    assert whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).collect()
    assert len(same) == 4 and {(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in same} == {(None, 0, 0, 0)}
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0], None), (1, [3.0, 2.0], None)], SCHEMA)).collect()
    assert sorted(abs(r.whitened) for r in line if r.component == 1) == pytest.approx([1, 1])
    assert {r.whitened for r in line if r.component == 2} == {None}


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5], [2, 2, 2, 1], [1, 1 - 1e-9, 0, -4], [0, 0, 0, 0], [1e-12, 1e-13, 0, 0]])
def test_eigenpairs_by_counting(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((4, 4)))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenpairs(matrix, 3)
    assert np.allclose(found, values[:3], atol=1e-13 + 1e-13 * max(values))
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-10)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-13 + 1e-13 * max(values))
    assert count_above(matrix, 0.7) == sum(x > 0.7 for x in values)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stored_embeddings(spark, folder, request):
    folder = request.getfixturevalue(folder)
    kept = [r for r in read_table(spark, folder, "embeddings").orderBy("vec_id").collect() if r.embedding and np.isfinite(r.embedding).all()]
    deviation, _, explained = by_definition(np.array([r.embedding for r in kept], dtype=np.float32), 8)
    found = whitened_embeddings(spark, folder).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.deviation) for r in found[::8]] == [(r.vec_id, d) for r, d in zip(kept, deviation)]
    assert np.allclose([r.explained for r in found[:8]], explained, rtol=1e-9)
    assert found[0].identity_error < 1e-8
