"""k-means and the online refit loop, checked against step-by-step versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

import bruteforce as bf
from verdant.operators.clustering import _round_stats, hash_start
from verdant.plans import training


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_hash_start_kmeans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sp, X = bf.usable_scaled_specimens(data_dir)
    C = bf.lloyd(X[bf.hash_order(sp["specimen_id"].to_numpy())])
    a = bf.nearest(X, C)
    got = sorted(training.kmeans_hash_start(spark, data_dir).collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in got] == list(range(len(C)))
    for r in got:
        c = r["cluster_id"]
        assert np.allclose(r["center"], C[c], rtol=0, atol=1e-9)
        assert r["size"] == int((a == c).sum())
        assert math.isclose(r["cost"], float(((X[a == c] - C[c]) ** 2).sum()), rel_tol=1e-9, abs_tol=1e-9)


def test_start_skips_copies(spark):
    ids = np.arange(400)
    vectors = np.zeros((400, 2))
    vectors[::2, 0] = -0.0  # equal to 0
    vectors[[17, 230, 231]] = [[1, 2], [3, 4], [1, 2]]
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "id long, v array<double>")
    ordered = [tuple(v) for v in (vectors + 0.0)[bf.hash_order(ids)]]
    expected = list(dict.fromkeys(ordered))
    assert len(expected) == 3
    for k in (1, 2, 3, 5):
        assert hash_start(rows, "v", ["id"], k, 1, 2) == expected[:k]


def test_k_sweep_costs(spark, small):
    sp, X = bf.usable_scaled_specimens(small)
    ordered = X[bf.hash_order(sp["specimen_id"].to_numpy())]
    got = {r["k"]: r for r in training.k_sweep(spark, small).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    for k, r in got.items():
        C = bf.lloyd(ordered, k)
        a = bf.nearest(X, C)
        cost = float(sum(((X[a == c] - C[c]) ** 2).sum() for c in range(len(C))))
        assert r["centres"] == len(C)
        assert math.isclose(r["cost"], cost, rel_tol=1e-9)
        assert math.isclose(r["silhouette"], bf.silhouette(X, a), rel_tol=1e-9, abs_tol=1e-12)


def _compare_trace(got_rows, want):
    got = {r["drain_no"]: r for r in got_rows}
    assert len(got) == len(want)
    for w in want.itertuples(index=False):
        g = got[w.drain_no]
        for col in ("model_version", "rows", "clusters", "wait", "refit"):
            assert g[col] == getattr(w, col), (w.drain_no, col)
        if w.refit:
            assert g["window_rows"] == w.window_rows
            assert g["new_version"] == w.new_version
            if w.window_silhouette is None or (isinstance(w.window_silhouette, float) and math.isnan(w.window_silhouette)):
                assert g["window_silhouette"] is None
            else:
                assert math.isclose(g["window_silhouette"], w.window_silhouette, rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert g["window_rows"] is None and g["new_version"] is None


def _close(got, want) -> bool:
    if want is None or (isinstance(want, float) and math.isnan(want)):
        return got is None
    return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


def test_a_round_sends_one_row_per_cluster_and_batch(spark):
    points = [(float(x), float(x % 7)) for x in range(200)]
    data = spark.createDataFrame(points, "x double, y double")
    centres = {2: [(0.0, 0.0), (150.0, 3.0)], 3: [(0.0, 0.0), (90.0, 3.0), (1e9, 0.0)]}
    stats = _round_stats(data, ["x", "y"], centres)
    near = {}
    for k, cs in centres.items():
        for p in points:
            near.setdefault((k, min(range(len(cs)), key=lambda c: math.dist(p, cs[c]))), []).append(p)
    assert stats.keys() == near.keys()  # a centre without rows has no entry
    for (k, c), rows in near.items():
        n, sums, cost = stats[k, c]
        assert n == len(rows) and sums == tuple(map(sum, zip(*rows)))
        assert cost == pytest.approx(sum(math.dist(p, centres[k][c]) ** 2 for p in rows))
