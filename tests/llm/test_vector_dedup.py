from __future__ import annotations

import numpy as np
import pytest

from verdant.llm import vector_dedup
from verdant.llm.vector_dedup import near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, copies string, node string"


def plain(rows):
    """Links and reachable ids from the full table of cosines."""
    usable = {}
    for i, label, v in rows:
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, dtype=np.float32).astype(float)
            usable[i] = (label, x / np.linalg.norm(x))
    links = {i: set() for i, _, _ in rows}
    for i, (label, x) in usable.items():
        for j, (other, y) in usable.items():
            if i != j and label == other and len(x) == len(y) and x @ y >= 0.98:
                links[i].add(j)
    low = {i: i for i in links}
    while any(low[j] < low[i] for i in links for j in links[i]):
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), low[i], low[i] == i) for i in links}


@pytest.mark.parametrize("cell_rows, block_rows", [(2000, 1024), (60, 16)])
def test_equals_comparing_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    rows = [
        (i, int(rng.integers(0, 2)), (centres[rng.integers(0, 60)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).tolist())
        for i in range(500)
    ]
    one = centres[0].tolist()
    rows += [(900, None, one), (901, 0, None), (902, 0, [0.0] * 16), (903, 0, [*one[1:], None]), (904, 0, [*one[1:], float("nan")])]
    rows += [(905, 1, [1.0, 2.0]), (906, 1, [2.0, 4.0]), (907, 1, []), (908, 0, [float("inf"), *one[1:]])]
    found = near_vectors(spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)).collect()
    expected = plain(rows)
    assert len(found) == len(rows)
    found = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found}
    pairs = sum(n for n, _, _ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _, _ in found.values()) >= 0.99 * pairs
    assert sum(found[i] == expected[i] for i in expected) >= 0.98 * len(expected)
    assert all(found[i] == expected[i] for i in range(900, 909))


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
