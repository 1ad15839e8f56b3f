from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import hard_negatives as module
from verdant.llm.hard_negatives import exact_products, hard_negatives, moduli
from verdant.session import read_table

SCHEMA = "vec_id long, label int, embedding array<float>, score string, size int"


def by_definition(rows, every):
    """All rows compared with all anchors, in Python's own whole numbers."""
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, label, vector, *_ in rows
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) and abs(x) < 2**20 for x in vector)
    }
    found = []
    for anchor, (label, own) in usable.items():
        if anchor % every:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(own, vector)), i, other == label)
            for i, (other, vector) in usable.items()
            if i != anchor and len(vector) == len(own)
        )
        for positive, i in [(-s, i) for s, i, same in ranked if same][:5]:
            fits = [(i2, -s) for s, i2, same in ranked if not same and 50 * positive <= -100 * s <= 95 * positive]
            found += [(anchor, i, rank, j, positive, s) for rank, (j, s) in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest, size", [(2, 3), (500, 64), (2**20, 7), (2**27 // 40, 1500)])
def test_products_are_exact(largest, size):
    rng = np.random.default_rng(largest)
    left, right = (rng.integers(-largest, largest + 1, (n, size)) for n in (5, 9))
    left[0], right[0] = largest, -largest
    expected = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
    assert exact_products(left, right).tolist() == expected


def test_sums_of_remainders_fit_single_precision():
    for size in (1, 64, 4096):
        primes = moduli(size, 2**40)
        assert len(set(primes)) == len(primes) and math.prod(primes) > 2**41
        assert all(size * (p // 2) ** 2 < 2**24 and all(p % q for q in range(2, int(p**0.5) + 1)) for p in primes)


def test_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_NUMBERS", 40)
    monkeypatch.setattr(module, "TILE_ROWS", 16)
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(3)), (rng.integers(-2, 5, 4) / 4).tolist(), "x", i) for i in range(150)]
    rows += [(200 + i, i % 2, [0.75, 0.5, 1.0, 0.25], None, None) for i in range(60)]  # copies
    odd = [None, [], [None, 1.0, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4, [1e30] * 4, [0.0] * 4, [1.0, 1.0]]
    rows += [(500 + 10 * i, 1, x, "x", 0) for i, x in enumerate(odd)]
    rows += [(580, None, [1.0] * 4, "x", 0), (None, 1, [1.0] * 4, "x", 0), (590, 2, [1.0, 2.0], "x", 0), (571, 1, [1.0, 1.5], "x", 0)]
    vectors = spark.createDataFrame(rows + rows[:20], SCHEMA)
    found = sorted(tuple(row) for row in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())
    assert found == by_definition(rows, 10) and len(found) > 100


def test_no_anchors(spark):
    empty = hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert empty.collect() == [] and empty.columns[0] == "anchor_id"
    lone = spark.createDataFrame([(10, 1, [1.0], "x", 0)], SCHEMA)
    assert hard_negatives(lone, F.lit(True)).collect() == []


def test_stored_embeddings(spark, odd):
    vectors = read_table(spark, odd, "embeddings").select("vec_id", "label", "embedding")
    found = sorted(tuple(row) for row in hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect())
    assert found == by_definition([tuple(row) for row in vectors.collect()], 50)
