"""Vector arithmetic written as plain column expressions.

Small model values (scaler statistics, centres) are inlined as literals, so
scaling and nearest-centre search compile into one generated projection
with no join and no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def scale(cols: Sequence[Column], means: Sequence[float], stds: Sequence[float]) -> list[Column]:
    """(x - mean) / std per element; a zero deviation scales every input to 0."""
    out = []
    for c, m, s in zip(cols, means, stds, strict=True):
        out.append(F.lit(0.0) if s == 0 else (c - F.lit(float(m))) / F.lit(float(s)))
    return out


def squared_distance(xs: Sequence[Column], center: Sequence[float]) -> Column:
    """Sum over i of (x_i - c_i)^2, added in element order."""
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, center, strict=True)]
    return reduce(add, terms)


def nearest(xs: Sequence[Column], ids: Sequence[int], centers: Sequence[Sequence[float]]) -> Column:
    """struct(distance, cluster_id) of the nearest centre.

    Squared Euclidean distance; a tie goes to the smallest cluster id,
    because structs compare field by field.
    """
    if not ids:
        raise ValueError("a model needs at least one centre")
    cands = [
        F.struct(squared_distance(xs, c).alias("distance"), F.lit(int(i)).alias("cluster_id"))
        for i, c in zip(ids, centers, strict=True)
    ]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of each column of ``vectors`` to each row of ``centres``, added in element order."""
    return ((vectors[:, None, :] - centres.T[:, :, None]) ** 2).sum(axis=0)
