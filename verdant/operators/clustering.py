"""Cluster assignment and k-means fitting.

Assignment is one generated projection: the scaler statistics and centres
are literals, so scoring needs no join and no Python.  Fitting collects only
the k centres per round; rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.hashing import seeded_hash
from verdant.functions.vectors import nearest, scale, squared_distances
from verdant.sources.models import Centers, Model, Scaler


def scaled_exprs(scaler: Scaler) -> list[Column]:
    return scale([F.col(f) for f in scaler.features], scaler.means, scaler.stds)


def assign_versions(
    df: DataFrame,
    models: Mapping[int, Model],
    keep: Sequence[str],
    with_scaled: bool = False,
) -> DataFrame:
    """Score every row with every model version in a single pass.

    Returns one row per (input row, model_version) with cluster_id and
    distance, and the scaled vector when asked.  The versions are expanded
    with ``explode`` of a literal-sized array, so the input is scanned once.
    """
    versions = sorted(models)
    stage = df.select(
        *keep,
        *[nearest(scaled_exprs(models[v].scaler), models[v].centers.ids, models[v].centers.vectors).alias(f"_n{v}") for v in versions],
        *([F.array(*scaled_exprs(models[v].scaler)).alias(f"_s{v}") for v in versions] if with_scaled else []),
    )
    entries = []
    for v in versions:
        fields = [
            F.lit(v).cast("int").alias("model_version"),
            F.col(f"_n{v}.cluster_id").alias("cluster_id"),
            F.col(f"_n{v}.distance").alias("distance"),
        ]
        if with_scaled:
            fields.append(F.col(f"_s{v}").alias("scaled"))
        entries.append(F.struct(*fields))
    return stage.select(*keep, F.explode(F.array(*entries)).alias("_a")).select(*keep, "_a.*")


# ---------------------------------------------------------------------------
# Reproducible k-means: hash-ordered start, then Lloyd rounds.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class KMeansFit:
    k: int
    centers: Centers
    rounds: int
    sizes: tuple[int, ...]
    costs: tuple[float, ...]

    @property
    def cost(self) -> float:
        return float(sum(self.costs))


def _vec_columns(dim: int) -> list[str]:
    return [f"_x{i}" for i in range(dim)]


def hash_start(
    df: DataFrame, vec: str, keys: Sequence[str], k: int, seed: int, dim: int
) -> list[tuple[float, ...]]:
    """The first k distinct vectors in hash order of the keys.

    Rows are ordered by (md5('<seed>:<key>'), key).  Each vector takes one
    aggregation: the first row whose vector was not picked before.  Tasks send
    one candidate each, and one row reaches the driver, however many rows are
    copies.  With fewer than k distinct vectors, all of them are returned.
    """
    order = df.select(seeded_hash(keys, seed).alias("_h"), *[F.col(k_) for k_ in keys], F.col(vec))
    picked: list[tuple[float, ...]] = []
    while len(picked) < k:
        first = order.agg(F.min(F.struct("_h", *keys, vec)).alias("first")).first()["first"]
        if first is None:
            break
        picked.append(tuple(float(x) + 0.0 for x in first[vec]))
        order = order.where(reduce(or_, [F.col(vec).getItem(i) != x for i, x in enumerate(picked[-1])]))
    return picked


def kmeans_hash(
    df: DataFrame,
    vec: str,
    keys: Sequence[str],
    ks: Sequence[int] = (3,),
    seed: int = 1,
    max_rounds: int = 20,
    dim: int | None = None,
) -> dict[int, KMeansFit]:
    """Reproducible k-means for one or more k over the same rows.

    Start: the first k distinct vectors in hash order become centres 0..k-1.
    Each round assigns every row to its nearest centre (ties to the smallest
    index) and moves each centre to the mean of its rows; a centre without
    rows stays.  A fit stops after ``max_rounds`` or when no centre changes.
    All k values share each pass over the data: one aggregation job per
    round, grouped by (k, cluster), whose result is k-sized.
    """
    if dim is None:
        first = df.select(F.size(vec).alias("d")).limit(1).collect()
        dim = int(first[0]["d"]) if first else 0
    xs_names = _vec_columns(dim)
    data = df.select(*[F.col(vec).getItem(i).alias(n) for i, n in enumerate(xs_names)]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        starts = hash_start(df, vec, keys, max(ks), seed, dim)
        current = {k: list(starts[:k]) for k in ks}
        done = {k: not current[k] for k in ks}
        rounds = {k: 0 for k in ks}
        for _ in range(max_rounds):
            active = [k for k in ks if not done[k]]
            if not active:
                break
            stats = _round_stats(data, xs_names, {k: current[k] for k in active})
            for k in active:
                new = []
                for cid, c in enumerate(current[k]):
                    st = stats.get((k, cid))
                    new.append(tuple(s / st[0] for s in st[1]) if st else c)
                rounds[k] += 1
                if new == current[k]:
                    done[k] = True
                current[k] = new
        final = _round_stats(data, xs_names, {k: current[k] for k in ks})
        out = {}
        for k in ks:
            n_c = len(current[k])
            sizes = tuple(final[(k, c)][0] if (k, c) in final else 0 for c in range(n_c))
            costs = tuple(final[(k, c)][2] if (k, c) in final else 0.0 for c in range(n_c))
            out[k] = KMeansFit(
                k, Centers(tuple(range(n_c)), tuple(tuple(c) for c in current[k])), rounds[k], sizes, costs
            )
        return out
    finally:
        data.unpersist()


def _round_stats(
    data: DataFrame, xs: Sequence[str], centers: Mapping[int, list[tuple[float, ...]]]
) -> dict[tuple[int, int], tuple[int, tuple[float, ...], float]]:
    """Per (problem, cluster) with rows: count, coordinate sums and cost.

    Tasks add up their own rows, so they send one row per cluster and batch.
    """
    problems = {k: np.array(cs) for k, cs in centers.items() if cs}
    if not problems:
        return {}
    sums = [f"s{i}" for i in range(len(xs))]

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.stack([batch.column(x).to_numpy(zero_copy_only=False) for x in xs])
            found = []
            for k, cs in problems.items():
                distances = squared_distances(vectors, cs)
                near = distances.argmin(axis=0)
                weights = (distances.min(axis=0), *vectors)
                n, *totals = (np.bincount(near, w, minlength=len(cs)) for w in (None, *weights))
                found.append(np.stack([np.full(len(cs), k), np.arange(len(cs)), n, *totals])[:, n > 0])
            k, c, n, *totals = np.concatenate(found, axis=1)
            columns = [*(x.astype(np.int64) for x in (k, c, n)), *totals]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["k", "c", "n", "cost", *sums])

    schema = "k long, c long, n long, cost double, " + ", ".join(f"{s} double" for s in sums)
    parts = data.select(*xs).mapInArrow(partials, schema).groupBy("k", "c")
    rows = parts.agg(*[F.sum(name).alias(name) for name in ("n", "cost", *sums)]).collect()
    return {(r["k"], r["c"]): (r["n"], tuple(r[s] for s in sums), r["cost"]) for r in rows}


def kmeans_parallel(
    df: DataFrame,
    vec: str,
    k: int = 3,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> Centers:
    """Spark ML k-means with scalable k-means++ (k-means||) seeding.

    The array column is turned into an ML vector without an assembler; the
    learned centres are returned as a small value.  Centres depend on the
    data's partitioning, as Spark ML's seeding does.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = df.select(array_to_vector(F.col(vec)).alias("features"))
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||", featuresCol="features",
        distanceMeasure="euclidean",
    ).fit(vecs)
    cs = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    return Centers(tuple(range(len(cs))), tuple(cs))


def score_records(
    df: DataFrame,
    model: Model,
    keep: Sequence[str],
    with_scaled: bool = True,
    version_col: str | None = "model_version",
) -> DataFrame:
    """Scale the features with the model's statistics and add the nearest centre.

    One projection of literal arithmetic: ``scaled`` (when asked),
    ``cluster_id`` and, when ``version_col`` is set, the model's version.
    """
    xs = scaled_exprs(model.scaler)
    staged = df.select(*keep, F.array(*xs).alias("scaled"))
    xcols = [F.col("scaled").getItem(i) for i in range(len(xs))]
    near = nearest(xcols, model.centers.ids, model.centers.vectors)
    cols = [*keep]
    if with_scaled:
        cols.append("scaled")
    cols.append(near.getField("cluster_id").alias("cluster_id"))
    if version_col:
        cols.append(F.lit(int(model.version)).cast("int").alias(version_col))
    return staged.select(*cols)


def score_by_version(
    df: DataFrame, models: Mapping[int, Model], version: Column, keep: Sequence[str], with_scaled: bool = True
) -> DataFrame:
    """Score each row with the model version named by ``version`` for that row.

    Every version's scaling and search are literal expressions chosen by a
    CASE on the version, so rows of many versions are scored in one pass.
    """
    vs = sorted(models)
    feats = list(models[vs[0]].scaler.features)
    staged = df.select(*keep, *[c for c in feats if c not in keep], version.cast("int").alias("model_version"))
    v = F.col("model_version")
    dim = len(models[vs[0]].scaler.features)
    scaled_case = None
    for m in vs:
        arr = F.array(*scaled_exprs(models[m].scaler))
        scaled_case = F.when(v == m, arr) if scaled_case is None else scaled_case.when(v == m, arr)
    staged = staged.withColumn("scaled", scaled_case)
    xcols = [F.col("scaled").getItem(i) for i in range(dim)]
    cid = None
    for m in vs:
        c = nearest(xcols, models[m].centers.ids, models[m].centers.vectors).getField("cluster_id")
        cid = F.when(v == m, c) if cid is None else cid.when(v == m, c)
    out = staged.withColumn("cluster_id", cid)
    cols = [*keep, *(["scaled"] if with_scaled else []), "cluster_id", "model_version"]
    return out.select(*cols)
