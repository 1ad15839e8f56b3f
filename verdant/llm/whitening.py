"""Embedding whitening: leading principal components at unit variance, from exact integer sums."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.eigen import leading_eigenpairs
from verdant.llm.tables import stored
from verdant.session import read_table

COMPONENTS = 8
# An entry c is kept as the whole number floor(SCALE * c) + OFFSET, so that sums don't depend on their order.
SCALE, OFFSET = 1024, 100_000
# Entries from here on would not fit a 64-bit number.
LARGEST_ENTRY = 2.0**40
BLOCK_ROWS = 8_192


def _integer_rows(batches: Iterator[pa.RecordBatch], scale: int, offset: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            entries = part.column("embedding").flatten().to_numpy().astype(np.float64)
            yield part, np.floor(entries * scale).astype(np.int64).reshape(part.num_rows, -1) + offset


def _totals(vectors: DataFrame, size: int, scale: int, offset: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum; tasks send one row per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(size, dtype=np.int64)
        for _, rows in _integer_rows(batches, scale, offset):
            n, sums = n + len(rows), sums + rows.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(size), "n": np.full(size, n), "total": sums})

    sums = vectors.mapInArrow(add, "i long, n long, total long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows = sums.orderBy("i").collect()
    return rows[0]["n"], np.array([row["total"] for row in rows])


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, scale: int, offset: int) -> np.ndarray:
    """Covariance with divisor ``n``; tasks centre their vectors, multiply them and send one matrix."""
    size = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for _, rows in _integer_rows(batches, scale, offset):
            centred = (n * rows - sums) / n
            products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": np.arange(size * size), "total": products.ravel()})

    rows = vectors.mapInArrow(multiply, "i long, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()
    covariance = np.zeros(size * size)
    covariance[[row["i"] for row in rows]] = [row["total"] / n for row in rows]
    covariance = covariance.reshape(size, size)
    return (covariance + covariance.T) / 2


def _squares(centred: np.ndarray) -> list[int]:
    """Exact sums of squares per row, also where they pass 64 bits."""
    if np.square(centred.astype(np.float64)).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(centred).sum(axis=1).tolist()
    return [sum(x * x for x in row) for row in centred.tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Project ``embedding`` on its leading principal components, each scaled to variance 1.

    A row per row of ``vectors`` and component (from 1, by falling variance):

    * ``n``: how many vectors the covariance is taken over, which is all usable ones;
    * ``deviation``: ``n`` squared times the vector's squared distance from the mean, an exact decimal;
    * ``whitened``: the coordinate, null for a component without variance;
    * ``explained``: the component's share of the whole variance, 0 where there is none;
    * ``identity_error``: how far the covariance of all results is from the
      identity, measured on the results; components without variance don't count.

    Vectors that are null or empty, that hold a null, non-finite or huge entry,
    or whose length isn't the most common one (the smaller one of equally
    common lengths) are left out.  Repeated rows each count.  Without a usable
    vector there are no rows.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_ENTRY))
    vectors = vectors.select("vec_id", "embedding").where(usable & (F.size("embedding") > 0))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], result)
    size = common["size"]
    vectors = vectors.where(F.size("embedding") == size)
    n, sums = _totals(vectors, size, scale, offset)
    covariance = _covariance(vectors, n, sums, scale, offset)
    values, axes = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    varied = values > size * np.finfo(float).eps * trace
    weights = axes / np.sqrt(np.where(varied, values, 1.0))[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _integer_rows(batches, scale, offset):
            centred = n * rows - sums
            found = (centred / n) @ weights.T
            deviation = pa.array([str(x) for x in _squares(centred)])
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), deviation, pa.array(found.tolist(), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    projected = stored(
        vectors.mapInArrow(project, f"vec_id {id_type}, deviation string, whitened array<double>"), "whitened-vectors"
    )
    places = np.flatnonzero(varied).tolist()
    gaps = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
        for i, j in combinations_with_replacement(places, 2)
    ]
    error = max(projected.agg(*gaps).first()) if gaps else 0.0
    coordinates = F.array(*(F.struct(
        F.lit(i + 1).alias("component"),
        (F.col("whitened")[i] if varied[i] else F.lit(None).cast("double")).alias("whitened"),
        F.lit(float(values[i] / trace) if varied[i] else 0.0).alias("explained"),
    ) for i in range(len(values))))
    return projected.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.explode(coordinates).alias("c")).select(
        "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained", F.lit(float(error)).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every stored embedding at unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
