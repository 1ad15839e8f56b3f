"""Near-duplicate embeddings: spherical k-means cells, and cosine products within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.components import components, spanning_links
from verdant.llm.tables import stored
from verdant.session import read_table

MIN_COSINE = 0.98
# Vectors from which the cells are fitted, at most about; vectors per cell on average; most cells.
FIT_ROWS, CELL_ROWS, MAX_CELLS = 20_000, 2_000, 16_384
# Every vector enters its nearest cells, so that neighbours on two sides of a border still meet.
CELLS_EACH = 4
# Vectors of one cell that are multiplied at a time.
BLOCK_ROWS = 1_024


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(rows: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means: centres of length 1 that maximise the cosine of each row with its centre."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(rows, len(rows) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _with_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cells``, the nearest centres; vectors of another length than the centres all share one cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cells = np.zeros((batch.num_rows, min(CELLS_EACH, len(centres))), dtype=np.int32)
            same = np.flatnonzero(sizes == centres.shape[1])
            for part in np.array_split(same, len(same) // 2048 + 1) if len(same) else []:
                near = unit_rows(batch.column("embedding").take(pa.array(part))) @ centres.T
                cells[part] = np.sort(np.argpartition(-near, cells.shape[1] - 1, axis=1)[:, : cells.shape[1]], axis=1)
            lists = [sorted(set(x)) for x in cells.tolist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lists, pa.list_(pa.int32()))], [*batch.schema.names, "cells"]
            )

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(assign, f"{columns}, cells array<int>")


def _compare(table: pa.Table) -> pa.Table:
    """Compare two blocks of one cell, or one with itself.

    A row per vector that has links here: ``a``, the vector ``b`` that it is
    joined to, and how many vectors it is linked to directly.
    """
    min_cosine = table.column("min_cosine")[0].as_py()
    cell, low, high = (table.column(x)[0].as_py() for x in ("cell", "low", "high"))
    table = table.combine_chunks()
    node, copies, block = (table.column(x).to_numpy() for x in ("node", "copies", "block"))
    rows = unit_rows(table.column("embedding").combine_chunks())
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    i, j = np.nonzero(rows[left] @ rows[right].T >= min_cosine)
    i, j = left[i], right[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    # Two vectors can meet in several cells; the first of these counts the link.
    cells = table.column("cells").to_pylist()
    width = max(map(len, cells))
    padded = np.array([x + [-1 - n] * (width - len(x)) for n, x in enumerate(cells)])
    earlier = np.zeros(len(i), dtype=bool)
    for column in range(width):
        own = padded[i, column]
        earlier |= (own < cell) & (own >= 0) & (padded[j] == own[:, None]).any(axis=1)
    i, j = i[~earlier], j[~earlier]
    n_links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
    joined = np.arange(len(node))
    at, root = spanning_links(i, j, len(node))
    joined[at] = root
    linked = np.flatnonzero(n_links)
    return pa.table({"a": node[linked], "b": node[joined[linked]], "n_links": n_links[linked].astype(np.int64)})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two vectors are linked if their ``label`` is the same and their cosine is at
    least ``min_cosine``; ``component_id`` is the smallest ``vec_id`` in reach.
    A vector links with nothing if it has no label, is null or zero, or holds a
    null or non-finite component.  Equal vectors are compared once and counted
    as often as they occur.  Rows that repeat a ``vec_id`` count as one node.

    Links across cells are found where the two vectors share one of their
    nearest cells.  Cells of any size are compared block by block.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stored(
        vectors.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding")),
        "distinct-vectors",
    )
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    share = int(min(1.0, FIT_ROWS / sizes["count"]) * 1_000_003) + 1
    chosen = distinct.where((F.col("size") == sizes["size"]) & (F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < share))
    sample = chosen.select("embedding").toArrow().column("embedding").combine_chunks()
    k = min(MAX_CELLS, int(sizes["count"]) // CELL_ROWS + 1)
    centres = fit_cells(unit_rows(sample), k) if len(sample) else np.eye(1, sizes["size"])

    members = stored(_with_cells(distinct, centres), "vector-cells")
    members = members.select("*", F.explode("cells").alias("cell"))
    key = ["label", "size", "cell"]
    blocks = members.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own, other = F.col("block"), F.col("other")
    pairs = (
        members.join(blocks, key)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least(own, other), "high": F.greatest(own, other), "min_cosine": F.lit(min_cosine)})
    )
    found = stored(
        pairs.groupBy(*key, "low", "high").applyInArrow(_compare, "a long, b long, n_links long"), "vector-links"
    )
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    classes = (
        distinct.join(links, "node", "left")
        .join(components(found.select("a", "b")), "node", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    matched = vectors.where("usable").join(classes, ["label", "embedding"])
    alone = vectors.where("NOT usable").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    result = ["vec_id", "n_links", "component_id"]
    return (
        matched.select(result)
        .unionByName(alone.select(result))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and representative of every stored embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
