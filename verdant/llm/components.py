"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.tables import stored


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links that join the same of the nodes 0 to n - 1 as the links (a, b) do.

    Every node is joined to the smallest one it can reach.
    """
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            nodes = np.flatnonzero(root != np.arange(n))
            return nodes, root[nodes]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links`` (``a``, ``b``).

    Each round joins every node to the smallest in its neighbourhood, once for
    the larger and once for the smaller neighbours, until only stars remain.
    That takes about log(n) rounds, and no task holds a component or the
    neighbours of a node.  Links with a null end or from a node to itself count
    for nothing.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = stored(links.where("a != b").select(high, low).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
