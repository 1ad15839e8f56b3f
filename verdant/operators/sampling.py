"""Reproducible shuffle and exact-ratio split without a single-partition sort.

The order of a row is (md5('<seed>:<key>'), key).  A global row number would
move every row into one partition, so positions are computed in buckets
named by a prefix of the hash: bucket sizes are counted (a small table),
their running offsets are computed over that small table, and rows are
numbered inside their bucket.  MD5 spreads unique keys evenly, so buckets
are balanced and the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.hashing import seeded_hash

# Hex digits of the hash prefix that names a bucket: 16^4 = 65,536 buckets.
BUCKET_DIGITS = 4


def shuffle_positions(df: DataFrame, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Add ``position``: the 0-based place of each row in seeded hash order.

    Keys must be unique and non-NULL.
    """
    keys = list(keys)
    hashed = df.withColumn("_h", seeded_hash(keys, seed)).withColumn(
        "_b", F.substring("_h", 1, BUCKET_DIGITS)
    )
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # At most 65,536 rows: the running offset of each bucket.
    offsets = counts.select(
        "_b", (F.sum("_cnt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    inner = Window.partitionBy("_b").orderBy("_h", *keys)
    return (
        hashed.join(offsets, "_b")
        .withColumn("position", (F.col("_off") + F.row_number().over(inner) - 1).cast("long"))
        .drop("_h", "_b", "_off")
    )


def split_cut(n: int, ratio: float) -> int:
    """Training rows for n rows: floor(n * ratio) in double arithmetic."""
    return int(math.floor(float(n) * float(ratio)))


def split_exact(
    df: DataFrame, keys: Sequence[str], ratio: float = 0.8, seed: int = 42, n: int | None = None
) -> DataFrame:
    """Add ``split``: 'train' for the first floor(n * ratio) shuffled rows, else 'stream'.

    Not stratified.  The two sides are disjoint and cover the input.
    """
    if n is None:
        n = df.count()
    cut = split_cut(n, ratio)
    return shuffle_positions(df, keys, seed).withColumn(
        "split", F.when(F.col("position") < F.lit(cut), F.lit("train")).otherwise(F.lit("stream"))
    )


def split_summary(df: DataFrame, label: str = "species", split: str = "split") -> DataFrame:
    """Rows per (split, label) plus one total row per split.

    The total row has a NULL label and ``all_labels`` true; a NULL label of
    the data forms its own group with ``all_labels`` false.
    """
    per = df.rollup(split, label).agg(
        F.count(F.lit(1)).alias("rows"), F.grouping(split).alias("_gs"), F.grouping(label).alias("_gl")
    )
    return per.where(F.col("_gs") == 0).select(
        split, label, (F.col("_gl") == 1).alias("all_labels"), F.col("rows").cast("long").alias("rows")
    )
