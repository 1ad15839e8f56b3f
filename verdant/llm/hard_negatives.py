"""Hard negatives: rows of another label that score a little below an anchor's positives.

Scores are exact whole numbers.  They are multiplied modulo small primes, where
single precision makes no rounding error, and put together from the remainders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores at least and at most these hundredths of the positive.
LOWEST, HIGHEST = 50, 95
# Longer vectors take no part: a hundred times their products would not fit a 64-bit number.
LONGEST = 2.0**28
# Numbers in the anchors that are sent to all tasks at a time, and sizes of the products that a task holds.
BLOCK_NUMBERS = 4_000_000
TILE_ANCHORS, TILE_ROWS = 512, 2_048


def moduli(size: int, largest: int) -> list[int]:
    """Primes whose remainders tell all whole numbers from ``-largest`` to ``largest`` apart.

    Sums of ``size`` products of centred remainders stay below 2**24, up to
    which single precision holds every whole number.
    """
    found: list[int] = []
    p = 2 * int(((2**24 - 1) // size) ** 0.5) + 1
    while np.prod([float(x) for x in found]) <= 2.0 * largest + 1:
        if p < 3:
            raise ValueError(f"vectors of {size} entries are too long")
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            found.append(p)
        p -= 2
    return found


def _centred(numbers: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo an odd ``p``, from ``-(p - 1) / 2`` to ``(p - 1) / 2``."""
    half = p // 2
    return (numbers + half) % p - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of whole numbers, by single-precision products of remainders."""
    longest = [float(np.sqrt(np.square(x.astype(np.float64)).sum(axis=1).max(initial=0))) for x in (left, right)]
    score = np.zeros((len(left), len(right)), dtype=np.int64)
    known = 1
    for p in moduli(left.shape[1], int(longest[0] * longest[1] * (1 + 1e-9)) + 1):
        remainder = (_centred(left, p).astype(np.float32) @ _centred(right, p).astype(np.float32).T).astype(np.int64)
        # The next digit in mixed radix (Chinese remainder theorem); digits around 0 give signed results.
        digit = _centred((remainder - score) % p * pow(known, -1, p), p) if known > 1 else _centred(remainder, p)
        score += known * digit
        known *= p
    return score


def _first(key: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each key: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, key))
    key = key[order]
    new = np.r_[True, key[1:] != key[:-1]][: len(key)]
    rank = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return order[rank < k]


def _leading(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` allowed columns of each row, as (row, column)."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if masked.shape[1] > k:
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    i, j = np.nonzero(allowed)
    first = _first(i, scores[i, j], ids[j], k)
    return i[first], j[first]


def _search(
    rows: DataFrame, anchors: pa.Table, k: int, wants: int, wanted: Callable[..., np.ndarray]
) -> DataFrame:
    """For each anchor and each of its ``wants`` wishes, candidates that hold the first ``k`` wanted rows.

    Each task goes once through its rows and keeps ``k`` per wish.
    """
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value.combine_chunks()
        vectors = table.column("numbers").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        own_ids, own_labels = (table.column(x).to_numpy() for x in ("vec_id", "label"))
        best = np.zeros((4, 0), dtype=np.int64)  # anchor * wants + wish, score, vec_id, anchor
        for batch in batches:
            numbers = batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, -1)
            ids, labels = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("vec_id", "label"))
            for top in range(0, table.num_rows, TILE_ANCHORS):
                a = slice(top, top + TILE_ANCHORS)
                found = [best]
                for left in range(0, batch.num_rows, TILE_ROWS):
                    r = slice(left, left + TILE_ROWS)
                    scores = exact_products(vectors[a], numbers[r])
                    same = own_labels[a, None] == labels[None, r]
                    for wish in range(wants):
                        allowed = wanted(table, a, wish, scores, same, own_ids[a, None] != ids[None, r])
                        i, j = _leading(scores, allowed, ids[r], k)
                        found.append(np.stack([(i + top) * wants + wish, scores[i, j], ids[r][j], i + top]))
                best = np.concatenate(found, axis=1)
                best = best[:, _first(best[0], best[1], best[2], k)]
        yield pa.RecordBatch.from_pydict(
            {"anchor_id": own_ids[best[3]], "wish": best[0] % wants, "score": best[1], "other_id": best[2]}
        )

    return rows.mapInArrow(search, "anchor_id long, wish long, score long, other_id long")


def _is_positive(table: pa.Table, a: slice, wish: int, scores: np.ndarray, same: np.ndarray, other: np.ndarray) -> np.ndarray:
    return same & other


def _is_negative(table: pa.Table, a: slice, wish: int, scores: np.ndarray, same: np.ndarray, other: np.ndarray) -> np.ndarray:
    positive = table.column(f"score_{wish}").to_numpy()[a, None]
    known = table.column(f"known_{wish}").to_numpy()[a, None]
    return ~same & known & (LOWEST * positive <= 100 * scores) & (100 * scores <= HIGHEST * positive)


def _ranked(found: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The first negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; rows for which
    ``is_anchor`` holds are the anchors.  Entries become ``floor(SCALE * x)``,
    and scores are inner products of these.  Positives are the anchor's first
    ``POSITIVES`` other rows of its label; negatives the first ``NEGATIVES`` rows
    of other labels between ``LOWEST`` and ``HIGHEST`` per cent of the positive's
    score.  Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if their id,
    label or vector is null, if the vector is empty or holds a null, non-finite
    or huge entry.  Only vectors of one length are compared.  Of rows that
    repeat an id, the one with the smallest label and vector counts.

    Anchors are sent to the tasks in blocks of bounded size, and each block goes
    once over all rows for positives and once for negatives.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST / SCALE))
    usable = finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    length = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (
        vectors.where(usable)
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("numbers"), is_anchor.alias("is_anchor"))
        .where(length < LONGEST**2)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "numbers", "is_anchor")).alias("row"))
        .select("vec_id", "row.*", F.size("row.numbers").alias("size"))
    )
    rows = stored(rows, "scaled-vectors")
    results = []
    for size, count in sorted(tuple(x) for x in rows.where("is_anchor").groupBy("size").count().collect()):
        alike = rows.where(F.col("size") == size)
        blocks = count * size // BLOCK_NUMBERS + 1
        in_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        for block in range(blocks):
            anchors = alike.where(F.col("is_anchor") & (in_block == block)).select("vec_id", "label", "numbers").toArrow()
            if anchors.num_rows:
                results.append(_negatives_of(alike.select("vec_id", "label", "numbers"), anchors))
    if not results:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)
    return reduce(DataFrame.unionAll, results)


def _negatives_of(rows: DataFrame, anchors: pa.Table) -> DataFrame:
    positives = stored(_ranked(_search(rows, anchors, POSITIVES, 1, _is_positive), ["anchor_id"], POSITIVES), "positives")
    found = positives.toArrow()  # POSITIVES per anchor of this block at most
    place = {x: i for i, x in enumerate(anchors.column("vec_id").to_pylist())}
    at = np.array([place[x] for x in found.column("anchor_id").to_pylist()], dtype=np.int64)
    scores = np.zeros((anchors.num_rows, POSITIVES), dtype=np.int64)
    known = np.zeros((anchors.num_rows, POSITIVES), dtype=bool)
    wish = found.column("rank").to_numpy() - 1
    scores[at, wish], known[at, wish] = found.column("score").to_numpy(), True
    for i in range(POSITIVES):
        anchors = anchors.append_column(f"score_{i}", pa.array(scores[:, i])).append_column(f"known_{i}", pa.array(known[:, i]))
    candidates = _search(rows, anchors, NEGATIVES, POSITIVES, _is_negative)
    negatives = stored(_ranked(candidates, ["anchor_id", "wish"], NEGATIVES), "negatives")
    chosen = positives.select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("wish"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(chosen, ["anchor_id", "wish"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
