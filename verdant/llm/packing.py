"""Best-fit packing of token pieces into sequences of a fixed length.

Only the number of pieces of each length matters for how they fit, and there
are no more lengths than the capacity.  So the plan is made from that
histogram on the driver, for all pieces at once, and Spark then gives every
piece its place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.tables import stored
from verdant.llm.tokenizing import read_tokenizer, token_ids, tokenizer_file
from verdant.session import read_table

SEQUENCE_TOKENS = 1024


@dataclass
class Layout:
    """``copies`` sequences that hold the same lengths: ``items`` are (length, how many)."""

    items: list[tuple[int, int]]
    copies: int


def _fixed_by_dominance(counts: np.ndarray, capacity: int) -> list[Layout]:
    """Take out the sets that some best packing must contain, and leave the rest in ``counts``.

    For a longest piece of length L, let k be the longest other piece that fits
    beside it.  The pair is at least as good as any other set with L, because
    whatever stands beside L there can change places with k, if

    * L and k fill the sequence,
    * no two pieces fit beside L, or
    * no three fit beside L, and no two that fit are longer than k together.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            free = capacity - length
            lengths = np.flatnonzero(counts[: free + 1])
            if not len(lengths):
                counts[length] += 1
                own = int(counts[length]) if 2 * length > capacity else 1
                fixed.append(Layout([(length, 1)], own))
                counts[length] -= own
                continue
            partner = int(lengths[-1])
            smallest = np.repeat(lengths[:3], np.minimum(counts[lengths[:3]], 3))[:3]
            dominates = partner == free or smallest[:2].sum() > free or len(smallest) < 2
            if not dominates and (len(smallest) < 3 or smallest.sum() > free):
                dominates = _longest_pair(counts, lengths, free) <= partner
            counts[length] += 1
            if not dominates:
                break
            # The same holds for each further copy until one of the two lengths runs out.
            copies = int(counts[length]) // 2 if partner == length else int(min(counts[length], counts[partner]))
            items = [(length, 2)] if partner == length else [(length, 1), (partner, 1)]
            fixed.append(Layout(items, copies))
            for item, n in items:
                counts[item] -= n * copies
    return fixed


def _longest_pair(counts: np.ndarray, lengths: np.ndarray, free: int) -> int:
    """The largest sum of two pieces that is at most ``free``; 0 if no two fit."""
    best = np.searchsorted(lengths, free - lengths, side="right") - 1
    second = np.where(best >= 0, lengths[np.maximum(best, 0)], -free)
    alone = (second == lengths) & (counts[lengths] < 2)
    second[alone] = np.where(best[alone] > 0, lengths[np.maximum(best[alone] - 1, 0)], -free)
    return max(0, int((lengths + second).max(initial=0)))


def _best_fit(counts: np.ndarray, capacity: int) -> list[Layout]:
    """Place the pieces in ``counts``, longest first, where the least room is left over."""
    open_by_room: dict[int, list[Layout]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for n, copies in ((each, full), (rest, 1)):
                    if n and copies:
                        open_by_room.setdefault(capacity - n * length, []).append(Layout([(length, n)], copies))
                break
            layout = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
            each = min(room // length, left)
            copies = min(layout.copies, left // each)
            if copies < layout.copies:
                open_by_room.setdefault(room, []).append(Layout(layout.items, layout.copies - copies))
            filled = Layout([*layout.items, (length, each)], copies)
            open_by_room.setdefault(room - each * length, []).append(filled)
            left -= each * copies
    return [layout for layouts in open_by_room.values() for layout in layouts]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Layout]:
    """Layouts that hold ``counts[length]`` pieces of each length in few sequences.

    Dominating sets are fixed first, which never costs a sequence; best fit
    places what remains.
    """
    left = np.array(counts, dtype=np.int64)
    return _fixed_by_dominance(left, capacity) + _best_fit(left, capacity)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (``place``), without gathering a length in one task.

    Pieces count within the part of the table they were stored in; the counts of
    earlier parts come on top.
    """
    within = Window.partitionBy("part", "length").orderBy("row")
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (
        pieces.withColumn("within", F.row_number().over(within) - 1)
        .join(bases, ["part", "length"])
        .select("row", "length", (F.col("base") + F.col("within")).alias("place"))
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row a ``sequence_id`` and its ``offset`` there, by its ``length`` (1 to ``capacity``).

    All other columns stay.  Rows of one sequence follow each other from offset
    0 without gaps.  An empty table gives an empty result.
    """
    order = (F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    pieces = stored(pieces.select("*", *order), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]

    # For each length, its pieces fill the layouts in turn: slots[i] starts at piece number starts[i] of its length.
    slots, filled, first = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for layout in plan_sequences(counts, capacity):
        offset = 0
        for length, each in layout.items:
            slots.append((length, filled[length], each, first, offset))
            filled[length] += each * layout.copies
            offset += length * each
        first += layout.copies
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    keys = table[0] * 2**48 + table[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(x).to_numpy().astype(np.int64) for x in ("length", "place"))
            slot = np.searchsorted(keys, length * 2**48 + number, side="right") - 1
            _, start, each, sequence, offset = table[:, slot]
            turn, nth = np.divmod(number - start, each)
            found = [batch.column("row"), pa.array(sequence + turn), pa.array(offset + nth * length)]
            yield pa.RecordBatch.from_arrays(found, ["row", "sequence_id", "offset"])

    # Only numbers went through the steps above; the other columns of a piece move once, to meet its place.
    places = _numbered(pieces.select("part", "row", "length"))
    places = places.mapInArrow(place, "row long, sequence_id long, offset long")
    return pieces.drop("part").join(places, "row").drop("row")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Where a document is cut, its first piece takes what the full ones leave.
    A null or empty text gives one piece with the end id.
    """
    n = (F.octet_length("ids") / 4).cast("long")
    first = F.pmod(n - 1, F.lit(capacity)) + 1
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity))
    return (
        token_ids(docs, tokenizer, end_id)
        .select("doc_id", "ids", first.alias("first"), ((n - first) / capacity).cast("int").alias("last"))
        .select("doc_id", "ids", "first", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("piece"))
        .select("doc_id", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "ids")
        .withColumn("ids", F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
    )


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1024 tokens; one row per piece with its place and the checksum of its ids."""
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer, end_id=2)
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
