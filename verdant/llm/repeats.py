"""Remove passages that repeat earlier text, wherever they stand and whatever surrounds them.

Every string of LENGTH bytes has an anchor, its short substring with the least
hash, so equal strings have equal anchors.  Neighbouring strings mostly share
one, and such a run of strings is a segment.  Spark groups segments by anchor:

* an anchor that occurs once repeats nothing;
* where all segments of an anchor are equal, all but the earliest are repeats;
* where they differ, as at the ends of a shared passage, a Burrows-Wheeler
  transform of the different ones tells which strings they have in common.

Where too many segments differ for one transform, they are cut into shorter
ones by longer anchors, which fewer of them share, and grouped again.  The
longest anchor is a whole string, so nothing is left to compare in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.decontamination import suffix_array
from verdant.llm.tables import stored, stored_meanwhile, text_or_empty
from verdant.session import read_table

LENGTH = 100
ANCHOR = 20
# Bytes of text whose anchors are sought at a time, and bytes in one transform: few enough for a processor's cache.
SLICE_BYTES, TRANSFORM_BYTES = 150_000, 60_000
# Different segments of one anchor that are compared in one transform.  Where there are
# more, they are grouped again by longer anchors.
MOST_SEGMENTS = 2_000
# Parts in which segments are grouped by anchor.
SHARES = 4

_BYTE_VALUES = np.random.default_rng(2).integers(1, 2**64, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * _FACTOR + b
    return x ^ (x >> np.uint64(29))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each substring of ``length`` bytes, from hashes of half the length."""
    if length == 1:
        return _BYTE_VALUES[data]
    half = (length + 1) // 2
    hashes = _string_hashes(data, half)
    return _mixed(hashes[: len(data) - length + 1], hashes[length - half :])


def segments(data: np.ndarray, ends: np.ndarray, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """Segments of texts that stand one after another in ``data`` and end at ``ends``.

    ``start`` is the first string of a segment, ``n`` their number, ``anchor``
    the hash of their anchor and ``content`` that of all bytes they cover.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return {"start": none, "n": none, "anchor": none, "content": none}
    value = _string_hashes(data, anchor)
    place, width, wanted = np.arange(len(value), dtype=np.int32), 1, LENGTH - anchor + 1
    hashes = value
    while width < wanted:  # the least hash among twice as many neighbours, the first one if they are equal
        step = min(width, wanted - width)
        first = value[:-step] <= value[step:]
        value, place = np.where(first, value[:-step], value[step:]), np.where(first, place[:-step], place[step:])
        width += step
    text = np.searchsorted(ends, np.arange(len(place)), side="right")
    inside = np.arange(len(place)) + LENGTH <= ends[text]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])])
    n = np.diff(np.r_[new, len(place)])
    start, n = new[inside[new]], n[inside[new]]
    # Three strings of 64 bytes cover the segment.
    cover, last = _string_hashes(data, 64), n + LENGTH - 1 - 64
    content = _mixed(_mixed(cover[start], cover[start + last // 2]), cover[start + last] + n.astype(np.uint64))
    return {"start": start, "n": n, "anchor": hashes[place[start]].view(np.int64), "content": content.view(np.int64)}


def string_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and for each whether its first ``length`` symbols differ from those before it.

    A string w has an interval in the order of suffixes.  From it and the
    Burrows-Wheeler transform follow the intervals of all strings cw.  Going
    breadth first, by length, each boundary between suffixes is met when the
    length of their common prefix is reached, so values are set in increasing
    order.  The search stops at ``length``: boundaries not met by then separate
    suffixes that agree in at least as many symbols.
    """
    # Symbols are at most 256, so seven of them fit in one number to start from.
    padded, sevens = np.r_[text, np.zeros(6, dtype=np.int64)], np.zeros(len(text), dtype=np.int64)
    for i in range(7):
        sevens = sevens * 512 + padded[i : i + len(text)]
    order = suffix_array(np.unique(sevens, return_inverse=True)[1], length + 1, known=7)
    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    target = np.empty(len(text), dtype=np.int64)
    target[by_symbol] = np.arange(len(text))
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(len(text), len(text)), np.full(len(text), -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    is_met = np.zeros(len(text) + 1, dtype=bool)
    low, high = np.array([0]), np.array([len(text)])
    for _ in range(length):
        size = high - low
        of = np.repeat(np.arange(len(low)), size)
        row = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        # The first and last row of each symbol in an interval bound the interval of the longer string.
        new_low = np.sort(target[row[previous[row] < low[of]]])
        new_high = np.sort(target[row[following[row] >= high[of]]]) + 1
        new = ~is_met[new_high]
        low, high = new_low[new], new_high[new]
        is_met[high] = True
        if not len(low):
            break
    is_met[0] = True
    return order, is_met[:-1]


def repeated_strings(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, the starts of those LENGTH-byte strings that an earlier piece, or itself further left, has too."""
    sizes = np.array([len(x) + 1 for x in pieces])
    text = np.frombuffer(b"".join(x + b"\0" for x in pieces), dtype=np.uint8).astype(np.int64) + 1
    first = np.cumsum(sizes) - sizes
    text[first + sizes - 1] = 0
    order, is_new = string_classes(text, LENGTH)
    group = np.cumsum(is_new) - 1
    piece = np.searchsorted(first, order, side="right") - 1
    whole = order + LENGTH < first[piece] + sizes[piece]
    order, group, piece = order[whole], group[whole], piece[whole]
    earliest = np.full(len(text), len(text))
    np.minimum.at(earliest, group, order)
    repeated = np.sort(order[order != earliest[group]])
    cuts = np.searchsorted(repeated, np.r_[first, len(text)])
    return [repeated[a:b] - start for a, b, start in zip(cuts[:-1], cuts[1:], first)]


def _find_segments(batches: Iterator[pa.RecordBatch], anchor: int) -> Iterator[pa.RecordBatch]:
    def found(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in texts])
        own = segments(np.frombuffer(b"".join(texts), dtype=np.uint8), ends, anchor)
        text = np.searchsorted(ends, own["start"], side="right")
        start = own["start"] - np.r_[0, ends][text]
        doc_id, row = (pa.array([x[i] for x in ids], pa.int64()).take(pa.array(text)) for i in (0, 1))
        columns = [own["anchor"], own["content"], start.astype(np.int32), own["n"].astype(np.int32)]
        names = ["doc_id", "row", "anchor", "content", "start", "n"]
        return pa.RecordBatch.from_arrays([doc_id, row, *map(pa.array, columns)], names)

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, row, text in zip(*(batch.column(x) for x in ("doc_id", "row", "text"))):
            ids.append((doc_id.as_py(), row.as_py()))
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield found(ids, texts)
                ids, texts, size = [], [], 0
        if texts:
            yield found(ids, texts)


def _common_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the segments of each anchor; several anchors share a transform."""
    for batch in batches:
        groups = batch.column("pieces").to_pylist()
        while groups:
            held, size = [], 0
            while groups and size < TRANSFORM_BYTES:
                held += (group := groups.pop())
                size += sum(len(x["data"]) for x in group)
            held.sort(key=lambda x: (x["at"]["doc_id"] is not None, *(x["at"][k] or 0 for k in ("doc_id", "row", "start"))))
            found = repeated_strings([x["data"] for x in held])
            rows = [x["at"]["row"] for x, own in zip(held, found) for _ in own]
            starts = np.concatenate([own + x["at"]["start"] for x, own in zip(held, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(starts), pa.array(np.ones(len(rows), dtype=np.int32))],
                ["row", "start", "n"],
            )


def repeated_passages(docs: DataFrame, anchor: int = ANCHOR) -> DataFrame:
    """``row`` and ``start``, ``n`` for runs of strings that occur earlier.

    ``docs`` has ``doc_id``, ``row`` and ``text``, a string or its bytes;
    ``anchor`` is the length of the anchors, at most that of a string.
    """
    texts = docs.select("doc_id", "row", F.col("text").cast("binary"))
    found = texts.mapInArrow(partial(_find_segments, anchor=anchor), "doc_id long, row long, anchor long, content long, start int, n int")
    at = F.struct("doc_id", "row", "start").alias("at")
    with stored_meanwhile(found.select("anchor", "content", "n", at), "segments") as found:
        # One share of the anchors after another, so that only a share of the segments is shuffled at a time.
        shares, n_shares = [], SHARES if anchor == ANCHOR else 1
        for i in range(n_shares):
            share = found.where(F.pmod("anchor", F.lit(n_shares)) == i)
            anchors = share.groupBy("anchor").count().where("count > 1").select("anchor")
            shares.append(stored(share.join(anchors, "anchor"), "shared-segments"))
    shared = reduce(DataFrame.unionAll, shares)
    kinds = stored(
        shared.groupBy("anchor", "content").agg(F.min("at").alias("first"), F.max("n").alias("n"), F.count("*").alias("uses")),
        "segment-kinds",
    )
    equal = kinds.where("uses > 1").select("anchor", "content", "first")
    equal = shared.join(equal, ["anchor", "content"]).where("at != first").select("at.row", "at.start", "n")

    differing = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    # The bytes of one segment of each kind, taken from its document.
    data = F.substring(F.col("text").cast("binary"), F.col("first.start") + 1, F.col("n") + LENGTH - 1)
    pieces = (
        kinds.join(differing, "anchor")
        .withColumn("row", F.col("first.row"))
        .join(docs.select("row", "text"), "row")
        .select("anchor", F.struct(F.col("first").alias("at"), data.alias("data")).alias("piece"))
    )
    with stored_meanwhile(pieces, "segment-texts") as pieces:
        common = _strings_in_common(pieces, anchor)
    return equal.unionByName(common)


def _strings_in_common(pieces: DataFrame, anchor: int) -> DataFrame:
    """Runs of strings in the different segments of an anchor that an earlier one of them has, too."""
    many = pieces.groupBy("anchor").count().where(F.col("count") > MOST_SEGMENTS).select("anchor")
    many = stored(many, "frequent-anchors")
    grouped = pieces.join(many, "anchor", "left_anti").groupBy("anchor").agg(F.collect_list("piece").alias("pieces"))
    common = stored(grouped.select("pieces").mapInArrow(_common_strings, "row long, start int, n int"), "common-strings")
    if many.isEmpty():
        return common

    # Segments take the place of documents, numbered in the order of their texts.
    frequent = pieces.join(many, "anchor", "left_semi").select("piece.*").orderBy("at")
    frequent = frequent.select("at", "at.doc_id", F.monotonically_increasing_id().alias("row"), F.col("data").alias("text"))
    frequent = stored(frequent, "frequent-segments")
    runs = repeated_passages(frequent.drop("at"), LENGTH - (LENGTH - anchor) // 4)
    runs = runs.join(frequent.select("row", "at"), "row").select("at.row", (F.col("at.start") + F.col("start")).alias("start"), "n")
    return common.unionByName(runs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data, spans = text.as_py().encode(), []
            for start, n in sorted((x["start"], x["n"]) for x in runs.as_py() or ()):
                end = start + n + LENGTH - 1
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            edges = [0, *(x for span in spans for x in span.values()), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(spans)
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, spans_type), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Take out every byte that lies in a LENGTH-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same one; rows that repeat an id count in stored order.  Texts are
    compared as UTF-8 bytes as they came, not as they are left.  Columns:
    ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the
    remaining bytes).  Null texts count as empty.
    """
    # The numbers depend on how Spark splits the rows, which can change between scans, so they are given out once.
    docs = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text_or_empty())
    docs = stored(docs, "numbered-documents")
    runs = repeated_passages(docs).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    runs = stored(runs, "repeated-runs")
    return (
        docs.join(runs, "row", "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "runs")
        .mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier text, in how many runs, and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
