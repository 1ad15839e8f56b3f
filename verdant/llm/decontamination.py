"""Find passages of a benchmark in training texts with suffix arrays, and remove the texts that hold them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import text_or_empty
from verdant.llm.words import batches_of_texts, word_hashes
from verdant.session import read_table

WINDOW_WORDS = 10
# Characters of text in one suffix array, and bytes of benchmark text that one pass looks for.
SHARD_CHARS = 4_000_000
BLOCK_BYTES = 32_000_000


@dataclass(frozen=True)
class Passages:
    """Windows of benchmark items: a row of word hashes each, with its length and its item."""

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: list[str]


def benchmark_passages(item_ids: list[str], texts: list[str], window: int = WINDOW_WORDS) -> Passages:
    """Every suffix of an item that has ``window`` words, cut to them; all words of a shorter item."""
    hashes, item = word_hashes(texts)
    first = np.searchsorted(item, np.arange(len(texts) + 1))
    sizes = np.diff(first)
    count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    of = np.repeat(np.arange(len(texts)), count)
    start = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    padded = np.r_[hashes, np.zeros(window, dtype=np.uint64)]
    return Passages(padded[start[:, None] + np.arange(window)], np.minimum(sizes, window)[of], of, item_ids)


def suffix_array(ranks: np.ndarray, depth: int, known: int = 1) -> np.ndarray:
    """Starts of all suffixes of a text, ordered by their first ``depth`` symbols at least.

    ``ranks`` orders them by their first ``known`` symbols.  Each order gives
    that by twice as many: compare the rank of the first half, then that of the
    second.
    """
    while True:
        second = np.r_[ranks[known:] + 1, np.zeros(min(known, len(ranks)), dtype=np.int64)]
        keys = ranks * (len(ranks) + 2) + second
        known *= 2
        order = np.argsort(keys)
        if known >= depth:
            return order
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(np.r_[False, np.diff(keys[order]) > 0])


def find_passages(texts: list[str], passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All verbatim occurrences of the passages in ``texts``.

    Returns the text of each word, then for each occurrence its passage and its
    first and last word (exclusive), all counted over ``texts`` together.
    """
    hashes, text = word_hashes(texts)
    none = np.zeros(0, dtype=np.int64)
    if not len(hashes) or not len(passages.length):
        return text, none, none, none
    # Between two texts stands a number that no passage has, so that matches end there.
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    gaps = np.flatnonzero(np.diff(text)) + 1
    place = np.arange(len(ranks)) + np.searchsorted(gaps, np.arange(len(ranks)), side="right")
    depth = passages.words.shape[1]
    row = np.full(place[-1] + 1 + depth, len(vocabulary), dtype=np.int64)
    row[place] = ranks
    order = suffix_array(row, depth)

    words = np.minimum(np.searchsorted(vocabulary, passages.words), len(vocabulary) - 1)
    used = np.arange(depth) < passages.length[:, None]
    wanted = np.flatnonzero(((vocabulary[words] == passages.words) | ~used).all(axis=1))
    words, used = words[wanted], used[wanted]

    def bound(after: bool) -> np.ndarray:
        """Binary search of all passages at once: the first suffix that is not smaller, or that is larger."""
        low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(order))
        for _ in range(int(len(order)).bit_length()):
            middle = np.minimum((low + high) // 2, len(order) - 1)
            there = row[np.minimum(order[middle][:, None] + np.arange(depth), len(row) - 1)]
            differs = (there != words) & used
            at = differs.argmax(axis=1)
            each = np.arange(len(wanted))
            smaller = np.where(differs.any(axis=1), there[each, at] < words[each, at], after)
            open_ = low < high
            low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
        return low

    low, high = bound(after=False), bound(after=True)
    found = high - low
    which = np.repeat(np.arange(len(wanted)), found)
    at = order[np.repeat(low, found) + np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)]
    start = np.searchsorted(place, at)
    return text, wanted[which], start, start + passages.length[wanted[which]]


def _runs(start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Merge spans that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return [{"start": a, "end": b} for a, b in zip(start[first].tolist(), reach[np.r_[first[1:] - 1, -1]].tolist())]


RESULT = "n_words long, matches array<struct<start: long, end: long>>, items array<string>"


def _search(sent: Broadcast, is_last: bool) -> Callable:
    spans = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = sent.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            matches, items = batch.column("matches").to_pylist(), batch.column("items").to_pylist()
            sizes = np.zeros(len(texts), dtype=np.int64)
            for first, part in batches_of_texts(texts, SHARD_CHARS):
                text, passage, start, end = find_passages(part, passages)
                begin = np.searchsorted(text, np.arange(len(part) + 1))
                sizes[first : first + len(part)] = np.diff(begin)
                order = np.argsort(text[start], kind="stable")
                hit, cuts = np.unique(text[start[order]], return_index=True)
                for i, own in zip(hit.tolist(), np.split(order, cuts[1:])):
                    old = matches[first + i]
                    earlier = [np.array([x[key] for x in old], dtype=np.int64) for key in ("start", "end")]
                    own_spans = [np.r_[a, b[own] - begin[i]] for a, b in zip(earlier, (start, end))]
                    matches[first + i] = _runs(*own_spans)
                    names = {passages.item_ids[x] for x in np.unique(passages.item[passage[own]])}
                    items[first + i] = sorted(names.union(items[first + i]))
            kept = pa.nulls(len(texts), pa.string()) if is_last else batch.column("text")
            found = [pa.array(sizes), pa.array(matches, spans), pa.array(items, pa.list_(pa.string()))]
            names = ["doc_id", "text", "n_words", "matches", "items"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), kept, *found], names)

    return search


def _sent_in_blocks(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The passages of the benchmark, cut into parts that a task can hold whatever its size."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_or_empty())
    n = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    sent = []
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        passages = benchmark_passages([row.item_id for row in rows], [row.text for row in rows], window)
        sent.append(benchmark.sparkSession.sparkContext.broadcast(passages))
    return sent


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where each whole text repeats ``window`` words in a row of a benchmark item.

    Columns: ``doc_id``, ``n_words``, ``matches`` (longest runs of repeated words,
    as word numbers from 0, end exclusive) and ``items`` (their ids as strings, in
    order).  An item with fewer words has to occur whole.  Null and empty texts
    have no words, and a null item id counts as the empty one.

    Tasks build suffix arrays of their own texts and search every suffix of the
    benchmark there, so no text is shuffled.  The benchmark travels to the tasks
    in blocks of bounded size, one pass each.
    """
    blocks = _sent_in_blocks(benchmark, window)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select(
        "doc_id", text_or_empty(), F.expr("array()").cast("array<struct<start: long, end: long>>").alias("matches"),
        F.expr("array()").cast("array<string>").alias("items"),
    )
    for i, sent in enumerate(blocks):
        search = _search(sent, is_last=i == len(blocks) - 1)
        found = found.mapInArrow(search, f"doc_id {kind}, text string, {RESULT}")
    return found.drop("text")


def _is_clean(sent: Broadcast) -> Callable:
    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        clean = np.ones(len(texts), dtype=bool)
        for first, part in batches_of_texts(texts.tolist(), SHARD_CHARS):
            text, _, start, _ = find_passages(part, sent.value)
            clean[first + text[start]] = False
        return pd.Series(clean)

    return is_clean


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, with all columns, that repeat no passage of the benchmark."""
    for sent in _sent_in_blocks(benchmark, window):
        docs = docs.where(_is_clean(sent)(text_or_empty()))
    return docs


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a benchmark, and which items they come from."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
