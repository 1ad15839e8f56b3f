"""Near-duplicate texts by the bits in which their SimHash fingerprints differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.components import components, spanning_links
from verdant.llm.tables import stored, text_or_empty
from verdant.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS, BLOCK = 64, 8
# Fingerprints searched at a time; a node of the index holds at most 2 ** (MAX_BITS * BLOCK) of them.
SEARCHED = 100_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in the hashes of more than half of the text's word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles], dtype="<u8")
    set_in = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 50_000):
        bits = np.unpackbits(hashes[start : start + 50_000].view(np.uint8), bitorder="little").reshape(-1, BITS)
        set_in += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("<i8"))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(compute, "doc_id long, bits long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the order in which neighbours differ by one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs in one group that differ in at most ``max_bits`` bits.

    In Gray order, fingerprints with the same leading bits stand together.  Such
    a run is a node of the index, with its pattern stored once.  The search
    walks down pairs of nodes, adds up the bits in which their patterns differ,
    and drops a pair of nodes, with all that is below, once the sum is too large.
    """
    order = np.lexsort((gray_rank(bits), group))
    group, bits = group[order], bits[order]
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(bits) else np.zeros(0, dtype=np.int64)
    left = right = np.arange(len(heads))
    differing = np.zeros(len(heads), dtype=np.int64)
    for depth in range(BLOCK, BITS + 1, BLOCK):
        prefix = bits >> np.uint64(BITS - depth)
        below = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (prefix[1:] != prefix[:-1])])
        first = np.searchsorted(below, heads)
        children = np.diff(np.r_[first, len(below)])
        pairs = children[left] * children[right]
        parent = np.repeat(np.arange(len(left)), pairs)
        nth = np.arange(len(parent)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        across = children[right][parent]
        left, right = first[left[parent]] + nth // across, first[right[parent]] + nth % across
        changed = (prefix[below[left]] ^ prefix[below[right]]) & np.uint64(2**BLOCK - 1)
        differing = differing[parent] + np.bitwise_count(changed)
        kept = (left <= right) & (differing <= max_bits)
        left, right, differing, heads = left[kept], right[kept], differing[kept], below
    # Equal fingerprints share a leaf.  They are linked to its first one.
    leaf = np.searchsorted(heads, np.arange(len(bits)), side="right") - 1
    others = np.flatnonzero(heads[leaf] != np.arange(len(bits))) if len(bits) else np.zeros(0, dtype=np.int64)
    apart = left != right
    a = np.r_[heads[left[apart]], heads[leaf[others]]]
    b = np.r_[heads[right[apart]], others]
    return order[a], order[b]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join the same ``node`` values as all pairs within ``max_bits`` differing bits do.

    The top of the index are masked patterns.  Cut into eight blocks, two
    fingerprints that differ in d bits agree in at least 8 - d blocks.  So each
    one goes to a node for every choice of 8 - d blocks and its pattern there.
    The bits left free bound what a node can hold, however many rows there are.
    """
    blocks = [(2**BLOCK - 1) << (BLOCK * i) for i in range(BITS // BLOCK)]
    masks = [sum(kept) for kept in combinations(blocks, len(blocks) - max_bits)]
    signed = [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]
    node = F.explode(
        F.array(
            *(
                F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(mask)).alias("pattern"))
                for i, mask in enumerate(signed)
            )
        )
    )
    groups = (
        prints.select("node", "bits", node.alias("key"))
        .groupBy("key")
        .agg(F.collect_list("node").alias("nodes"), F.collect_list("bits").alias("prints"))
        .where(F.size("nodes") > 1)
        .select("nodes", "prints")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("nodes").offsets.to_numpy())
            start = 0
            while start < len(sizes):
                n = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), SEARCHED, side="right")))
                part = batch.slice(start, n)
                nodes, bits = (part.column(x).flatten().to_numpy() for x in ("nodes", "prints"))
                group = np.repeat(np.arange(n), sizes[start : start + n])[: len(nodes)]
                a, b = spanning_links(*linked_pairs(group, bits.astype("<i8").view("<u8"), max_bits), len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])
                start += n

    return groups.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` reachable over similar fingerprints.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Documents with one fingerprint count once in the search, so groups of
    copies cost no more than single texts.  A document without ``doc_id`` links
    nothing and takes the component of its fingerprint, if another has it.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(fingerprint_links(distinct.where("node IS NOT NULL"), max_bits))
    classes = distinct.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest ``doc_id``.

    Of rows that repeat both that id and its text, one stays.  Rows without
    ``doc_id`` all stay.
    """
    groups = stored(near_duplicates(docs).where("doc_id IS NOT NULL"), "near-duplicates")
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id", "bits").count().where("count > 1").select("doc_id").distinct()
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(docs.columns)
