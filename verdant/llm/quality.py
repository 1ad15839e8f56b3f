"""Quality scores from learned vectors of words, word pairs and character n-grams.

A text is the average of the vectors of all its parts, and a softmax over that
average gives the score.  Parts share a table of hashed places, so that words
never seen before still have the vectors of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import stored, text_or_empty
from verdant.llm.words import batches_of_texts
from verdant.session import read_table

# Labelled texts, at most about, from which a classifier is fitted.
FIT_ROWS = 5_000
THRESHOLD = 0.3
# Places in the table of vectors, as a power of two, and the length of a vector.
TABLE_BITS, VECTOR_SIZE = 17, 8
NGRAMS = (3, 4)
TEXT_CHARS = 500_000

_FACTOR = np.uint32(0x9E3779B1)
_BYTE_VALUES = np.random.default_rng(2).integers(1, 2**32, 256, dtype=np.uint32)
# White space and control characters all count as one space.
_BYTE_VALUES[:33] = _BYTE_VALUES[32]


@dataclass(frozen=True)
class QualityModel:
    """What each place of the table adds to the log-odds of a good text, averaged over a text's parts."""

    table: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for text, place in text_parts(texts):
            total += np.bincount(text, self.table[place], minlength=len(texts))
            count += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def _places(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * kind)
    return (mixed >> np.uint32(32 - TABLE_BITS)).astype(np.int32)


def text_parts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In several steps, the text that each part is in, and the part's place in the table.

    Parts are words (between white space, as written), pairs of words in a row,
    and n-grams of bytes inside a word with the spaces around it.  All pairs of
    a word with itself are one part.  Whole texts are read, long ones in pieces
    of ``TEXT_CHARS`` characters, which bounds the memory; no part spans two pieces.
    """
    pieces = [(i, text[at : at + TEXT_CHARS]) for i, text in enumerate(texts) for at in range(0, len(text), TEXT_CHARS)]
    owner = np.array([i for i, _ in pieces], dtype=np.int64)
    for first, some in batches_of_texts([piece for _, piece in pieces], TEXT_CHARS):
        for piece, place in _parts(some):
            yield owner[first + piece], place


def _parts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data = [b"  " + text.encode("utf-8", "replace") + b"  " for text in texts]
    owner = np.repeat(np.arange(len(data), dtype=np.int32), [len(x) for x in data])
    buffer = np.frombuffer(b"".join(data), dtype=np.uint8)
    space = buffer <= 32
    values = _BYTE_VALUES[buffer]
    edges = np.flatnonzero(np.diff(space))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    if not len(starts):
        return
    lengths = ends - starts
    place = np.arange(len(buffer)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(buffer)]))
    powers = np.cumprod(np.full(max(place.max(), lengths.max()) + 1, _FACTOR), dtype=np.uint32)
    words = np.add.reduceat(np.where(space, np.uint32(0), values * powers[place]), starts, dtype=np.uint32)
    yield owner[starts], _places(words, 0)
    together = owner[starts][1:] == owner[starts][:-1]
    pairs = np.where(words[:-1] == words[1:], np.uint32(1), words[:-1] * _FACTOR + words[1:])
    yield owner[starts][1:][together], _places(pairs[together], 1)
    for n in NGRAMS:
        size = len(buffer) - n + 1
        hashes, broken = np.zeros(size, dtype=np.uint32), np.zeros(size, dtype=bool)
        for i in range(n):
            hashes = hashes * _FACTOR + values[i : i + size]
            if 0 < i < n - 1:
                broken |= space[i : i + size]
        at = np.flatnonzero(~broken)
        yield owner[at], _places(hashes[at], n)


def fit_vectors(
    bags: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 5, rate: float = 10.0, seed: int = 0
) -> QualityModel:
    """Stochastic gradient descent on the log loss, one text at a time, with a falling rate.

    A bag holds the places of a text's parts and the share of each.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (2**TABLE_BITS, VECTOR_SIZE)).astype(np.float32) / VECTOR_SIZE
    outputs, bias = np.zeros((2, VECTOR_SIZE), dtype=np.float32), np.zeros(2)
    steps, step = rounds * len(bags), 0
    for _ in range(rounds):
        for i in rng.permutation(len(bags)):
            places, shares = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            own = vectors[places]
            mean = shares @ own
            logits = outputs @ mean + bias
            chance = np.exp(logits - logits.max())
            error = (np.arange(2) == good[i]) - chance / chance.sum()
            vectors[places] = own + np.outer(now * shares, error @ outputs).astype(np.float32)
            outputs += (now * np.outer(error, mean)).astype(np.float32)
            bias += 0.02 * now * error
    return QualityModel(vectors @ (outputs[1] - outputs[0]), float(bias[1] - bias[0]))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
            counts = sum((np.bincount(place, minlength=2**TABLE_BITS) for _, place in text_parts([text])), np.zeros(2**TABLE_BITS))
            places = np.flatnonzero(counts)
            shares = (counts[places] / max(1, counts.sum())).astype(np.float32)
            yield pa.RecordBatch.from_pydict(
                {"places": [places.astype(np.int32).tobytes()], "shares": [shares.tobytes()], "good": [good]}
            )


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit a model to whole texts of ``docs`` whose ``labels`` (``doc_id``, ``quality``) are 1 for good or 0 for bad.

    At most about ``fit_rows`` labelled ids are used, chosen by a hash.  A
    document with several labels counts as bad if one of them is 0, and rows
    that repeat a ``doc_id`` with the same text count once.  If all labels are
    equal or there are none, every text gets the share of good ones as its score.
    The driver holds at most one table's worth of places (1 MB) per chosen text.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good, count = marks.agg(F.coalesce(F.sum((F.col("quality") == 1).cast("long")), F.lit(0)), F.count("*")).first()
    even = QualityModel(np.zeros(2**TABLE_BITS), float(np.log((good + 1) / (count - good + 1))))
    if good in (0, count):
        return even
    share = int(min(1.0, fit_rows / count) * 1_000_003) + 1
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share)
    chosen = chosen.select("doc_id", (F.col("quality") == 1).alias("good"))
    texts = docs.select("doc_id", text_or_empty()).join(F.broadcast(chosen), "doc_id")  # about fit_rows ids
    sample = stored(texts.dropDuplicates().select("text", "good"), "quality-sample")
    rows = sample.mapInArrow(_bags, "places binary, shares binary, good boolean").collect()
    # The order of rows depends on the tasks; the steps of the fit must not.
    rows.sort(key=lambda row: (bytes(row["places"]), bytes(row["shares"]), row["good"]))
    if len({row["good"] for row in rows}) < 2:
        return even
    bags = [(np.frombuffer(row["places"], dtype=np.int32), np.frombuffer(row["shares"], dtype=np.float32)) for row in rows]
    return fit_vectors(bags, np.array([row["good"] for row in rows], dtype=int))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each whole text, a row per row of ``docs``.

    Null and empty texts get the score of a text without any known part.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one number per place of the table

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(sent.value.scores(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty()).mapInArrow(score, f"doc_id {kind}, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scores = quality_scores(docs, fit_quality(docs, labels))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted"))
