"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

No text has to be marked as clean.  The unlabelled texts hold toxic ones too,
at a rate (the prior) that the risk estimator takes out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import stored, text_or_empty
from verdant.llm.words import batches_of_texts, word_hashes
from verdant.session import read_table

# Texts of each kind, at most about, from which a classifier is fitted.
FIT_ROWS = 10_000
# Words that tell toxic from unlabelled texts best, and how many standard errors they have to differ.
FEATURES, LEAST_Z = 1024, 5.0
THRESHOLD = 0.3
TEXT_CHARS = 4_000_000


@dataclass(frozen=True)
class Classifier:
    """A logistic model over the presence of words; ``words`` are their hashes in ascending order."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        text, word = present_words(texts, self.words)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[word], minlength=len(texts))))


def present_words(texts: list[str], words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, word) that occurs, once: words as places in ``words``, or as hashes where none are given."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    for first, part in batches_of_texts(texts, TEXT_CHARS):
        hashes, text = word_hashes(part)
        hashes = hashes.view(np.int64)
        if words is not None:
            place = np.searchsorted(words, hashes)
            known = (words[np.minimum(place, len(words) - 1)] == hashes) if len(words) else np.zeros(len(hashes), bool)
            hashes, text = place[known], text[known]
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(text)]
        found.append((text[new] + first, hashes[new]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-6
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    With the score s and the sigmoid loss, the risk is
    ``prior * mean_P (1 - s) + max(0, mean_U s - prior * mean_P s)``.
    The second term estimates the loss on clean texts.  It can't be negative in
    truth, so where it is on the sample, the step goes back up to undo the
    overfitting.
    """
    n = positive.shape[1]
    theta, first, second = (np.zeros(n + 1, dtype=np.float32) for _ in range(3))
    theta[-1] = np.log(prior / (1 - prior))
    with_bias = lambda x: np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    p, u = with_bias(positive), with_bias(unlabelled)
    for step in range(1, steps + 1):
        on_p, on_u = (1 / (1 + np.exp(-np.clip(x @ theta, -30, 30))) for x in (p, u))
        clean_risk = on_u.mean() - prior * on_p.mean()
        of_p, of_u = p.T @ (on_p * (1 - on_p)) / len(p), u.T @ (on_u * (1 - on_u)) / len(u)
        up, down = -prior * of_p, of_u - prior * of_p
        slope = up + down if clean_risk >= 0 else -down
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _telling_words(sample: DataFrame, sizes: dict[bool, int]) -> np.ndarray:
    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, word = present_words(batch.column("text").to_pylist())
            toxic = np.array(batch.column("is_toxic").to_pylist(), dtype=bool)[text]
            words, place = np.unique(word, return_inverse=True)
            counts = [pa.array(np.bincount(place[x], minlength=len(words))) for x in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(words), *counts], ["word", "toxic", "other"])

    counts = sample.mapInArrow(occurring, "word long, toxic long, other long").groupBy("word")
    p, u = F.col("toxic") / sizes[True], F.col("other") / sizes[False]
    both = (F.col("toxic") + F.col("other")) / sum(sizes.values())
    error = F.sqrt(both * (1 - both) * (1 / sizes[True] + 1 / sizes[False]))
    z = F.when(error > 0, F.abs(p - u) / error)
    rows = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .select("word", z.alias("z"))
        .where(F.col("z") >= LEAST_Z)
        .orderBy(F.desc("z"), "word")
        .limit(FEATURES)
        .collect()
    )
    return np.sort(np.array([row["word"] for row in rows], dtype=np.int64))


def _share(id_column: str, share: float) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) < int(share * 1_000_003) + 1


def fit_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier to whole texts of ``docs``.

    ``labels`` (``doc_id``, ``toxic``) marks toxic documents with 1.  Only these
    serve as examples.  Rows with 0 tell nothing but the prior: the share of 1
    among all labels.  At most about ``FIT_ROWS`` toxic and ``FIT_ROWS``
    unlabelled texts are read, chosen by a hash of their id.  Without a toxic
    or an unlabelled text, every text gets the prior as its score.
    """
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_toxic, n_marks = marks.agg(F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0)), F.count("*")).first()
    prior = min((n_toxic + 0.5) / (n_marks + 10), 0.5)
    toxic = marks.where("toxic = 1").where(_share("doc_id", min(1.0, FIT_ROWS / max(n_toxic, 1)))).select("doc_id")
    texts = docs.select("doc_id", text_or_empty())
    unlabelled = texts.where(_share("doc_id", min(1.0, FIT_ROWS / max(docs.count(), 1))))
    sample = stored(
        texts.join(F.broadcast(toxic), "doc_id", "left_semi")  # FIT_ROWS ids at most
        .select("text", F.lit(True).alias("is_toxic"))
        .unionByName(unlabelled.select("text", F.lit(False).alias("is_toxic"))),
        "toxicity-sample",
    )
    sizes = {False: 0, True: 0} | {row["is_toxic"]: row["count"] for row in sample.groupBy("is_toxic").count().collect()}
    if not all(sizes.values()):
        return Classifier(np.zeros(0, dtype=np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    words = _telling_words(sample, sizes)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, word = present_words(batch.column("text").to_pylist(), words)
            present = np.zeros((batch.num_rows, max(1, len(words))), dtype=np.uint8)
            present[text, word] = 1
            rows = pa.array([x.tobytes() for x in np.packbits(present, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), rows], ["is_toxic", "present"])

    rows = sample.mapInArrow(describe, "is_toxic boolean, present binary").collect()
    of = lambda kind: np.frombuffer(b"".join(bytes(r["present"]) for r in rows if r["is_toxic"] == kind), dtype=np.uint8)
    present = [np.unpackbits(of(kind).reshape(sizes[kind], -1), axis=1)[:, : len(words)] for kind in (True, False)]
    return Classifier(words, *fit_positive_unlabelled(*present, prior))


def toxicity_scores(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each whole text; null and empty texts score as texts without words."""
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(sent.value.scores(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty()).mapInArrow(score, f"doc_id {kind}, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, chosen by id, whose labels no classifier sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier that never saw the labels of the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scores = toxicity_scores(docs, fit_classifier(docs, labels))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted"))


def remove_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts score below the threshold."""
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(texts.tolist()) < THRESHOLD)

    return docs.where(is_clean(text_or_empty()))
