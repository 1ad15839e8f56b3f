from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import documents

from verdant.llm import quality
from verdant.llm.quality import fit_quality, fit_vectors, quality_scores, text_parts
from verdant.session import read_table

# The texts are made up for the tests.
WORDS = [f"{a}{b}{c}" for a in ("ba", "de", "lo") for b in ("ri", "su", "na", "mo") for c in ("t", "l", "n", "s")]


def corpus(rng, n):
    """Texts of which every fourth has its words in capitals, and which are good."""
    bad = {i for i in range(n) if i % 4 == 0}
    texts = {i: " ".join(rng.choices(WORDS, k=rng.randint(10, 60))) for i in range(n)}
    return {i: text.upper() + "!!" if i in bad else text for i, text in texts.items()}, bad


def test_held_out_texts_are_told_apart(spark):
    texts, bad = corpus(random.Random(3), 1200)
    odd = [(9001, None), (9002, ""), (None, "LORIT DESUN"), (9003, "BARIT DESUL LONAN " * 70_000), (9004, "é" * 3)]
    docs = documents(spark, [*texts.items(), *odd, (5, texts[5])])
    marks = [(i, int(i not in bad), "x") for i in range(600)] + [(None, 1, "x"), (3, None, "x"), (8, 0, "x")]
    model = fit_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int, text string"))
    rows = quality_scores(docs, model).collect()
    assert len(rows) == docs.count()
    scores = {row.doc_id: row.score for row in rows}
    assert sum((scores[i] < 0.3) != (i in bad) for i in range(600, 1200)) <= 6
    assert scores[9001] == scores[9002] and scores[9003] < 0.3 and all(0 <= x <= 1 for x in scores.values())


@pytest.mark.parametrize("marks, low, high", [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.7, 0.8), ([(1, 0)], 0.3, 0.4)])
def test_labels_that_do_not_tell_anything_give_one_score(spark, marks, low, high):
    docs = documents(spark, {1: "a", 2: None})
    model = fit_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
    scores = {row.score for row in quality_scores(docs, model).collect()}
    assert len(scores) == 1 and low <= scores.pop() <= high
    assert quality_scores(documents(spark, {}), model).collect() == []


def test_parts_are_words_pairs_and_ngrams():
    texts = ["ab abcd", "", " x\tx x ", "é"]
    counts = np.zeros(len(texts), dtype=int)
    for text, _ in text_parts(texts):
        counts += np.bincount(text, minlength=len(texts))
    expected = []
    for text in texts:
        words = [word.encode() for word in text.split()]
        grams = sum(max(0, len(word) + 2 - n + 1) for word in words for n in quality.NGRAMS)
        expected.append(len(words) + max(0, len(words) - 1) + grams)
    assert counts.tolist() == expected


def test_long_texts_give_the_parts_of_their_pieces(monkeypatch):
    text = "one two three four"
    whole = sorted(p for _, place in text_parts([text[:8], text[8:]]) for p in place.tolist())
    monkeypatch.setattr(quality, "TEXT_CHARS", 8)
    assert sorted(p for _, place in text_parts([text[:8]]) for p in place.tolist())
    pieces = sorted(p for _, place in text_parts([text[:8], text[8:16], text[16:]]) for p in place.tolist())
    assert sorted(p for _, place in text_parts([text]) for p in place.tolist()) == pieces != whole


def test_descent_separates_two_places():
    bags = [(np.array([i % 2]), np.ones(1, dtype=np.float32)) for i in range(200)]
    model = fit_vectors(bags, np.arange(200) % 2)
    assert model.table[0] + model.bias < -1 and model.table[1] + model.bias > 1


def test_stored_documents(spark, small):
    rows = quality.document_quality(spark, small)
    assert rows.columns == ["doc_id", "held_out", "score", "predicted"]
    found = rows.join(read_table(spark, small, "labels"), "doc_id")
    assert rows.count() == read_table(spark, small, "documents").count()
    assert rows.where("predicted != int(score >= 0.3) OR score NOT BETWEEN 0 AND 1").count() == 0
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    assert rows.where(held_out != F.col("held_out")).count() == 0
    assert found.where("NOT held_out AND predicted = quality").count() >= 0.9 * found.where("NOT held_out").count()
