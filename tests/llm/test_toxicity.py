from __future__ import annotations

import random

import numpy as np
from texts import documents

from verdant.llm.toxicity import fit_classifier, fit_positive_unlabelled, present_words, remove_toxic, toxicity_scores

# The texts and their harmless marker words are made up for the tests.
PLAIN = [f"word{i}" for i in range(200)]
MARKED = [f"nasty{i}" for i in range(5)]


def corpus(rng, n):
    """Texts of which every fifth is toxic, and who is."""
    toxic = {i for i in range(n) if i % 5 == 0}
    some = lambda i: rng.choices(PLAIN, k=rng.randint(20, 80)) + (rng.choices(MARKED, k=3) if i in toxic else [])
    return {i: " ".join(rng.sample(words := some(i), len(words))) for i in range(n)}, toxic


def test_scores_hold_for_texts_without_labels(spark):
    texts, toxic = corpus(random.Random(8), 2000)
    odd = [(9001, None), (9002, ""), (None, "nasty1 nasty2 nasty3"), (9003, "nasty0 nasty4 word1 " * 30_000)]
    docs = documents(spark, [*texts.items(), *odd, (5, texts[5])])
    marks = [(i, int(i in toxic), "x") for i in range(1000)] + [(None, 1, "x"), (3, None, "x"), (10, 1, "x")]
    classifier = fit_classifier(docs, spark.createDataFrame(marks, "doc_id long, toxic int, text string"))
    rows = toxicity_scores(docs, classifier).collect()
    assert len(rows) == docs.count()
    scores = {row.doc_id: row.score for row in rows}
    held_out = range(1000, 2000)
    wrong = [i for i in held_out if (scores[i] >= 0.3) != (i in toxic)]
    assert len(wrong) <= 10
    assert 0 <= scores[9001] == scores[9002] < 0.3 <= scores[9003] <= 1 and scores[None] >= 0.3
    kept = remove_toxic(docs, classifier)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, score in scores.items() if score < 0.3}


def test_no_examples_or_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, {1: "a", 2: None})
    assert {row.score < 0.5 for row in toxicity_scores(docs, fit_classifier(docs, none)).collect()} == {True}
    empty = documents(spark, {})
    assert toxicity_scores(empty, fit_classifier(empty, none)).collect() == []


def test_toxic_texts_among_the_unlabelled_do_not_count_as_clean():
    rng = np.random.default_rng(9)
    positive = np.c_[np.ones(500), rng.integers(0, 2, 500)]
    unlabelled = np.c_[np.r_[np.ones(400), np.zeros(1600)], rng.integers(0, 2, 2000)]
    weights, bias = fit_positive_unlabelled(positive, unlabelled, prior=0.2)
    score = lambda x: 1 / (1 + np.exp(-bias - x @ weights))
    assert score(np.array([1, 0])) > 0.8 and score(np.array([0, 1])) < 0.2


def test_each_word_of_a_text_counts_once():
    text, word = present_words(["a b A", "", "b", "É é"])
    assert text.tolist() == [0, 0, 2, 3, 3]
    assert len(set(word.tolist())) == 4
