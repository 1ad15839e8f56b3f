from __future__ import annotations

import random
import re

import pytest
from texts import documents

from verdant.llm import decontamination
from verdant.llm.decontamination import benchmark_matches, remove_contaminated

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    """Hit words and items, by comparing every window of every item with every place in the text."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(10, len(own))
        for window in {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add("" if item_id is None else str(item_id))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [10**9, 600])
def test_equals_comparing_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_CHARS", 500)
    rng = random.Random(6)
    some = lambda n: rng.choices(["a", "B", "é", "c1", "dd"], [9, 3, 1, 1, 1], k=n)
    items = [(i, " ".join(some(rng.randint(8, 30)))) for i in range(25)]
    items += [(30, "x Y z"), (31, None), (32, ""), (None, "only here, without id"), (3, items[3][1]), (33, "…")]
    texts = [(i, " - ".join(some(rng.randint(0, 60)))) for i in range(60)]
    texts += [(100 + i, f"k {item}. {item or ''}\n k") for i, item in items if i is not None]
    texts += [(200, None), (201, ""), (None, "only here without id"), (202, "x y"), (203, "z"), (204, "X-y-Z " * 20_000)]
    benchmark = spark.createDataFrame([(*x, "z") for x in items], "item_id long, text string, doc_id string")
    rows = benchmark_matches(documents(spark, texts), benchmark).collect()
    assert len(rows) == len(texts)
    clean = remove_contaminated(documents(spark, texts), benchmark)
    assert sorted(str(row.doc_id) for row in clean.collect()) == sorted(str(row.doc_id) for row in rows if not row.matches)
    found = {row.doc_id: row for row in rows}
    for i, text in texts:
        row = found[i]
        if i == 204:
            assert (row.n_words, [tuple(x) for x in row.matches], row.items) == (60_000, [(0, 60_000)], ["30"])
        elif i != 103:
            hit = {x for a, b in row.matches for x in range(a, b)}
            assert (row.n_words, hit, row.items) == plain(text, items), text


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(documents(spark, {}), benchmark).collect() == []
    row = benchmark_matches(documents(spark, {1: "a b"}), benchmark).first()
    assert (row.n_words, row.matches, row.items) == (2, [], [])
