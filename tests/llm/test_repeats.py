from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from texts import documents

from verdant.llm import repeats
from verdant.llm.repeats import LENGTH, repeated_strings, string_classes, without_repeats
from verdant.session import shared_root


def test_transform_separates_exactly_the_different_strings():
    rng = np.random.default_rng(1)
    for _ in range(40):
        text = np.r_[rng.integers(1, 3, rng.integers(1, 80)), 0]
        for length in (1, 3, 7):
            order, is_new = string_classes(text, length)
            string = lambda i: tuple(text[i : i + length])
            for i in range(1, len(order)):
                if min(len(text) - order[i], len(text) - order[i - 1]) > length:
                    assert is_new[i] == (string(order[i]) != string(order[i - 1])), (text, length, i)


def test_repeated_strings_of_pieces():
    rng = random.Random(2)
    base = bytes(rng.choices(range(97, 105), k=400))
    pieces = [base[:180], base[50:230], b"ab" * 90, base[90:250] + b"\0\1", base[:99]]
    seen, expected = set(), []
    for piece in pieces:
        starts = []
        for i in range(len(piece) - LENGTH + 1):
            if piece[i : i + LENGTH] in seen:
                starts.append(i)
            seen.add(piece[i : i + LENGTH])
        expected.append(starts)
    assert [x.tolist() for x in repeated_strings(pieces)] == expected


def plain(texts):
    """Remaining bytes and number of cuts, string by string in order of the ids."""
    seen, result = set(), []
    for i, text in sorted(texts, key=lambda x: (x[0] is not None, x[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for start in range(len(data) - LENGTH + 1):
            string = data[start : start + LENGTH]
            if string in seen:
                gone[start : start + LENGTH] = True
            seen.add(string)
        kept = bytes(x for x, out in zip(data, gone) if not out)
        result.append((i, len(data), kept, int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return result


@pytest.mark.parametrize("most_segments", [2000, 3])
def test_equals_comparing_every_string(spark, monkeypatch, most_segments):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", most_segments)
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages = [some(rng.randint(60, 400)) for _ in range(8)]
    line = some(60)
    texts = [(i, "".join(rng.choice([some(rng.randint(0, 150)), rng.choice(passages), line]) for _ in range(5))) for i in range(120)]
    texts += [(200 + i, texts[7][1]) for i in range(5)]
    texts += [(300, None), (301, ""), (302, "x" * 5000), (303, "ab" * 900), (304, "x" * 100), (305, "x" * 99), (None, texts[3][1])]
    texts += [(305, "x" * 101), (306, "\0" * 300)]
    rng.shuffle(texts)
    rows = without_repeats(documents(spark, texts)).collect()
    order = lambda x: (x[0] is not None, x[0] or 0, x[1])
    found = sorted(((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in rows), key=order)
    assert [x for x in found if x[0] != 305] == [x for x in sorted(plain(texts), key=order) if x[0] != 305]


def test_frequent_segments_are_regrouped_in_few_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", 20)
    made, find = [], repeats.repeated_passages

    def counted(docs, *anchor):
        made.append((docs.count(), *anchor))
        return find(docs, *anchor)

    monkeypatch.setattr(repeats, "repeated_passages", counted)
    rng = random.Random(6)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(130)
    texts = [(i, some(100) + passage + some(100)) for i in range(60)]
    rows = without_repeats(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in rows) == plain(texts)
    # Both ends of the passage differ in every text; each step passes on few segments of a text, not its strings.
    assert len(made) > 1 and all(n <= 4 * len(texts) for n, *_ in made)


def test_rows_split_differently_in_a_later_scan(spark, tmp_path):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    texts = [(i, "".join(rng.choices("abcdefgh ", k=50)) + (passage if i % 3 == 0 else "")) for i in range(60)]
    documents(spark, texts).repartition(6).write.parquet(f"{tmp_path}/documents")
    result = without_repeats(spark.read.parquet(f"{tmp_path}/documents"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        rows = result.collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in rows) == plain(texts)


def test_no_documents(spark):
    assert without_repeats(documents(spark, {})).collect() == []


def test_tables_of_single_steps_are_removed(spark):
    text = "".join(random.Random(5).choices("abcdef ", k=400))
    docs = spark.createDataFrame([(i, text[i:] + str(i)) for i in range(4)], "doc_id long, text string")
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.iterdir()) if root.exists() else set()
    assert len(without_repeats(docs).collect()) == 4
    made = {path.name.rsplit("-", 1)[0] for path in set(root.iterdir()) - before}
    assert "numbered-documents" in made and not made & {"segments", "segment-texts"}
