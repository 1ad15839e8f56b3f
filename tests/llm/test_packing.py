from __future__ import annotations

from collections import defaultdict

import numpy as np
from texts import documents

from verdant.llm.packing import _fixed_by_dominance, pack_pieces, plan_sequences, token_pieces
from verdant.llm.tokenizing import read_tokenizer, tokenizer_file


def fewest(items, capacity):
    """The least number of sequences, by trying every placement."""
    items, best = sorted(items, reverse=True), len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - items[i]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = np.random.default_rng(3)
    over = 0
    for _ in range(200):
        lengths = rng.integers(3, 21, rng.integers(1, 9))
        counts = np.bincount(lengths, minlength=21)
        least = fewest(lengths.tolist(), 20)
        left = counts.copy()
        fixed = sum(x.copies for x in _fixed_by_dominance(left, 20))
        assert fixed + fewest(np.repeat(np.arange(21), left).tolist(), 20) == least
        over += sum(x.copies for x in plan_sequences(counts, 20)) - least
    assert over <= 2


def test_large_plans_hold_every_piece_and_waste_little():
    counts = np.bincount(np.random.default_rng(4).integers(1, 1025, 500_000), minlength=1025)
    plan = plan_sequences(counts, 1024)
    held = np.zeros(1025, dtype=int)
    for layout in plan:
        assert sum(length * n for length, n in layout.items) <= 1024
        for length, n in layout.items:
            held[length] += n * layout.copies
    assert (held == counts).all()
    assert sum(x.copies for x in plan) <= 1.01 * (counts * np.arange(1025)).sum() / 1024


def test_pieces_follow_each_other_without_gaps(spark):
    texts = [(1, "a b " * 2000), (2, None), (3, ""), (None, "no id"), (4, "x y z"), (4, "x y z"), (5, "k " * 1023)]
    pieces = token_pieces(documents(spark, texts), read_tokenizer(tokenizer_file("byte_bpe_50k.json")), end_id=2)
    rows = pack_pieces(pieces).collect()
    sequences, of_document = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        of_document[row.doc_id].append((row.piece, row.start, row.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    assert of_document[2] == of_document[3] == [(0, 0, 1)]
    assert len(of_document[4]) == 2
    long = sorted(of_document[1])
    assert [length for _, _, length in long[1:]] == [1024] * (len(long) - 1)
    assert [start for _, start, _ in long[1:]] == [long[0][2] + 1024 * i for i in range(len(long) - 1)]


def test_nothing_to_pack(spark):
    assert pack_pieces(spark.createDataFrame([], "length long, name string")).collect() == []
