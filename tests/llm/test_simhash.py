from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from texts import documents

from verdant.llm.components import components, spanning_links
from verdant.llm.simhash import fingerprint, fingerprint_links, keep_first_of_each_group, linked_pairs, near_duplicates


def reachable(nodes, links):
    """Smallest node that each node can reach, by following links one at a time."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def similar(bits, most):
    return [(i, j) for i in range(len(bits)) for j in range(i) if bin(bits[i] ^ bits[j]).count("1") <= most]


def some_fingerprints(rng, n):
    """Fingerprints in clusters around a few centres, so that many are close."""
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip = lambda x: x ^ sum(1 << i for i in rng.sample(range(64), rng.choice((0, 1, 2, 3, 5))))
    return [flip(flip(rng.choice(centres))) for _ in range(n)]


def test_fingerprint_counts_every_shingle():
    def plain(text):
        words = re.findall(r"[^ \t-\r]+", text)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0

    for text in ("", " \n", "a", "a b", "a b c", "a b a b a b a", "é ñ\x0bü x \xa0 y", "w " * 60_000):
        assert fingerprint(text) == plain(text)
    assert fingerprint("Ab É c") == fingerprint("aB É C") != fingerprint("ab é c")
    # A no-break space is part of a word.
    assert fingerprint("a\xa0b") != fingerprint("a b")


def test_index_finds_exactly_the_similar_pairs():
    rng = random.Random(2)
    for _ in range(30):
        bits = some_fingerprints(rng, rng.randint(0, 60))
        bits = list(dict.fromkeys(bits))
        group = np.zeros(len(bits), dtype=int)
        a, b = linked_pairs(group, np.array(bits, dtype="<u8"), 2)
        assert sorted((max(x), min(x)) for x in zip(a.tolist(), b.tolist())) == sorted(similar(bits, 2))


def test_spanning_links_reach_the_same_nodes():
    rng = random.Random(3)
    for _ in range(50):
        n = rng.randint(1, 30)
        links = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(0, 30))]
        pairs = np.array(links, dtype=int).reshape(-1, 2)
        a, b = spanning_links(pairs[:, 0], pairs[:, 1], n)
        assert len(a) < n and reachable(range(n), zip(a.tolist(), b.tolist())) == reachable(range(n), links)


def test_components_of_chains_stars_and_circles(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    mixed = [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    links = [*chain, *star, *mixed, (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a is not None and a != b]
    assert found == reachable({x for link in links for x in link}, links)


def test_links_join_what_brute_force_joins(spark):
    bits = list(dict.fromkeys(some_fingerprints(random.Random(5), 400)))
    rows = [(i, x - 2**64 if x >= 2**63 else x) for i, x in enumerate(bits)]
    links = fingerprint_links(spark.createDataFrame(rows, "node long, bits long"))
    found = {r.node: r.component for r in components(links).collect()}
    expected = reachable(range(len(bits)), similar(bits, 2))
    assert {i: found.get(i, i) for i in expected} == expected


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(4, text), (2, text), (9, text + " end"), (3, None), (5, ""), (5, ""), (None, text), (7, "other words")]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(4, 2), (2, 2), (3, 3), (5, 3), (None, 2), (7, 7)} <= found
    kept = keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {2, 3, 7, None} <= set(ids) <= {2, 3, 7, 9, None} and len(ids) == len(set(ids))
    twice = documents(spark, [(1, "a b c"), (1, "a b c"), (1, None), (2, "a b c")])
    assert sorted((r.doc_id, r.text or "") for r in keep_first_of_each_group(twice).collect()) == [(1, ""), (1, "a b c")]
    assert near_duplicates(documents(spark, {})).collect() == []
