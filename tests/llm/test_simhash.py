"""Near duplicates against a brute-force comparison of every pair."""

import random

import numpy as np
import pytest
import xxhash

from shoplytics.llm import simhash


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest id reachable, by comparing all pairs."""
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in prints}


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one two", "ÀÉ Straße x", "a " * 70_000]
    for _ in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append("\n".join(base).upper())
    rows = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {d: plain_fingerprint(t) for d, t, _ in rows}
    assert {d: f for d, (f, _) in found.items()} == prints
    assert {d: c for d, (_, c) in found.items()} == groups(prints, 2)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("limit", [2, 64])
def test_links_connect_all_close_fingerprints(spark, distance, limit):
    """A small limit sends the crowded buckets of a cluster through the shared points."""
    rng = random.Random(distance)
    centre, prints = rng.getrandbits(64), {0, 2**64 - 1}
    for _ in range(120):
        near = centre
        for _ in range(rng.randint(0, 5)):
            near ^= 1 << rng.randrange(64)
        prints |= {near, rng.getrandbits(64)}
    rows = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(f - 2**64 if f >= 2**63 else f, i) for i, f in rows.items()], "fingerprint long, rep long")
    found = {i: i for i in rows}
    from shoplytics.llm.graph import components

    edges = simhash.links(table, distance, limit)
    assert all(bin(rows[u] ^ rows[v]).count("1") <= distance for u, v in edges.collect())
    found |= {r.node: r.component for r in components(edges).collect()}
    assert found == groups(rows, distance)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_thresholds_are_the_cheapest_that_add_up():
    rng = np.random.default_rng(1)
    costs = np.concatenate([np.zeros((50, 3, 1)), np.cumsum(rng.random((50, 3, 3)), axis=2)], axis=2)
    found = simhash.allocate(costs, 0)
    for row, chosen in zip(costs, found):
        options = [(a, b, -a - b) for a in range(-1, 3) for b in range(-1, 3) if -1 <= -a - b <= 2]
        best = min(sum(row[i, t + 1] for i, t in enumerate(o)) for o in options)
        assert chosen.sum() == 0 and np.isclose(sum(row[i, t + 1] for i, t in enumerate(chosen)), best)
