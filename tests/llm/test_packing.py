"""Every word is packed once, no sequence breaks a rule, and little room is wasted."""

import random
from collections import Counter

from shoplytics.llm import queries, simhash
from shoplytics.llm.packing import best_fit, pack


def test_round_trip_and_rules(spark):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice("abcdefgh") for _ in range(rng.choice([0, 1, 5, 20, 90, 250]))) for i in range(400)}
    texts |= {i: "one of many copies" for i in range(400, 440)}
    texts |= {440: None, 441: "", 442: "x " * 5000}
    sources = {i: rng.choice(["hot", "hot", "a", "b", None]) for i in texts}
    docs = spark.createDataFrame([(i, t, sources[i], 0) for i, t in texts.items()], "doc_id long, text string, source string, pack int")
    rows = pack(docs, capacity=100, per_source=3).collect()
    covered = {i: [] for i in texts}
    for row in rows:
        assert row.n_tokens == sum(p.n_words + 1 for p in row.pieces) <= 100
        assert max(Counter(sources[p.doc_id] for p in row.pieces).values()) <= 3
        held = [texts[p.doc_id] or "" for p in row.pieces]
        assert len({tuple(t.split()) for t in held}) == len(held)
        for p in row.pieces:
            covered[p.doc_id].append((p.start, p.start + p.n_words))
    for i, spans in covered.items():
        spans.sort()
        assert spans and spans[0][0] == 0 and spans[-1][1] == len((texts[i] or "").split())
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_takes_the_tightest_compatible_sequence():
    # Sequences after the first two pieces: room 4 and room 5.
    assert best_fit([6, 5, 4], [0, 1, 2], [0, 1, 2], 10, 1) == [0, 1, 0]
    assert best_fit([6, 5, 4], [0, 1, 0], [0, 1, 2], 10, 1) == [0, 1, 1]
    assert best_fit([6, 5, 4], [0, 1, 2], [0, 1, 0], 10, 1) == [0, 1, 1]
    assert best_fit([6, 5, 4], [0, 1, 0], [0, 1, 1], 10, 1) == [0, 1, 2]


def test_given_clusters(spark):
    docs = spark.createDataFrame([(1, "a", "s", 7), (2, "b", "t", 7), (3, "c", "u", None)], "doc_id long, text string, source string, grp long")
    packs = [{p.doc_id for p in r.pieces} for r in pack(docs, cluster="grp").collect()]
    assert len(packs) == 2 and {1, 2} not in packs


def test_near_copies_never_share_a_sequence(spark, scratch):
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(words), " ".join([*words[:-1], "changed"]), "quite another text", None]
    docs = spark.createDataFrame([(i if t else None, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] != groups[2]
    packs = [[p.doc_id for p in r.pieces] for r in queries.packed_sequences(spark, scratch).collect()]
    assert not any({0, 1} <= set(p) for p in packs)
    assert sorted((d for p in packs for d in p), key=str) == [0, 1, 2, None]


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
