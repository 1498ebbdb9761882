"""Repeated passages against a dictionary of every window."""

import hashlib
import random

import pytest

from shoplytics.llm import substrings


def plain(docs, size):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            if key in seen:
                gone |= set(range(i, i + size))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("window", [1, 5, 8])
def test_matches_brute_force(spark, monkeypatch, window):
    """Small groups and hash ranges, so that documents of many groups share passages."""
    monkeypatch.setattr(substrings, "GROUP_BYTES", 2000)
    monkeypatch.setattr(substrings, "RANGE_HASHES", 300)
    rng = random.Random(window)
    passages = [[rng.choice("abcdefghijklmné") * rng.randint(1, 3) for _ in range(rng.randint(3, 30))] for _ in range(12)]
    docs = []
    for i in range(150):
        text = [w for _ in range(rng.randint(0, 4)) for w in (rng.choice(passages) if rng.random() < 0.5 else [f"u{rng.random()}"] * rng.randint(1, 9))]
        docs.append((i * 7 - 300, rng.choice([" ", "\n", "\t "]).join(text)))
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, "z " * 5000), (2004, docs[3][1]), (2005, docs[3][1])]
    table = spark.createDataFrame([(*d, 3) for d in docs], "doc_id long, text string, group int")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.remove_repeats(table, window).collect()}
    assert found == plain(docs, window)


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_missing_and_repeated_ids(spark):
    """Rows without an id come first; rows that share one go by their texts, and nothing is lost."""
    rows = [(None, "a b c d e"), (1, "x a b c d"), (1, "own words of it"), (1, "own words of it"), (None, None)]
    found = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 0, 0), (0, 5, 0), (1, 4, 0), (1, 4, 4), (1, 5, 4)]
