"""Benchmark passages against a search for every window of every item."""

import random
import re

from shoplytics.llm.decontaminate import contamination, remove

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(docs, items, size):
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        spans = [m.span() for m in WORD.finditer(lower(text))]
        w = WORD.findall(lower(text))
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        joined = []
        for i in sorted(hit):
            if i - 1 in hit:
                joined[-1][1] = spans[i][1]
            else:
                joined.append(list(spans[i]))
        out[doc] = (len(w), len(hit), sorted(found), joined)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "É", "5", "d-e", "ß"]
    phrase = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, phrase(rng.randint(1, 12))) for i in range(6, 30)] + [(1, None), (2, ""), (3, "..."), (30, "zz b"), (31, "zz b")]
    docs = [(i, phrase(rng.randint(0, 60)).upper()) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "!?"), (103, "ZZ, b"), (104, "b zz"), (105, items[3][1]), (106, "a b " * 40_000)]
    found = contamination(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int"),
        spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, spans int"),
        span_words=4,
    ).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"], [list(s) for s in r.spans]) for r in found} == brute_force(docs, items, 4)


def test_items_in_several_blocks(spark, monkeypatch):
    from shoplytics.llm import decontaminate

    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 3)
    docs = spark.createDataFrame([(1, "x one two three y four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, "six seven eight")], "item_id long, text string")
    row = contamination(docs, items, span_words=3).first()
    assert (row.n_hit, row["items"]) == (6, ["1", "2"])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert contamination(docs, none).first().n_hit == 0
    assert contamination(docs.limit(0), none).collect() == []


def test_remove_keeps_the_other_text_and_columns(spark):
    docs = spark.createDataFrame([(1, "Été: one, two THREE! end", "k"), (2, None, None)], "doc_id long, text string, spans string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert sorted(map(tuple, remove(docs, items).collect())) == [(1, "Été: ! end", "k"), (2, None, None)]
