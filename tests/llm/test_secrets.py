"""Secrets against the plain patterns, and what the ledger saves.  All credentials here are made up."""

import random
import re

from shoplytics.llm import secrets


def plain(text):
    text, out = text or "", []
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    for m in re.finditer(rf"""({word})["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [(m.start(), 0, m.end())] * (len(m[2]) >= 6)
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_findings_match_the_plain_patterns():
    rng = random.Random(2)
    parts = ["password", "Token", "api_key", "ſecret", "=", ": ", '"', "'", " ", "abc", "é", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "f", "xyz_1", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert secrets.find(text) == plain(text), text
    assert secrets.find(None) == []


def test_only_unseen_content_is_scanned(spark, scratch):
    ledger = f"{scratch}/ledger"
    rows = [(1, "token=abcdef1"), (2, "token=abcdef1"), (3, None), (4, ""), (5, "x" * 100_000), (2, "token=abcdef1")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, blob string")
    size = lambda: spark.read.parquet(ledger).groupBy("blob", "rules").count().count()
    found = secrets.scan(docs, ledger).collect()
    assert sorted((r.doc_id, [tuple(f) for f in r.findings]) for r in found) == sorted((d, plain(t) and [(s, k, e) for s, k, e in plain(t)]) for d, t in rows)
    assert size() == 3
    more = docs.union(spark.createDataFrame([(6, "AKIA" + "B" * 16, "z"), (7, "token=abcdef1", "z")], docs.schema))
    again = {r.doc_id: len(r.findings) for r in secrets.scan(more, ledger).collect()}
    assert (again[6], again[7]) == (1, 1) and size() == 4
    secrets.scan(docs, ledger, rules=secrets.RULES[:1], version="2")
    assert size() == 7


def test_empty_table(spark, scratch):
    assert secrets.scan(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ledger").collect() == []
