"""Measures against a plain computation, and limits that follow each group."""

import random
import re

from shoplytics.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, twice = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            twice |= {j for i in places for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def test_measures_match_a_plain_computation(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "a\x0bb\x0cc\rd", "É𝄞 |#|", "\n\n a\n a\na\n", "x " * 3000, "a b c d e f g h\n" * 3]
    for _ in range(150):
        pool = rng.choice(["ab", "abcdef", "abcdefghijklmnop"])
        texts.append("".join(rng.choice(pool) + rng.choice([" ", " ", "\n", "  ", "  "]) for _ in range(rng.randint(1, 80))))
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.assess(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(7)
    prose = lambda mark: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) + mark for _ in range(60))
    rows = [(i, prose(""), "en", "news") for i in range(60)] + [(i, prose("$"), "en", "prices") for i in range(100, 160)]
    rows += [(200, prose("$"), "en", "news"), (201, "short", "en", "news"), (202, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.assess(docs).collect() if r.kept}
    assert kept == {r[0] for r in rows} - {200, 201, 202}


def test_empty_table(spark):
    assert quality.assess(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
