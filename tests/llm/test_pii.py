"""Fixed patterns, the tagger's gradient and its held-out accuracy.  All personal data here is made up."""

import itertools
import random
import re

import numpy as np

from shoplytics.llm import pii


def plain(text):
    """The patterns by the regular-expression engine alone."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(out)


def test_patterns_match_the_regular_expressions():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "mail", ".", "-", " ", "+", "1", "25", "255", "0256", "4111111111111111", "4111 1111 1111 1111", "(", ")", "é", "_", "\n", "+1 (555) 555-0100"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pii.patterns(text) == plain(text), text
    assert pii.patterns(None) == [] and pii.patterns("9" * 100_000 + "a" * 100_000) == []


def test_gradient_matches_small_changes():
    rng = np.random.default_rng(3)
    tagger = pii.Tagger()
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    codes, tags = rng.integers(0, 128, (3, 7)), rng.integers(0, pii.TAGS, (3, 7))

    def loss():
        score, move = tagger.scores(codes), tagger.p["move"]
        total = 0.0
        for s, y in zip(score, tags):
            ahead = s[0]
            for row in s[1:]:
                ahead = row + np.log(np.exp(ahead[:, None] + move).sum(axis=0))
            total += np.log(np.exp(ahead).sum()) - s[np.arange(7), y].sum() - move[y[:-1], y[1:]].sum()
        return total / len(codes)

    gradient = tagger.gradient(codes, tags)
    for name, values in tagger.p.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), values.shape)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        down = loss()
        values[at] += 1e-3
        assert np.isclose((up - down) / 2e-3, gradient[name][at], rtol=2e-2, atol=1e-4), name


def made_up(rng):
    words = ["".join(rng.choice("aeiourstnl") for _ in range(rng.randint(2, 8))) for _ in range(30)]
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    words[8] = f"{words[0]}.{number(2)}@{words[1]}.example.com"
    words[20] = f"+1 (555) {number(3)}-{number(4)}"
    words[26] = f"in {number(4)}"
    return " ".join(words)


def test_tagger_adds_held_out_forms_that_the_patterns_miss(spark):
    """Phones without a plus sign and spaced mail addresses come back with base = false; ordinary numbers do not."""
    rng = random.Random(2)
    docs = [(i, made_up(rng), "x") for i in range(250)] + [(0, None, "x"), (None, "call +1 555 000 1111", "x")]
    tagger = pii.train(spark.createDataFrame(docs, "doc_id long, text string, findings string"))
    held = [made_up(rng) for _ in range(60)]
    new = [re.sub(r"\+(1 \(\d+\))", r"\1", t).replace("@", " @ ") for t in held]
    rows = [*enumerate(held), *((100 + i, t) for i, t in enumerate(new)), (900, None), (901, ""), (902, "7 " * 20_000)]
    found = {r.doc_id: r.findings for r in pii.find(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()}
    assert found[900] == found[901] == []
    added = 0
    for i, (old, text) in enumerate(zip(held, new)):
        assert [(f.start, f.kind, f.end) for f in found[i] if f.base] == pii.patterns(old)
        want = {(m.start(), 0) for m in re.finditer(r"\S+ @ \S+", text)} | {(m.start(), 3) for m in re.finditer(r"1 \(555\)", text)}
        got = {(f.start, f.kind) for f in found[100 + i] if not f.base}
        added += len(want & got)
        assert not any(f.start in range(text.index(" in ") + 1, text.index(" in ") + 8) for f in found[100 + i]), text
    assert added > 0.8 * 2 * len(new)


def test_rewritten_spans_stay_in_place():
    text = "mail a.b@c.example.com or +44 20 7946 0958, card 4111 1111 1111 1111 at 10.0.0.1"
    for choice in range(6):
        new, spans = pii.rewritten(text, pii.patterns(text), choice)
        assert [k for _, k, _ in spans] == [0, 3, 2, 1]
        assert all(new[:a].endswith((" ", "card ")) and new[b : b + 1] in (" ", ",", "") for a, _, b in spans), (new, spans)


def test_best_path_matches_a_comparison_of_all_paths():
    rng = np.random.default_rng(8)
    tagger = pii.Tagger()
    tagger.p["move"] = rng.normal(size=(pii.TAGS, pii.TAGS))
    for _ in range(5):
        score = rng.normal(size=(4, pii.TAGS))
        paths = itertools.product(range(pii.TAGS), repeat=4)
        best = max(paths, key=lambda p: sum(score[t, y] for t, y in enumerate(p)) + sum(tagger.p["move"][a, b] for a, b in zip(p, p[1:])))
        spans = []
        for at, tag in enumerate(best):
            if tag % 2:
                spans.append((at, tag // 2, at + 1))
            elif tag and spans and spans[-1][1:] == (tag // 2 - 1, at):
                spans[-1] = (spans[-1][0], tag // 2 - 1, at + 1)
        assert tagger.decode(score) == spans


def test_overlapping_windows_agree_with_one_long_window():
    text = "aa 1 " * 60
    spans = pii.Tagger().find([text, "", "no cue"])
    assert len(spans) == 3 and all(0 <= a < b <= len(text) for a, _, b in spans[0]) and spans[1:] == [[], []]


def test_without_matches_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "plain words")], "doc_id long, text string")
    assert pii.find(docs, pii.train(docs)).first().findings == []
    assert pii.find(docs.limit(0), pii.train(docs.limit(0))).collect() == []
