"""Held-out accuracy on made-up labelled texts, and odd input."""

import random

from shoplytics.llm import toxicity


def made_up(rng, toxic):
    """Invented prose; a toxic text holds a few words of a made-up insult vocabulary."""
    words = ["".join(rng.choice(["an", "er", "tion", "the", "re", "ou"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 150))]
    for _ in range(rng.randint(2, 4) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(["grumblog", "Snarkwit", "blorfic", "vexomud" + rng.choice(["an", "er"])]))
    return " ".join(words)


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (1001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(601, None), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.row.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(found[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 600]
    assert sum(held) / len(held) > 0.95
    assert found[1000] == found[1001] < 0.5
    assert all(0 <= s <= 1 for s in found.values())


def test_a_beginning_that_ordinary_texts_also_use_can_mark_toxic_ones():
    """Made-up texts: toxic ones repeat a beginning that one ordinary text in eight holds once."""
    toxic = [toxicity._fragments(f"own{i} " + "grolmichung " * 8) for i in range(40)]
    ordinary = [toxicity._fragments(f"other{i}" + " grolmichung" * (i % 8 == 0)) for i in range(400)]
    assert any(m.startswith(b" grol") for m in toxicity._markers(toxic, ordinary))
    one_long = [toxicity._fragments("rareword " * 900)] + [toxicity._fragments("own") for i in range(39)]
    assert not any(m.startswith(b" rare") for m in toxicity._markers(one_long, ordinary))


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}) == 1
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels)).collect() == []
