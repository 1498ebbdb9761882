"""Repeated runs of lines against a comparison of all lines."""

import random

import numpy as np

from shoplytics.llm.lines import drop_repeated_lines


def brute_force(docs, min_words):
    """Compares all lines at every distance, and removes each longest match whole."""
    texts = {doc: text.split("\n") if text is not None else [] for doc, text in sorted(docs)}
    places, codes, sizes, known = [], [], [], {}
    for doc, lines in texts.items():
        for i, words in enumerate(x.split() for x in lines):
            if words:
                places.append((doc, i))
                codes.append(known.setdefault(tuple(words), len(known)))
                sizes.append(len(words))
        places.append(None)
        codes.append(-len(places))
        sizes.append(0)
    codes, total, gone = np.array(codes), np.concatenate(([0], np.cumsum(sizes))), {doc: set() for doc in texts}
    for distance in range(1, len(codes)):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes[distance:] == codes[:-distance], [0])))) + distance
        for first, stop in edges.reshape(-1, 2):
            if total[stop] - total[first] >= min_words:
                gone[places[first][0]].update(range(places[first][1], places[stop - 1][1] + 1))
    return {
        doc: ("\n".join(x for i, x in enumerate(lines) if i not in gone[doc]) if gone[doc] else dict(docs)[doc], len(lines), len(gone[doc]))
        for doc, lines in texts.items()
    }


def test_matches_brute_force(spark):
    rng = random.Random(11)
    pool = [" ".join(rng.choice("abcdé") for _ in range(rng.randint(0, 6))) for _ in range(12)]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "\n\n"), (73, "a b c d e f g h"), (74, "  a b\tc d e f g h "), (75, "a b c d\ne f g h"), (76, "x y\n" * 5000)]
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, runs int")
    found = {r.row.doc_id: (r.row.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(table, 7).collect()}
    assert found == brute_force(docs, 7)


def test_a_short_line_at_the_end_of_a_run_goes_too(spark):
    run = "one two three four five six seven eight nine ten\nshort end"
    docs = spark.createDataFrame([(1, f"{run}\nown"), (2, f"other\n{run}\nelse")], "doc_id long, text string")
    assert {r.row.doc_id: r.row.text for r in drop_repeated_lines(docs, 10).collect()} == {1: f"{run}\nown", 2: "other\nelse"}


def test_a_passage_in_every_document_stays_once(spark):
    passage = "one two three four five\nsix seven eight nine ten"
    docs = spark.createDataFrame([(i, f"own {i}\n{passage}\nend {i}") for i in range(300)], "doc_id long, text string")
    kept = {r.row.doc_id: r.row.text for r in drop_repeated_lines(docs, 10).collect()}
    assert [d for d, t in kept.items() if passage in t] == [0]
    assert kept[7] == "own 7\nend 7"


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_that_share_an_id_keep_their_own_text(spark):
    """A repeated id, with another text or the same, never costs a line that stands nowhere else."""
    run = "one two three four five\nsix seven eight nine ten"
    texts = [(1, f"{run}\nfirst"), (2, f"{run}\nsecond"), (2, "own words of this row\nand more of its words\nlast"), (3, "a b c d e f g h i j"), (3, "a b c d e f g h i j"), (None, run)]
    found = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), 10).collect()
    assert sorted((r.row.doc_id or 0, r.row.text) for r in found) == [
        (0, run), (1, f"{run}\nfirst"), (2, texts[2][1]), (2, "second"), (3, texts[3][1]), (3, texts[3][1])
    ]
