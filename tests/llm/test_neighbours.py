"""Nearest neighbours against a comparison of every query with every row."""

import itertools

import numpy as np
import pytest

from shoplytics.llm import neighbours, queries


def plain(rows, asked, k):
    """(query_id, rank, vec_id) by exact products; an id counts once, by its best row."""
    out = []
    for q, x in asked:
        best = {}
        for i, y in rows:
            if i != q:
                best[i] = max(best.get(i, -np.inf), float((x * y).sum()))
        out += [(q, r + 1, i) for r, i in enumerate(sorted(best, key=lambda i: (-best[i], i))[:k])]
    return sorted(out)


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = neighbours.hilbert(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_clusters_copies_and_odd_rows(spark):
    """A third of all rows are copies of one vector; some rows take no part."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 8)) * 3
    values = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 8)) * 0.3
    values[1000:2000] = values[1000]
    ids = np.arange(3000)
    ids[5] = 7
    odd = [(9000, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8), (9060, [None] * 8), (9080, [1.0]), (None, [99.0] * 8)]
    table = [(int(i), v.tolist(), "clash") for i, v in zip(ids, values)] + [(i, v, None) for i, v in odd]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, score string").repartition(4)
    asked = vectors.where("vec_id % 20 = 0")
    found = neighbours.search(vectors, asked, k=5, window=64).collect()
    rows = list(zip(ids.tolist(), values))
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == plain(rows, [r for r in rows if r[0] % 20 == 0], 5)
    exact = dict(rows)
    assert all(r.score == (exact[r.query_id] * exact[r.vec_id]).sum() for r in found if r.vec_id != 7)
    near = neighbours.search(vectors, asked, k=5, window=64, complete=False).collect()
    assert len({(r.query_id, r.vec_id) for r in near} & {(r.query_id, r.vec_id) for r in found}) > 0.5 * len(found)


def test_fewer_rows_than_wanted(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.5, 0.1])], "vec_id long, embedding array<float>")
    found = neighbours.search(vectors, vectors.where("vec_id = 1"), k=20).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == [(1, 2), (2, 3)]


@pytest.mark.parametrize("rows", [[], [(20, None)], [(20, [1.0])]])
def test_nothing_to_find(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert neighbours.search(vectors, vectors).collect() == []


def test_result_of_the_stored_table(spark, sf0001):
    rows = [(r.vec_id, np.array(r.embedding)) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    found = queries.nearest_embeddings(spark, sf0001).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == plain(rows, [r for r in rows if r[0] % 20 == 0], 20)
