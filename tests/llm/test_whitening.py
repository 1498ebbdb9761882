"""Whitening against a plain eigendecomposition of the covariance."""

import numpy as np
import pytest

from shoplytics.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def plain(values, steps, offset):
    """Exact deviations, and variances and whitened components by numpy's eigensolver."""
    x = [[int(np.floor(c * steps)) + offset for c in row] for row in values]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in x])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    return deviation, variances[::-1], (centred @ directions / np.sqrt(np.abs(variances)))[:, ::-1]


def test_rows_match_a_plain_version(spark):
    """Rows that cannot take part are left out; repeated rows and a null id stay."""
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.2]) + 7).tolist()
    values[1] = values[0]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i if i != 5 else None, v, "clash") for i, v in enumerate(values)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = whitening.fit(vectors, components=4, steps=64, offset=1_000_000)
    found = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    deviation, variances, white = plain(values, 64, 1_000_000)
    assert model.count == 300 and len(found) == 300
    np.testing.assert_allclose(model.variances, variances[:4], rtol=1e-10)
    np.testing.assert_allclose(model.total, variances.sum(), rtol=1e-10)
    sign = np.sign(white[0, :4]) * np.sign(found[0].whitened)
    for i in range(300):
        row = found[i if i != 5 else None]
        assert int(row.deviation) == deviation[i]
        np.testing.assert_allclose(np.array(row.whitened) * sign, white[i, :4], atol=1e-9)
    assert whitening.identity_error(vectors, model) < 1e-9


def test_deviation_beyond_a_long_stays_exact(spark):
    vectors = spark.createDataFrame([(1, [0.0, 3.0]), (2, [4e9, 1.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(vectors, whitening.fit(vectors, steps=64)).collect()
    assert [int(r.deviation) for r in found] == [(4 * 10**9 * 64) ** 2 + 128**2] * 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (2, [None])]])
def test_no_vectors(spark, rows):
    assert whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<float>")) is None


def test_equal_rows_have_no_components(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    model = whitening.fit(vectors)
    assert [(int(r.deviation), r.whitened) for r in whitening.whiten(vectors, model).collect()] == [(0, []), (0, [])]


def test_directions_of_repeated_and_missing_variances():
    rng = np.random.default_rng(4)
    for stretch in (np.repeat([3.0, 2.0, 1.0], 12), np.repeat([2.0, 0.0], 9), np.ones(7), 10.0 ** -np.arange(12), np.zeros(3)):
        size = len(stretch)
        r = np.linalg.qr(np.diag(stretch) @ np.linalg.qr(rng.normal(size=(size, size)))[0], mode="r")
        values, directions = whitening.principal_directions(r)
        np.testing.assert_allclose(values, np.sort(stretch**2)[::-1], atol=1e-14)
        np.testing.assert_allclose(directions.T @ directions, np.eye(size), atol=1e-13)
        np.testing.assert_allclose(r.T @ r @ directions, directions * values, atol=1e-11)


def test_result_of_the_stored_table(spark, sf0001):
    rows = queries.whitened_embeddings(spark, sf0001).toPandas()
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").toPandas()
    deviation, variances, white = plain(table.embedding.tolist(), 64, 1_000_000)
    wide = rows.pivot(index="vec_id", columns="component", values="whitened").loc[table.vec_id].to_numpy()
    np.testing.assert_allclose(wide * np.sign(wide[0] * white[0, :32]), white[:, :32], atol=1e-8)
    assert rows.drop_duplicates("vec_id").set_index("vec_id").deviation.loc[table.vec_id].tolist() == deviation
    np.testing.assert_allclose(rows.explained[rows.component == 2].unique(), variances[1] / variances.sum(), rtol=1e-9)
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9 and (rows.n == len(table)).all()
