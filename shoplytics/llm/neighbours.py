"""Nearest neighbours of embeddings by largest inner product.

Finding candidates.  Vectors are projected to a few dimensions in several random
ways, and each projection lies on a grid of its own, shifted at random.  A Hilbert
curve numbers the cells of a grid so that cells with close numbers are close.  All
rows are range-partitioned and sorted by these numbers, and each query is compared
with the rows around it on every curve.

Making the result whole.  The candidates give each query a score to beat.  The rows
lie in cells of one curve, each within a ball; a query then also visits every cell
whose ball could hold a row that beats its score.  Vectors in clusters need few such
visits.  Vectors without any structure need nearly all of them, so the work is then
that of comparing all queries with all rows; ``complete=False`` leaves this part out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.text import mix
from shoplytics.llm.vectors import blocks, dimensions, lists, matrix

#: Dimensions of a projection, and bits of a grid position in each; together at most 63 bits.
AXES, BITS = 7, 9
#: Queries that meet the rows of a cell in one task.
SLICE = 100_000
FOUND = "query_id long, vec_id long, score double"


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of whole numbers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            swap = np.where(x[i] & high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> level & 1
    return place


def curve_keys(values: np.ndarray, curve: int) -> np.ndarray:
    """Places of the vectors' directions on the curve with this number."""
    size = values.shape[1]
    random = np.random.default_rng([size, curve])
    axes = np.linalg.qr(random.normal(size=(size, min(size, AXES))))[0]
    shift = random.random(axes.shape[1])
    # On unrelated directions a projection has about this spread; half the grid covers six of them.
    spread = 1 / np.sqrt(size)
    projected = values / np.linalg.norm(values, axis=1, keepdims=True) @ axes / spread
    cells = ((projected + 6) / 12 + shift) / 2 * (1 << BITS)
    return hilbert(np.clip(cells, 0, (1 << BITS) - 1), BITS)


def best(asked: np.ndarray, ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows among those that reach its bound, as (query_id, vec_id, score).

    Ties go to the smaller id.  A query's own id is left out, and an id that several
    rows share counts once.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    wanted = k + 1 + len(row_ids) - len(np.unique(row_ids))
    if len(rows) > wanted:
        # Of equal vectors only the first can be among the nearest.
        _, same = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)
        first = pd.Series(same).groupby(same).cumcount().to_numpy() < wanted
        rows, row_ids = rows[first], row_ids[first]
    # Products of matrices may differ in the last bits from those of two vectors.
    slack = 1e-13 * np.linalg.norm(asked, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0.0) * np.sqrt(rows.shape[1])
    out = []
    step = max(1, (1 << 22) // max(len(rows), 1))
    for at in range(0, len(asked), step):
        part = slice(at, at + step)
        scores = asked[part] @ rows.T
        least = bounds[part] - slack[part]
        crowded = np.flatnonzero((scores >= least[:, None]).sum(axis=1) > wanted)
        if len(crowded):
            least[crowded] = np.partition(scores[crowded], -wanted, axis=1)[:, -wanted] - 2 * slack[part][crowded]
        query, row = np.nonzero(scores >= least[:, None])
        exact = np.concatenate([(asked[part][query[i : i + 65536]] * rows[row[i : i + 65536]]).sum(axis=1) for i in range(0, len(query), 65536)] or [[]])
        hits = pd.DataFrame({"query_id": ids[part][query], "vec_id": row_ids[row], "score": exact})
        hits = hits[hits.query_id != hits.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(hits.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": ids[:0], "vec_id": row_ids[:0], "score": bounds[:0]})


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct rows of each query, numbered by ``rank`` from 1."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(rows: DataFrame, size: int) -> DataFrame:
    """(vec_id, embedding) of the rows that can take part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in blocks(batches, size):
            kept = values.any(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(kept)), lists(values[kept])], ["vec_id", "embedding"])

    rows = rows.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
    return rows.mapInArrow(run, "vec_id long, embedding array<double>")


def _on_curves(rows: DataFrame, size: int, curves: int) -> DataFrame:
    """Each row once per curve, with its place on it as (curve, place)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in blocks(batches, size):
            for curve in range(curves):
                where = [pa.array(np.full(len(values), curve, np.int32)), pa.array(curve_keys(values, curve))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *where], [*batch.schema.names, "curve", "place"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, curve int, place long")


def _window_candidates(rows: DataFrame, asked: DataFrame, size: int, k: int, curves: int, window: int) -> DataFrame:
    """The nearest of the ``window`` to ``2 * window`` rows on either side of each query on each curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in blocks(batches, size):
            ids, asks = batch["vec_id"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), window):
                near = slice(max(0, at - window), at + 2 * window)
                query, row = at + np.flatnonzero(asks[at : at + window]), near.start + np.flatnonzero(~asks[near])
                if len(query) and len(row):
                    hits = best(values[query], ids[query], np.full(len(query), -np.inf), values[row], ids[row], k)
                    yield pa.RecordBatch.from_pandas(hits, preserve_index=False)

    both = rows.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True)))
    # Equal vectors share their place; the id lets the ranges cut through them.
    ordered = _on_curves(both, size, curves).repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")
    return ordered.mapInArrow(run, FOUND)


def _balls(cells: DataFrame, size: int) -> list[tuple[int, np.ndarray, float]]:
    """(cell, centre, radius) of balls that cover the cells' rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(batch["cell"].to_numpy(), values) for batch, values in blocks(batches, size)]
        cell = np.concatenate([c for c, _ in held] or [np.zeros(0, np.int64)])
        values = np.concatenate([v for _, v in held] or [np.zeros((0, size))])
        for c in np.unique(cell):
            own = values[cell == c]
            centre = own.mean(axis=0)
            radius = np.linalg.norm(own - centre, axis=1).max()
            yield pa.RecordBatch.from_arrays([pa.array([c]), lists(centre[None]), pa.array([radius])], ["cell", "centre", "radius"])

    return [(c, np.array(centre), r) for c, centre, r in cells.mapInArrow(run, "cell long, centre array<double>, radius double").collect()]


def _visits(rows: DataFrame, asked: DataFrame, size: int, k: int) -> DataFrame:
    """The nearest rows in every cell that can hold one above a query's ``bound``."""
    total = rows.count()
    # Rows and queries both travel: about the root of their number balances the two, and a cell fits a task.
    count = max(isqrt(total) // 16, total >> 18, 1)
    placed = _on_curves(rows, size, 1).repartitionByRange(count, "place", "vec_id")
    cells = placed.select(F.spark_partition_id().cast("long").alias("cell"), "vec_id", "embedding").checkpoint()
    balls = _balls(cells, size)
    if not balls:
        return rows.sparkSession.createDataFrame([], FOUND)
    numbers = np.array([c for c, _, _ in balls])
    centres, radii = np.array([centre for _, centre, _ in balls]), np.array([r for _, _, r in balls])

    def reached(values: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        norms = np.linalg.norm(values, axis=1)[:, None]
        within = values @ centres.T + norms * radii * (1 + 1e-9) + 1e-9 * norms * np.linalg.norm(centres, axis=1) >= bounds[:, None]
        for cell in np.unique(numbers):
            yield int(cell), np.flatnonzero(within[:, numbers == cell].any(axis=1))

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(numbers.tolist(), 0)
        for batch, values in blocks(batches, size):
            for cell, which in reached(values, batch["bound"].to_numpy()):
                total[cell] += len(which)
        yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(list(total.values()))], ["cell", "n"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in blocks(batches, size):
            ids = batch["vec_id"].to_numpy()
            for cell, which in reached(values, batch["bound"].to_numpy()):
                part = batch.take(pa.array(which))
                where = [pa.array(np.full(len(which), cell)), pa.array((mix(ids[which].astype(np.uint64)) % np.uint64(slices[cell])).astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*where, *part.columns], ["cell", "slice", *part.schema.names])

    visits = asked.mapInArrow(count_visits, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    slices = {cell: n // SLICE + 1 for cell, n in visits}
    copies = F.lit([slices.get(c, 1) for c in range(max(slices, default=0) + 1)]).cast("array<long>")
    dealt = cells.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.get(copies, F.col("cell").cast("int")) - 1)))
    queries = asked.select("vec_id", "embedding", "bound").mapInArrow(deal, "cell long, slice long, vec_id long, embedding array<double>, bound double")

    def compare(here: pa.Table, asking: pa.Table) -> pa.Table:
        rows, queries = matrix(here["embedding"], size)[1], matrix(asking["embedding"], size)[1]
        hits = best(queries, asking["vec_id"].to_numpy(), asking["bound"].to_numpy(), rows, here["vec_id"].to_numpy(), k)
        return pa.Table.from_pandas(hits, preserve_index=False)

    return dealt.groupBy("cell", "slice").cogroup(queries.groupBy("cell", "slice")).applyInArrow(compare, FOUND)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 4, window: int = 512, complete: bool = True) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest inner product with each query.

    Both tables need vec_id and embedding; other columns are ignored.  Rows with the
    query's own id are left out, and ties go to the smaller id.  Vectors that are null
    or zero, hold a null or non-finite entry or have another length than most take no
    part, nor do rows without an id.  An id that several rows share counts once, by its
    nearest vector, and a query id by all of its vectors.  With ``complete=False`` only the
    curves' candidates are returned.
    """
    size = dimensions(vectors)
    rows, asked = _usable(vectors, size), _usable(queries, size)
    found = _nearest(_window_candidates(rows, asked, size, k, curves, window), k).checkpoint()
    if complete:
        worst = found.groupBy("query_id").agg(F.min("score").alias("bound"), F.count("*").alias("n")).where(F.col("n") == k)
        bounded = asked.join(worst, asked.vec_id == worst.query_id, "left").select(
            "vec_id", "embedding", F.coalesce("bound", F.lit(float("-inf"))).alias("bound")
        )
        found = _nearest(found.select("query_id", "vec_id", "score").union(_visits(rows, bounded.checkpoint(), size, k)), k)
    return found.select("query_id", "rank", "vec_id", "score")
