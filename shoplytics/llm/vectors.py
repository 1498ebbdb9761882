"""Embedding columns as matrices, for tasks that work on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimensions(vectors: DataFrame, column: str = "embedding") -> int:
    """The commonest length of the vectors, the longer one on a tie; 0 if there are none."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold ``size`` finite numbers each, and their numbers as doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    full = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(full)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(full), size)
    finite = np.isfinite(values).all(axis=1)
    return full[finite], values[finite]


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    rows, size = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * size), pa.array(values.ravel()))


def blocks(batches: Iterator[pa.RecordBatch], size: int, column: str = "embedding") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch without the rows that :func:`matrix` leaves out, and its matrix."""
    for batch in batches:
        rows, values = matrix(batch[column], size)
        yield batch.take(pa.array(rows)), values
