"""Array views of Arrow text columns, for tasks that work on whole batches.

The helpers see a text column as one UTF-8 byte array with document offsets,
so that words and their hashes come from a few array operations per batch
instead of a Python loop per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes between words: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def pieces(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one document.

    The text is a column of its own, or the field ``text`` of the column ``row``.
    """
    for batch in batches:
        texts = batch["row"].field("text") if column == "row" else batch[column]
        size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_row(docs: DataFrame, columns: str = "") -> StructType:
    """Schema of a result that holds each document whole as ``row``, and the given columns."""
    return StructType([StructField("row", docs.schema), *(StructType.fromDDL(columns).fields if columns else [])])


def with_text(rows: pa.StructArray, texts: list[str | None]) -> pa.StructArray:
    """The same rows with other texts."""
    columns = [pa.array(texts, f.type) if f.name == "text" else rows.field(f.name) for f in rows.type]
    return pa.StructArray.from_arrays(columns, fields=list(rows.type))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and the offsets at which its documents start and end."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each document its first word's index.

    ``between`` marks the bytes that separate words; a document's end always does.
    The last array has one more entry than there are documents.
    """
    inside = np.concatenate(([False], ~between[data], [False]))
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[inside[borders] & inside[borders + 1]]
    opens[borders] = closes[borders] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = _BYTE[data[place + np.repeat(starts, lengths)]]
    terms *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= _STEP
        out += values[i : i + n]
    return mix(out)
