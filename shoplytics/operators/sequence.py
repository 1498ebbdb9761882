"""Pairing rows of a group in time order, robust to huge groups.

A window over ``Window.partitionBy(group)`` sends a whole group to one task, and one
session or user may hold a large share of all rows.  Here each group is cut into
chunks by a column that never decreases along the order (for example the time
floored to five minutes).  Rows are paired inside each (group, chunk), which spreads
a hot group over many tasks.  Only what crosses from one chunk to another meets in
the group: at most two rows of every chunk.

Every step is a deterministic function of the data, so a recomputed stage or a
lost executor cannot make two branches disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "__chunk"
_SPREAD = "__spread"
_OWN = "__own"
_NEXT = "__next"
_ENTRY = "__entry"
_SEEN = "__seen"


def with_next(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    chunk: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the next row.

    Rows are ordered within ``group`` by ``order``; rows equal on all order keys
    are interchangeable.  ``chunk`` must not decrease along ``order`` within a
    group.  The last row of a group gets nulls, and so does a row whose ``chunk``
    is null: it has no place in the order and is next to none.

    The input is read once.  A chunk's last row waits for the first row of the
    group's next chunk, which enters the second window as a copy of its own.
    """
    local = Window.partitionBy(group, _CHUNK).orderBy(*order)
    placed, last = F.col(_CHUNK).isNotNull(), F.col(_NEXT).isNull()
    first = F.lag(F.lit(True)).over(local).isNull()
    inner = df.withColumn(_CHUNK, chunk).withColumn(_OWN, F.struct(*carry))
    inner = inner.select("*", F.when(placed, F.lead(_OWN).over(local)).alias(_NEXT), (placed & first).alias("__first"))
    copy, row = F.lit(0), F.lit(1)
    entries = inner.select("*", F.explode(F.when(F.col("__first"), F.array(copy, row)).otherwise(F.array(row))).alias(_ENTRY))
    # Rows at the edges of chunks meet in the partition without a number; all others stay with their chunk.
    edge = placed & ((F.col(_ENTRY) == copy) | last)
    across = Window.partitionBy(group, _SPREAD).orderBy(_CHUNK, _ENTRY)
    linked = entries.withColumn(_SPREAD, F.when(~edge, F.coalesce(_CHUNK, F.lit(0)))).select(
        *df.columns, _ENTRY, F.when(last & placed, F.lead(_OWN).over(across)).otherwise(F.col(_NEXT)).alias(_NEXT)
    )
    return linked.where(F.col(_ENTRY) == row).select(*df.columns, *[F.col(f"{_NEXT}.{c}").alias(prefix + c) for c in carry])


def with_latest(
    events: DataFrame,
    history: DataFrame,
    group: str,
    time: str,
    carry: Sequence[str],
    chunk: Column,
    prefix: str = "latest_",
) -> DataFrame:
    """Add to each event the latest row of ``history`` in its group, at its own time or before.

    ``prefix + time`` and ``prefix + c`` for each ``c`` in ``carry`` hold that row's
    values, or null if there is none.  Both tables have ``group`` and ``time``, and
    ``history`` holds each pair of them once.  ``chunk`` is computed from ``time`` and
    must not decrease with it.
    """
    fields = [time, *carry]
    marked = events.withColumn(_ENTRY, F.lit(1)).unionByName(
        history.select(group, time, F.lit(0).alias(_ENTRY), F.struct(*fields).alias(_SEEN)), allowMissingColumns=True
    )
    marked = marked.withColumn(_CHUNK, chunk)
    so_far = Window.partitionBy(group, _CHUNK).orderBy(time, _ENTRY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = marked.withColumn(_SEEN, F.last(_SEEN, ignorenulls=True).over(so_far)).where(F.col(_ENTRY) == 1)
    # The latest row of all earlier chunks, for events before the first one of their own chunk.
    before = Window.partitionBy(group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = marked.groupBy(group, _CHUNK).agg(F.max(_SEEN).alias(_SEEN))
    earlier = chunks.select(group, _CHUNK, F.last(_SEEN, ignorenulls=True).over(before).alias("__earlier")).where("__earlier is not null")
    found = F.coalesce(_SEEN, "__earlier")
    return inner.join(earlier, [group, _CHUNK], "left").select(
        *events.columns, *[found[c].alias(prefix + c) for c in fields]
    )
