"""Top-k selection, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``: a per-task top-k merged once."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``k`` rows per group of ``keys``, first by ``order``.

    ``order`` must make rows unique within a group so that the result is
    deterministic.  Spark plans ``row_number() <= k`` as a group limit that
    also runs before the shuffle, so each task ships at most ``k`` rows per
    group however large the group is.  With ``rank_col`` the position
    (1 to k) is kept as a ``bigint`` column.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    rn = "__rn" if rank_col is None else rank_col
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    if rank_col is None:
        return ranked.drop(rn)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("long"))
