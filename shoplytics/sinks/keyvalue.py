"""Rendering results as key-value records and writing them to a serving store.

Records are rows of ``(key, member)`` for sets and ``(key, field, value)`` for
hashes.  Values are absolute totals or whole rankings, never increments, so
writing the same records twice leaves the store unchanged.

Writers take a ``client_factory`` returning a client with a Redis-style
``pipeline()`` offering ``sadd``, ``hset``, ``hdel`` and ``execute``; each task opens
one client and sends its rows in pipelined chunks.  Reading a set needs ``sscan_iter``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLACKLIST_KEY = "blacklist"
CITY_AD_COUNTS_KEY = "date:area:city:ads"
USER_AD_COUNTS_KEY = "date:ads:user:click"
TOP3_KEY_PREFIX = "top3_ads_per_day:"


def set_records(members: DataFrame, key: str, column: str = "userid") -> DataFrame:
    """``(key, member)`` rows, one per distinct member."""
    return members.select(F.lit(key).alias("key"), F.col(column).alias("member")).distinct()


def counter_records(counts: DataFrame, key: str, fields: list[str], value: str) -> DataFrame:
    """``(key, field, value)`` rows; the field joins ``fields`` with ``_``.

    Distinct keys can render the same field when a part contains ``_``; such
    rows are merged into one field holding the sum of their counts.
    """
    parts = [F.col(f).cast("string") for f in fields]
    return (
        counts.groupBy(F.concat_ws("_", *parts).alias("field"))
        .agg(F.sum(value).cast("long").alias("value"))
        .select(F.lit(key).alias("key"), "field", "value")
    )


def top3_records(ads_json: DataFrame) -> DataFrame:
    """One hash per day (``top3_ads_per_day:<day>``): area to ranked-ads JSON."""
    return ads_json.select(
        F.concat(F.lit(TOP3_KEY_PREFIX), F.col("date").cast("string")).alias("key"),
        F.col("area").alias("field"),
        F.col("ads_json").alias("value"),
    )


def _chunks(rows: Iterable[Any], size: int) -> Iterable[list[Any]]:
    chunk: list[Any] = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_set(records: DataFrame, client_factory: Callable[[], Any], chunk: int = 500) -> None:
    """Add ``(key, member)`` records to their sets; adding twice is harmless."""

    def send(rows: Iterable[Any]) -> None:
        client = client_factory()
        for part in _chunks(rows, chunk):
            pipe = client.pipeline()
            for r in part:
                pipe.sadd(r["key"], r["member"])
            pipe.execute()

    records.select("key", "member").foreachPartition(send)


def write_hash(records: DataFrame, client_factory: Callable[[], Any], chunk: int = 500) -> None:
    """Set ``(key, field, value)`` records; a later write replaces the field, and a null value removes it."""

    def send(rows: Iterable[Any]) -> None:
        client = client_factory()
        for part in _chunks(rows, chunk):
            pipe = client.pipeline()
            for r in part:
                if r["value"] is None:
                    pipe.hdel(r["key"], r["field"])
                else:
                    pipe.hset(r["key"], r["field"], r["value"])
            pipe.execute()

    records.select("key", "field", "value").foreachPartition(send)


def read_set(spark: SparkSession, key: str, client_factory: Callable[[], Any], chunk: int = 10_000) -> DataFrame:
    """The members of set ``key`` as rows of ``member``, read by one task in chunks."""

    def fetch(_: Iterable[Any]) -> Iterable[pd.DataFrame]:
        for part in _chunks(client_factory().sscan_iter(key), chunk):
            yield pd.DataFrame({"member": part})

    return spark.range(0, 1, 1, 1).mapInPandas(fetch, "member string").distinct()
