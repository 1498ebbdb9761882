"""The click gate as a stream with durable counters and bans.

Topic partitions may lag behind each other by any time, so a micro-batch can
bring clicks of arrival slots that earlier ones already held.  The gate
therefore stores clicks per (day, ad, user, arrival slot).  Each micro-batch
adds its own and decides anew on the users and days it touched, from all their
slots (see :mod:`shoplytics.operators.gate`) and the bans known before.  The result
does not depend on how the topic was cut into micro-batches or in which order
those came.

Slots and counters have files of their own for each day, so a micro-batch reads the
days its clicks are from, however long the history is.  Other days only matter when
a late click moves a ban behind slots that are already stored.

Late clicks can only move a user's ban to an earlier slot, so clicks after a known
ban need not be stored, and a key keeps fewer slots than the ban threshold.
Counters and bans are written as absolute values, one partition per micro-batch,
and old partitions of all three tables are folded while the stream runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shoplytics.functions import epoch_ms
from shoplytics.operators.gate import KEY, admitted_totals, as_bans, ban_batches, batch_counts
from shoplytics.sinks import keyvalue as kv
from shoplytics.streaming import state

_KEY_FIELDS = [
    StructField("date", DateType()),
    StructField("adid", StringType()),
    StructField("userid", StringType()),
]
SLOTS = StructType([*_KEY_FIELDS, StructField("batch", LongType()), StructField("n", LongType())])
COUNTERS = StructType([*_KEY_FIELDS, StructField("click_count", LongType())])
BANS = StructType(
    [
        StructField("userid", StringType()),
        StructField("banned_from", TimestampType()),
        StructField("batch", LongType()),
    ]
)


def _sum_slots(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY, "batch").agg(F.sum("n").alias("n"))


def _latest_counters(rows: DataFrame) -> DataFrame:
    return state.latest(rows, KEY, ["click_count"])


def _earliest_bans(rows: DataFrame) -> DataFrame:
    return rows.groupBy("userid").agg(
        F.min("banned_from").alias("banned_from"), F.min("batch").alias("batch")
    )


class GateTables:
    """The gate's durable tables under one folder: clicks per slot, counters and bans."""

    def __init__(self, root: str, fold_every: int = 100) -> None:
        self.slots = state.BatchTable(f"{root}/slots", SLOTS, _sum_slots, fold_every, "date")
        self.counters = state.BatchTable(f"{root}/counters", COUNTERS, _latest_counters, fold_every, "date")
        self.bans = state.BatchTable(f"{root}/bans", BANS, _earliest_bans, fold_every)
        #: The newest arrival slot that this run has stored; unknown after a restart.
        self.newest_slot: int | None = None


def counter_totals(spark: SparkSession, tables: GateTables) -> DataFrame:
    """Admitted clicks of each (date, adid, userid) that has any."""
    return _latest_counters(tables.counters.read(spark)).where("click_count > 0")


def current_bans(spark: SparkSession, tables: GateTables, before: int | None = None) -> DataFrame:
    """Bans the gate decided in micro-batches before ``before``: userid, banned_from, batch."""
    return _earliest_bans(tables.bans.read(spark, before))


def _outside_bans(bans: DataFrame, batch_ms: int) -> DataFrame:
    """userid and the last slot that still passes: null (none) unless ``banned_from`` is given."""
    if "banned_from" not in bans.columns:
        return bans.select("userid", F.lit(None).cast("long").alias("batch"))
    first_blocked = F.ceil(epoch_ms(F.col("banned_from")) / F.lit(batch_ms)).cast("long")
    return bans.select("userid", (first_blocked - 1).alias("batch"))


def gate_batch(
    clicks: DataFrame,
    batch_id: int,
    tables: GateTables,
    threshold: int,
    batch_ms: int,
    extra_bans: Callable[[SparkSession], DataFrame] | None = None,
    client_factory: Callable[[], Any] | None = None,
) -> None:
    """Process micro-batch ``batch_id`` of parsed clicks (with ``arrival_ts``)."""
    spark = clicks.sparkSession
    for table in (tables.slots, tables.counters, tables.bans):
        table.fold(spark, batch_id - 1)
    known = current_bans(spark, tables, before=batch_id).select("userid", "batch")
    if extra_bans is not None:
        known = known.unionByName(_outside_bans(extra_bans(spark), batch_ms))
    tables.slots.write(batch_counts(clicks, known, batch_ms), batch_id)

    own = tables.slots.batch(spark, batch_id)
    days, newest = own.agg(F.collect_set("date"), F.max("batch")).first()

    def slots() -> DataFrame:
        return tables.slots.read(spark, batch_id + 1, days)

    # All clicks of the keys that this micro-batch adds to. Unless their user is banned, these are their counters.
    touched = slots().groupBy(*KEY).agg(F.sum("n").alias("click_count"), F.max(state.BATCH).alias("newest"))
    touched = touched.where(F.col("newest") == batch_id).drop("newest")
    # Single slots only matter for keys at the threshold. These are few enough to broadcast:
    # each one has at least ``threshold`` clicks of the days at hand.
    full = touched.where(F.col("click_count") >= threshold).select(*KEY)
    crossed = ban_batches(slots().join(F.broadcast(full), KEY), threshold)
    before = current_bans(spark, tables, before=batch_id).select("userid", F.col("batch").alias("before"))
    known_here = own.join(before, "userid").select("userid", F.col("before").alias("ban_batch"))
    decided = crossed.unionByName(known_here).groupBy("userid").agg(F.min("ban_batch").alias("ban_batch"))
    tables.bans.write(as_bans(decided, batch_ms), batch_id)
    bans = tables.bans.batch(spark, batch_id)

    days += _days_behind(tables, bans.join(before, "userid", "left").where("before is null or batch < before"), batch_id, days)
    banned = bans.select("userid", F.col("batch").alias("ban_batch"))
    cut = admitted_totals(slots().join(banned.select("userid"), "userid", "left_semi"), banned)
    tables.counters.write(touched.join(banned, "userid", "left_anti").unionByName(cut), batch_id)
    tables.newest_slot = max((n for n in (newest, tables.newest_slot) if n is not None), default=None)
    if client_factory is not None:
        _serve(tables.counters.read(spark, batch_id + 1, days), bans, batch_id, client_factory)


def _days_behind(tables: GateTables, moved: DataFrame, batch_id: int, days: list[dt.date]) -> list[dt.date]:
    """Days other than ``days`` with stored slots after a ban that is new or has ``moved`` forward."""
    spark = moved.sparkSession
    first = moved.agg(F.min("batch")).first()[0]
    if first is None or (tables.newest_slot is not None and first >= tables.newest_slot):
        return []
    # The bound on the slot lets the scan skip files by their statistics.
    later = tables.slots.read(spark, batch_id + 1).where((F.col("batch") > first) & ~F.col("date").isin(days))
    after = later.select("date", "userid", F.col("batch").alias("slot")).join(moved.select("userid", "batch"), "userid")
    return [day for (day,) in after.where("slot > batch").select("date").distinct().collect()]


def _serve(
    counters: DataFrame, bans: DataFrame, batch_id: int, client_factory: Callable[[], Any]
) -> None:
    """Set the counter fields that this micro-batch changed and add its bans.

    Fields render as <day>_<adid>_<userid>; keys whose names collide through
    "_" share a field, so each field is set to the sum over all keys of the
    touched days that render it.  A field without admitted clicks is removed: a late
    click can move a ban before all clicks of a key.
    """
    changed = counters.where(F.col(state.BATCH) == batch_id)
    # Without the broadcast, one task would get all counters of a day.
    days = F.broadcast(changed.select("date").distinct())
    current = _latest_counters(counters.join(days, "date", "left_semi"))
    fields = [
        kv.counter_records(rows, kv.USER_AD_COUNTS_KEY, KEY, "click_count") for rows in (current, changed)
    ]
    totals = fields[0].join(fields[1].select("field"), "field", "left_semi")
    kv.write_hash(totals.withColumn("value", F.nullif("value", F.lit(0))), client_factory)
    kv.write_set(kv.set_records(bans, kv.BLACKLIST_KEY), client_factory)


def start_click_gate(
    clicks: DataFrame,
    tables: GateTables,
    checkpoint: str,
    threshold: int = 100,
    batch_ms: int = 5000,
    extra_bans: Callable[[SparkSession], DataFrame] | None = None,
    client_factory: Callable[[], Any] | None = None,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the gate over a stream of parsed clicks that keeps ``arrival_ts``.

    ``extra_bans`` returns bans added outside the gate, for example the stored
    ban set; it is called afresh for every micro-batch.  With a ``banned_from``
    column such a ban blocks the slots that start then or later; without one it
    blocks all clicks from the first micro-batch that sees it.  Clicks admitted
    by earlier micro-batches stay counted.  The checkpoint holds the offsets, so
    a restart neither skips nor repeats a micro-batch, and a repeated one
    rewrites its own partitions.
    """

    def process(df: DataFrame, batch_id: int) -> None:
        state.fit_partitions(df.sparkSession)
        gate_batch(df, batch_id, tables, threshold, batch_ms, extra_bans, client_factory)

    writer = (
        clicks.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return state.start_with_partitions(writer, clicks.sparkSession, partitions)
