"""Clicks to bill for each ad and day, kept up to date on a live stream.

A click that was sent again is billed once, however far apart the copies arrive, and a
banned user's clicks are not billed at all.  A ban can come long after the clicks, so the
stream keeps its counts per user, and the bill is drawn from them whenever it is read.
That takes back what was billed for a user before the ban.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shoplytics.functions import utc_day
from shoplytics.streaming import state

KEY = ["date", "adid", "userid"]
COUNTS = StructType(
    [
        StructField("date", DateType()),
        StructField("adid", StringType()),
        StructField("userid", StringType()),
        StructField("received", LongType()),
        StructField("sent_once", LongType()),
    ]
)


def _latest(rows: DataFrame) -> DataFrame:
    return state.latest(rows, KEY, ["received", "sent_once"])


def billing_table(path: str, fold_every: int = 100) -> state.BatchTable:
    """The table that a billing stream writes: clicks of each day, ad and user, with and without copies."""
    return state.BatchTable(path, COUNTS, _latest, fold_every)


def click_totals(clicks: DataFrame) -> DataFrame:
    """Clicks of each (date, adid, userid): all that were received, and without copies.

    Copies agree in ``ts``, ``userid`` and ``adid``.  The state store keeps one key for
    every different click, because a copy may arrive at any time.
    """
    keyed = clicks.select("ts", "userid", "adid")
    received = keyed.withColumn("copy", F.lit(True))
    first = keyed.dropDuplicates(["ts", "userid", "adid"]).withColumn("copy", F.lit(False))
    return (
        received.unionByName(first)
        .groupBy(utc_day(F.col("ts")).alias("date"), "adid", "userid")
        .agg(F.count_if("copy").alias("received"), F.count_if(~F.col("copy")).alias("sent_once"))
    )


def bill(totals: DataFrame, banned: DataFrame, threshold: int = 100) -> DataFrame:
    """(date, adid, click_count, billable_count) from the totals of :func:`click_totals`.

    Not billed are the users in ``banned`` and those who clicked one ad at least
    ``threshold`` times in a day, where copies count too.
    """
    caught = totals.where(F.col("received") >= threshold).select("userid")
    members = banned.select("userid").union(caught).distinct().withColumn("banned", F.lit(True))
    billable = F.when(F.col("banned").isNull(), F.col("sent_once")).otherwise(0)
    return (
        totals.join(members, "userid", "left")
        .groupBy("date", "adid")
        .agg(F.sum("received").alias("click_count"), F.sum(billable).alias("billable_count"))
    )


def current_bill(spark: SparkSession, table: state.BatchTable, banned: DataFrame, threshold: int = 100) -> DataFrame:
    """The bill for everything that has been streamed so far."""
    return bill(_latest(table.read(spark)), banned, threshold)


def start_click_billing(
    clicks: DataFrame,
    table: state.BatchTable,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the counts that :func:`current_bill` reads.

    Each micro-batch writes the totals it changed.  A repeated one replaces what it
    wrote before, so a stop neither loses nor repeats a click.
    """
    return state.start_table(click_totals(clicks), table, checkpoint, trigger, partitions)
