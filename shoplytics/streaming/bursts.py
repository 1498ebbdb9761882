"""Runs of clicks by one user on one ad, kept up to date on a live stream.

A burst is a run of clicks with no pause longer than ``pause``.  It has no greatest
length and no day, so a run over midnight is one burst.  Late clicks count at their own
time however late they come, and may join two bursts into one.

Clicks in one time slot as long as the pause always belong together.  The stream
therefore only keeps the first and last click and the number of clicks of each slot, which
add up in any order, and neighbouring slots are joined when the bursts are read.  The
result depends neither on arrival order nor on micro-batches.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shoplytics.functions import epoch_ms
from shoplytics.functions.time import floor_multiple, utc_day_from_ms
from shoplytics.streaming import state

_KEY = ["userid", "adid"]
#: Clicks per time slot (by its start), with the rule of the stream that wrote them.
SLOTS = StructType(
    [
        StructField("day", DateType()),
        *[StructField(name, StringType()) for name in _KEY],
        *[StructField(name, LongType()) for name in ("slot", "first", "last", "n", "pause_ms", "threshold")],
    ]
)


def _sum_slots(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", *_KEY, "slot").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
        F.max("pause_ms").alias("pause_ms"),
        F.max("threshold").alias("threshold"),
    )


def click_slots(clicks: DataFrame, pause_ms: int, threshold: int) -> DataFrame:
    """Clicks of every (userid, adid) in slots of the length of the pause."""
    at = epoch_ms(F.col("ts"))
    slot = floor_multiple(at, pause_ms)
    rows = clicks.select(
        utc_day_from_ms(slot).alias("day"), *_KEY, slot.alias("slot"), at.alias("first"), at.alias("last"),
        F.lit(1).alias("n"), F.lit(pause_ms).cast("long").alias("pause_ms"), F.lit(threshold).cast("long").alias("threshold"),
    )
    return _sum_slots(rows)


def burst_table(path: str, fold_every: int = 100) -> state.BatchTable:
    """The table that a burst stream writes; old micro-batches are folded together, day by day."""
    return state.BatchTable(path, SLOTS, _sum_slots, fold_every, "day")


def current_bursts(spark: SparkSession, table: state.BatchTable) -> DataFrame:
    """Every burst found so far, each once."""
    in_order = Window.partitionBy(*_KEY).orderBy("slot")
    starts = F.col("first") > F.lag("last").over(in_order) + F.col("pause_ms")
    runs = _sum_slots(table.read(spark)).withColumn("starts", F.coalesce(starts, F.lit(False)).cast("long"))
    found = runs.withColumn("run", F.sum("starts").over(in_order)).groupBy(*_KEY, "run").agg(
        F.timestamp_millis(F.min("first")).alias("burst_start"),
        F.timestamp_millis(F.max("last")).alias("burst_end"),
        F.sum("n").alias("click_count"),
        F.max("threshold").alias("threshold"),
    )
    return found.where("click_count >= threshold").drop("run", "threshold")


def start_click_bursts(
    clicks: DataFrame,
    table: state.BatchTable,
    checkpoint: str,
    pause_seconds: int = 600,
    threshold: int = 100,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Find runs of at least ``threshold`` clicks by one user on one ad.

    Each micro-batch writes its own clicks only; :func:`current_bursts` joins them into
    bursts.  A repeated micro-batch replaces what it wrote before.
    """

    def process(df: DataFrame, batch_id: int) -> None:
        state.fit_partitions(df.sparkSession)
        table.fold(df.sparkSession, batch_id - 1)
        table.write(click_slots(df, pause_seconds * 1000, threshold), batch_id)

    writer = (
        clicks.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return state.start_with_partitions(writer, clicks.sparkSession, partitions)
