"""Ordered products that were not paid for in time, kept up to date on a live stream.

Orders and payments count at their own time, however late they arrive.  A late payment
takes an order off the list again.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shoplytics.functions.text import trimmed_ids
from shoplytics.operators.categories import action_kind
from shoplytics.streaming import state

KEY = ["user_id", "product_id", "slot"]
UNPAID = StructType(
    [
        StructField("user_id", LongType()),
        StructField("product_id", StringType()),
        StructField("slot", LongType()),
        StructField("unpaid", ArrayType(LongType())),
    ]
)


def unpaid_by_slot(actions: DataFrame, seconds: int) -> DataFrame:
    """Unpaid order times (epoch seconds) per user, product and time slot.

    Slots are as long as the time to pay, so an order's payment lies in its own slot or
    the next, and each payment is sent to the two slots that it can settle.  A slot holds at
    most one order and two payments for each of its seconds, however often a user orders.
    """
    kind, at = action_kind(), F.unix_seconds("action_time")
    slot = F.floor(at / F.lit(seconds)).cast("long")
    ordered, paid = kind == "order", kind == "pay"
    products = F.when(ordered, trimmed_ids("order_product_ids")).when(paid, trimmed_ids("pay_product_ids"))
    events = (
        actions.where(F.col("action_time").isNotNull() & (ordered | paid))
        .select("user_id", at.alias("at"), ordered.alias("ordered"), slot.alias("own"), F.explode(products).alias("product_id"))
        .select("*", F.explode(F.when(F.col("ordered"), F.array("own")).otherwise(F.array("own", F.col("own") - 1))).alias("slot"))
    )
    times = events.groupBy(*KEY).agg(
        F.collect_set(F.when(F.col("ordered"), F.col("at"))).alias("orders"),
        F.collect_set(F.when(~F.col("ordered"), F.col("at"))).alias("payments"),
    )
    in_time = lambda order: F.exists("payments", lambda p: (p >= order) & (p <= order + seconds))
    return times.where(F.size("orders") > 0).select(*KEY, F.filter("orders", lambda order: ~in_time(order)).alias("unpaid"))


def _latest(rows: DataFrame) -> DataFrame:
    return state.latest(rows, KEY, ["unpaid"])


def unpaid_table(path: str, fold_every: int = 100) -> state.BatchTable:
    """The table that a reminder stream writes."""
    return state.BatchTable(path, UNPAID, _latest, fold_every)


def current_unpaid(spark: SparkSession, table: state.BatchTable) -> DataFrame:
    """(user_id, product_id, ordered_at) of every order that is unpaid by what has been streamed so far."""
    return _latest(table.read(spark)).select("user_id", "product_id", F.explode("unpaid").alias("at")).select(
        "user_id", "product_id", F.timestamp_seconds("at").alias("ordered_at")
    )


def start_unpaid_orders(
    actions: DataFrame,
    table: state.BatchTable,
    checkpoint: str,
    seconds: int = 1800,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """List ordered products that the user did not pay for within ``seconds``.

    ``actions`` is a stream of typed actions; :func:`current_unpaid` reads the list.
    """
    return state.start_table(unpaid_by_slot(actions, seconds), table, checkpoint, trigger, partitions)
