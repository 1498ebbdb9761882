"""The whole serving store from one click feed: ban set, click counters and daily top ads."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sinks import keyvalue as kv
from shoplytics.streaming import gate, jobs


def start_serving_store(
    clicks: DataFrame,
    root: str,
    client_factory: jobs.ClientFactory,
    threshold: int = 100,
    batch_ms: int = 5000,
    top: int = 3,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the streams that keep the store up to date; their state lies under ``root``.

    The click gate takes the ban set from the store for every micro-batch and adds the
    users it bans.  Members that it did not add itself block all clicks from then on.
    All writes are absolute, so a repeated micro-batch changes nothing.
    """
    tables = gate.GateTables(f"{root}/gate")

    def outside_bans(spark: SparkSession) -> DataFrame:
        # The gate knows from which arrival slot on its own bans hold. They are in its
        # table before they are in the store, also when a micro-batch is repeated.
        members = kv.read_set(spark, kv.BLACKLIST_KEY, client_factory).withColumnRenamed("member", "userid")
        return members.join(gate.current_bans(spark, tables), "userid", "left_anti")

    common = {"trigger": trigger, "partitions": partitions}
    return [
        gate.start_click_gate(
            clicks, tables, f"{root}/checkpoint_gate", threshold, batch_ms, outside_bans, client_factory, **common
        ),
        jobs.start_city_ad_counter_hash(clicks, f"{root}/checkpoint_cities", client_factory, **common),
        jobs.start_top_ads(
            clicks, f"{root}/top_ads", f"{root}/checkpoint_top_ads", top, client_factory=client_factory, **common
        ),
    ]
