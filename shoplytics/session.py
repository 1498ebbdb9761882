"""Session settings the jobs are designed for.

Batch jobs rely on adaptive execution: it coalesces small shuffle
partitions, splits skewed join partitions and picks broadcast joins from
measured sizes.  Stream jobs keep their running counts in the RocksDB state
store, which spills to local disk instead of holding all state on the heap.
Times are rendered in UTC; the jobs themselves compute days and buckets
without depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app: str = "shoplytics", **overrides: str) -> SparkSession:
    """A session with the recommended settings; ``overrides`` win over them.

    Settings that the cluster already fixes (master, checkpoint folder,
    shuffle partitions) are left to the cluster's configuration.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
