"""Publishing tables to the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Make ``name`` show ``df`` in the catalog; return what it shows then.

    Each version is a table of its own, ``<name>_<version>``, and ``name`` is a view
    of the newest one.  The version is written in full first; then the catalog
    switches the view in a single step, so readers find the old rows or the new ones
    at any moment, and a failure anywhere leaves the old ones.  Filters reach the
    version's files through the view.

    Without ``location`` the catalog manages the files; with one, each version gets a
    folder of its own there.  Older versions stay, for readers that still use them,
    until their owner drops them.  A plain table called ``name`` becomes such an older
    version the first time.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    staged = f"{name}_{version}"
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location is not None:
        writer = writer.option("path", f"{location}/{version}")
    writer.saveAsTable(staged)
    switch = f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {staged}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        aside = f"{name}_before_{version}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")
        try:
            spark.sql(switch)
        except Exception:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")
            raise
    else:
        spark.sql(switch)
    return spark.table(name)
