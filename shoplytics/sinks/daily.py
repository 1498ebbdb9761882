"""Loading the action log day by day into a clean catalog table."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.time import parse_timestamp, utc_day
from shoplytics.schemas import ACTION
from shoplytics.sources.actions import repaired_actions


def create_clean_table(spark, table: str, location: str) -> None:
    """An empty table of typed actions, partitioned by day and load, unless ``table`` exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ACTION.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load string) USING parquet PARTITIONED BY (date, load) LOCATION '{location}/days'")


def _identity() -> Column:
    """128 bits that differ for actions that differ in any column."""
    parts = []
    for field in ACTION.fields:
        column = F.col(field.name)
        # Hashes skip nulls and run lists together, so these are told apart first.
        parts += [F.coalesce(F.size(column), F.lit(-1)) if field.dataType.typeName() == "array" else column.isNull(), column]
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts))


def load_logged_date(raw: DataFrame, logged: str, table: str, location: str) -> None:
    """Add the stored actions that were logged under date ``logged`` to the clean table.

    Late rows go to the day of their own time, and an action that the table already has is
    not added again, so loading a date twice changes nothing.  Rows without a readable time
    go unchanged to ``<location>/quarantine``.

    Each day that gets new rows gets a partition of this load for them, and what it had
    stays as it is.  The catalog takes up the new partitions when all are written.  A load
    that stops anywhere leaves every day whole, and running it again completes it.
    """
    spark = raw.sparkSession
    rows = raw.where(F.col("date") == logged)
    unreadable = rows.where(parse_timestamp(F.col("action_time")).isNull())
    unreadable.write.mode("overwrite").parquet(f"{location}/quarantine/logged={quote(logged, safe='')}")

    day = utc_day(parse_timestamp(F.col("action_time"))).alias("date")
    days = [day for (day,) in rows.select(day).distinct().where("date is not null").collect()]
    if not days:
        return
    load = uuid.uuid4().hex
    version = f"{location}/days/{load}"
    known = spark.table(table).where(F.col("date").isin(days)).select(_identity().alias("known"))
    new = repaired_actions(rows)
    new = new.join(known, _identity() == F.col("known"), "left_anti")
    new.hint("rebalance", "date").write.partitionBy("date").parquet(version)
    written = spark.read.schema(ACTION).parquet(version).select("date").distinct().collect()
    if written:
        folders = " ".join(f"PARTITION (date = '{day}', load = '{load}') LOCATION '{version}/date={day}'" for (day,) in written)
        spark.sql(f"ALTER TABLE {table} ADD {folders}")
