"""The ad-click topic: message parsing, rejects and the stored ban set.

A message is ``<epoch_ms> <area> <city> <userid> <adid>`` separated by single
spaces.  Parsing is one projection of built-in expressions, so it runs the same
on a static table, a replayed file stream or a live Kafka stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.schemas import BAN, CLICK_MESSAGE
from shoplytics.sources.tables import read_table

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 9999-12-31T23:59:59.999Z,
# the range a click time must fall in.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

CLICK_FIELDS = ("area", "city", "userid", "adid")


def read_click_log(spark: SparkSession, data_dir: str, name: str = "ads_log") -> DataFrame:
    """Scan a stored copy of the ad-click topic bound to the message schema."""
    return read_table(spark, data_dir, name, CLICK_MESSAGE)


def read_blacklist(spark: SparkSession, data_dir: str, name: str = "ad_blacklist") -> DataFrame:
    """Scan the stored ban set: one ``userid`` text per banned user."""
    return read_table(spark, data_dir, name, BAN)


def _parsed(value: Column) -> tuple[Column, Column, list[Column]]:
    """(reject reason, epoch ms, [area, city, userid, adid]) of a message."""
    fields = F.split(value, " ", -1)
    first = F.get(fields, 0)
    ms = F.when(first.rlike(r"\A-?[0-9]+\z"), first.try_cast("long"))
    ms_ok = ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(F.size(fields) < 5, F.lit("fields"))
        .when(~F.coalesce(ms_ok, F.lit(False)), F.lit("time"))
    )
    return reason, ms, [F.get(fields, i) for i in range(1, 5)]


def parse_clicks(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Typed clicks of the messages that parse.

    A message needs at least five space-separated fields (empty fields count,
    later ones are ignored) and a first field of ASCII digits, optionally signed,
    that is a time in years 1 to 9999 as epoch milliseconds.  The other fields
    are kept as exact text.  Bad messages are dropped, or with ``strict`` the
    job fails on the first one.  Works on batch and streaming DataFrames.
    """
    reason, ms, fields = _parsed(F.col("value"))
    cols = [
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.timestamp_millis(F.when(reason.isNull(), ms)).alias("ts"),
        *[f.alias(n) for f, n in zip(fields, CLICK_FIELDS)],
    ]
    if strict:
        check = F.when(
            reason.isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("unparseable click message ("),
                    reason,
                    F.lit(") at partition "),
                    F.col("kafka_partition").cast("string"),
                    F.lit(" offset "),
                    F.col("kafka_offset").cast("string"),
                )
            ),
        )
        return messages.where(check.isNull()).select(cols)
    return messages.where(reason.isNull()).select(cols)


def parse_clicks_with_arrival(messages: DataFrame) -> DataFrame:
    """Typed clicks that also keep the message's ``arrival_ts``."""
    reason, ms, fields = _parsed(F.col("value"))
    return messages.where(reason.isNull()).select(
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.timestamp_millis(ms).alias("ts"),
        *[f.alias(n) for f, n in zip(fields, CLICK_FIELDS)],
        F.col("arrival_ts"),
    )


def click_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not parse, with the first reason that applies.

    ``null`` for a null value, ``fields`` for fewer than five fields, ``time``
    for a first field that is not a time in range.  Together with
    :func:`parse_clicks` it holds every message exactly once.
    """
    reason, _, _ = _parsed(F.col("value"))
    return messages.select(
        "kafka_partition", "kafka_offset", "value", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
