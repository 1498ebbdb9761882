"""Streaming jobs over parsed clicks: the ban rule, regional totals, the daily
top ads and the click trend, each with an optional watermark.

Without a watermark, state is kept for every key and late clicks always count
under their own day or bucket.  With one, days and windows behind the
watermark are closed: their state is dropped and later clicks for them may be
ignored.  Watermarked jobs need clicks that keep their ``arrival_ts``.
Every job writes absolute values into a table partitioned by
micro-batch, whose old partitions are folded while the stream runs (see
:class:`shoplytics.streaming.state.BatchTable`), and, given a
``client_factory``, into the key-value serving store.  ``partitions`` sets
the shuffle partitions of a job's state and micro-batch work; it is fixed
when a query first starts from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DateType, LongType, StringType, StructField, StructType, TimestampType

from shoplytics.functions import epoch_ms, floor_multiple, utc_day
from shoplytics.operators import ads
from shoplytics.sinks import keyvalue as kv
from shoplytics.sinks.console import print_report
from shoplytics.sources.clicks import MIN_EPOCH_MS, click_rejects
from shoplytics.streaming import state

ClientFactory = Callable[[], Any]

def _columns(**types: type[DataType]) -> StructType:
    return StructType([StructField(name, kind()) for name, kind in types.items()])


def ban_table(path: str) -> state.BatchTable:
    """Banned users, each once after a fold."""
    return state.BatchTable(path, _columns(userid=StringType), lambda rows: rows.select("userid").distinct())


def city_count_table(path: str) -> state.BatchTable:
    """Running clicks per day, area, city and ad."""
    columns = _columns(date=DateType, area=StringType, city=StringType, adid=StringType, click_count=LongType)
    return state.BatchTable(path, columns, lambda rows: state.latest(rows, columns.names[:-1], ["click_count"]))


def top_ads_table(path: str) -> state.BatchTable:
    """Ranked ads per day and area."""
    columns = _columns(date=DateType, area=StringType, adid=StringType, click_count=LongType, rank=LongType)
    return state.BatchTable(path, columns, lambda rows: state.newest_groups(rows, ["date", "area"]).select(*columns.names))


def trend_table(path: str) -> state.BatchTable:
    """Clicks per window and bucket of the trend chart."""
    columns = _columns(window_end=TimestampType, bucket_start=TimestampType, click_count=LongType)
    return state.BatchTable(path, columns, lambda rows: state.latest(rows, columns.names[:-1], ["click_count"]))


def current(spark: SparkSession, table: state.BatchTable) -> DataFrame:
    """What a job's table says now: the newest value of every key."""
    return table.merge(table.read(spark))


def _upsert(table: state.BatchTable, rows: DataFrame, batch_id: int) -> None:
    table.fold(rows.sparkSession, batch_id - 1)
    table.write(rows, batch_id)


# Layout of a top-ads counts table: batch partitions holding day partitions.
_AREA_COUNTS = StructType(
    [
        StructField("area", StringType()),
        StructField("adid", StringType()),
        StructField("click_count", LongType()),
        StructField(state.BATCH, LongType()),
        StructField("date", DateType()),
    ]
)


def _start(
    df: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    trigger: dict[str, Any] | None,
    partitions: int | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return state.start_with_partitions(writer, df.sparkSession, partitions)


def _with_watermark(clicks: DataFrame, delay: str) -> DataFrame:
    """The stream with a watermark ``delay`` behind its newest click that has really happened.

    Spark keeps the lowest watermark of a union's parts.  The second part adds no
    rows: it shows Spark the earlier of each click's own and arrival time, so a click
    dated in the future cannot close the days and windows that are still open.
    """
    happened = clicks.withColumn("ts", F.least("ts", "arrival_ts")).withWatermark("ts", delay)
    no_rows = F.col("ts") < F.timestamp_millis(F.lit(MIN_EPOCH_MS))
    return clicks.withWatermark("ts", delay).unionByName(happened.where(no_rows))


def _day_key(clicks: DataFrame, watermark: str | None) -> tuple[DataFrame, F.Column]:
    """The stream and its UTC-day grouping column.

    With a watermark the day is a one-day event-time window, which lets Spark
    evict a day's state once the watermark passes its end.
    """
    if watermark is None:
        return clicks, utc_day(F.col("ts")).alias("date")
    return _with_watermark(clicks, watermark), F.window("ts", "1 day").alias("day")


def _with_date(df: DataFrame) -> DataFrame:
    if "day" in df.columns:
        return df.withColumn("date", utc_day(F.col("day.start"))).drop("day")
    return df


def start_reject_quarantine(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict[str, Any] | None = None
) -> StreamingQuery:
    """Append every unparseable message, with its reason, to a quarantine table."""
    return (
        click_rejects(messages)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def start_click_blacklist(
    clicks: DataFrame,
    bans_path: str,
    checkpoint: str,
    threshold: int = 100,
    watermark: str | None = None,
    client_factory: ClientFactory | None = None,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Ban users reaching ``threshold`` clicks on one ad in one UTC day.

    Running counts live in the state store and only changed keys reach the
    sink.  Each micro-batch writes the users whose changed count is at the
    threshold to its partition of ``bans_path`` and adds them to the served
    ban set; adding a member twice changes nothing.
    """
    stream, day = _day_key(clicks, watermark)
    counts = stream.groupBy(day, "adid", "userid").agg(F.count(F.lit(1)).alias("click_count"))
    bans = ban_table(bans_path)

    def process(df: DataFrame, batch_id: int) -> None:
        banned = df.where(F.col("click_count") >= threshold).select("userid").distinct().persist()
        _upsert(bans, banned, batch_id)
        if client_factory is not None:
            kv.write_set(kv.set_records(banned, kv.BLACKLIST_KEY), client_factory)
        banned.unpersist()

    return _start(counts, process, checkpoint, "update", trigger, partitions)


def start_city_ad_counts(
    clicks: DataFrame,
    table: str,
    checkpoint: str,
    watermark: str | None = None,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running clicks per UTC day, area, city and ad.

    Update mode hands each micro-batch only the keys it changed, with their
    absolute totals, which are upserted into the table.  The serving hash is
    kept by :func:`start_city_ad_counter_hash`.
    """
    stream, day = _day_key(clicks, watermark)
    counts = stream.groupBy(day, "area", "city", "adid").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    totals = city_count_table(table)

    def process(df: DataFrame, batch_id: int) -> None:
        changed = _with_date(df).select("date", "area", "city", "adid", "click_count")
        _upsert(totals, changed, batch_id)

    return _start(counts, process, checkpoint, "update", trigger, partitions)


def start_city_ad_counter_hash(
    clicks: DataFrame,
    checkpoint: str,
    client_factory: ClientFactory,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the serving hash of regional click totals up to date.

    Counts are kept per rendered field (``<day>_<area>_<city>_<adid>``), so
    keys whose names collide through ``_`` share one running total, and each
    micro-batch sets the absolute totals of the fields it changed.
    """
    field = F.concat_ws(
        "_", utc_day(F.col("ts")).cast("string"), F.col("area"), F.col("city"), F.col("adid")
    )
    counts = clicks.groupBy(field.alias("field")).agg(F.count(F.lit(1)).alias("value"))

    def process(df: DataFrame, batch_id: int) -> None:
        kv.write_hash(
            df.select(F.lit(kv.CITY_AD_COUNTS_KEY).alias("key"), "field", "value"), client_factory
        )

    return _start(counts, process, checkpoint, "update", trigger, partitions)


def start_top_ads(
    clicks: DataFrame,
    table: str,
    checkpoint: str,
    n: int = 3,
    watermark: str | None = None,
    counts_table: str | None = None,
    client_factory: ClientFactory | None = None,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """The ``n`` most clicked ads of each UTC day and area, after every batch.

    Without a watermark the running counts are kept in complete mode and all
    of them are re-ranked every batch.  With one, the counts are kept in
    update mode: each batch's changed counts go to ``counts_table`` and only
    the days and areas they touch are re-ranked from it.  Each batch writes
    the rankings it computed to its partition of ``table``.
    """
    stream, day = _day_key(clicks, watermark)
    counts = stream.groupBy(day, "area", "adid").agg(F.count(F.lit(1)).alias("click_count"))

    rankings = top_ads_table(table)

    def serve(ranked: DataFrame) -> None:
        if client_factory is not None:
            kv.write_hash(kv.top3_records(ads.top_ads_json(ranked)), client_factory)

    if watermark is None:

        def process(df: DataFrame, batch_id: int) -> None:
            ranked = ads.rank_top_ads(_with_date(df), n).persist()
            _upsert(rankings, ranked, batch_id)
            serve(ranked)
            ranked.unpersist()

        return _start(counts, process, checkpoint, "complete", trigger, partitions)

    if counts_table is None:
        raise ValueError("a watermarked top-ads job needs a counts_table")

    def process_touched(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        changed = _with_date(df).select("date", "area", "adid", "click_count").persist()
        # Counts are stored by day inside each batch, so re-ranking reads only
        # the days this batch touched.  Under a watermark only open days can
        # change, so the list of touched days is a handful of values.
        changed.write.mode("overwrite").partitionBy("date").parquet(
            f"{counts_table}/{state.BATCH}={batch_id}"
        )
        days = [r.date for r in changed.select("date").distinct().collect()]
        touched = changed.select("date", "area").distinct()
        if days:
            history = (
                spark.read.schema(_AREA_COUNTS)
                .parquet(counts_table)
                .where(F.col("date").isin(days) & (F.col(state.BATCH) <= batch_id))
            )
            totals = state.latest(
                history.join(touched, ["date", "area"], "left_semi"),
                ["date", "area", "adid"],
                ["click_count"],
            )
            ranked = ads.rank_top_ads(totals, n).persist()
        else:
            ranked = ads.rank_top_ads(changed, n).persist()
        _upsert(rankings, ranked, batch_id)
        serve(ranked)
        ranked.unpersist()
        changed.unpersist()

    return _start(counts, process_touched, checkpoint, "update", trigger, partitions)


def start_click_trend(
    clicks: DataFrame,
    table: str,
    checkpoint: str,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
    watermark: str | None = None,
    print_windows: int = 0,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Clicks per bucket in each sliding window of event time.

    Buckets are counted in the state store and each micro-batch expands the
    buckets it changed into the windows containing them.  With a watermark,
    a bucket's state is dropped once the watermark has passed it.  ``print_windows`` shows that
    many of the newest windows a batch changed, each whole, with its buckets oldest first.
    """
    b = bucket_seconds * 1000
    keyed = clicks.withColumn("bucket_ms", floor_multiple(epoch_ms(F.col("ts")), b))
    if watermark is None:
        counts = keyed.groupBy("bucket_ms").agg(F.count(F.lit(1)).alias("click_count"))
    else:
        counts = (
            _with_watermark(keyed, watermark)
            .groupBy(F.window("ts", f"{bucket_seconds} seconds"), "bucket_ms")
            .agg(F.count(F.lit(1)).alias("click_count"))
            .drop("window")
        )

    chart = trend_table(table)

    def process(df: DataFrame, batch_id: int) -> None:
        windows = ads.bucket_windows(
            df.select("bucket_ms", "click_count"), window_seconds, slide_seconds, bucket_seconds
        ).persist()
        _upsert(chart, windows, batch_id)
        if print_windows:
            _print_windows(chart, windows, slide_seconds, print_windows)
        windows.unpersist()

    return _start(counts, process, checkpoint, "update", trigger, partitions)


def _print_windows(chart: state.BatchTable, changed: DataFrame, ahead_seconds: int, n: int) -> None:
    """Print the newest ``n`` changed windows with all their buckets, also those that did not change.

    Windows that reach more than ``ahead_seconds`` beyond the newest bucket are still to come.
    """
    newest = changed.agg(F.max("bucket_start")).first()[0]
    if newest is None:
        return
    reached = changed.where(F.col("window_end") <= F.lit(newest + dt.timedelta(seconds=ahead_seconds)))
    ends = [end for (end,) in reached.select("window_end").distinct().orderBy(F.desc("window_end")).limit(n).collect()]
    rows = chart.read(changed.sparkSession).where(F.col("window_end").isin(ends))
    print_report(chart.merge(rows), ["window_end", "bucket_start"])
