"""Streaming jobs run over a replay of the stored topic to its end.

Each job reads the stored ``ads_log`` as a file stream, runs the real
streaming query with ``availableNow`` into a fresh folder under the session's
checkpoint folder, and returns the state its tables hold at the end.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplytics.plans.params import REPORT, ReportParams
from shoplytics.schemas import RAW_ACTION
from shoplytics.sinks import keyvalue as kv
from shoplytics.sinks.folderstore import FolderStore, read_store
from shoplytics.sources.actions import normalize_actions
from shoplytics.sources.clicks import parse_clicks, parse_clicks_with_arrival, read_blacklist
from shoplytics.streaming import gate as sgate
from shoplytics.streaming import billing, bursts, jobs, reminders, serving, state
from shoplytics.streaming.sources import replay_click_table, replay_table

REJECTED_CLICK = "kafka_partition int, kafka_offset long, value string, reason string"
_ONCE = {"availableNow": True}


def _partitions(spark: SparkSession) -> int:
    """Shuffle partitions for a replay: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


# Watermarks of the live variants: how late a click may arrive and still count.
BAN_WATERMARK = "1 hour"
COUNT_WATERMARK = "1 hour"
TREND_WATERMARK = "2 minutes"


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


def _ban_run(spark: SparkSession, data_dir: str, p: ReportParams, watermark: str | None) -> DataFrame:
    root = state.work_dir(spark, "click_blacklist")
    bans = f"{root}/bans"
    clicks = parse_clicks_with_arrival(replay_click_table(spark, data_dir))
    _finish(
        jobs.start_click_blacklist(
            clicks, bans, f"{root}/checkpoint", p.ban_threshold, watermark, trigger=_ONCE,
            partitions=_partitions(spark),
        )
    )
    return jobs.current(spark, jobs.ban_table(bans))


def click_blacklist(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Users the streaming ban rule bans over the whole replayed topic."""
    return _ban_run(spark, data_dir, p, None)


def click_blacklist_watermarked(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    """The ban rule with a watermark on event time, evicting closed days."""
    return _ban_run(spark, data_dir, p, BAN_WATERMARK)


def gate_counters(
    spark: SparkSession,
    messages: DataFrame,
    data_dir: str,
    p: ReportParams = REPORT,
    fold_every: int = 100,
) -> DataFrame:
    """Final counters of the click gate over a finite stream of topic messages."""
    root = state.work_dir(spark, "click_gate")
    tables = sgate.GateTables(f"{root}/tables", fold_every)
    query = sgate.start_click_gate(
        parse_clicks_with_arrival(messages),
        tables,
        f"{root}/checkpoint",
        p.ban_threshold,
        p.gate_batch_ms,
        extra_bans=lambda s: read_blacklist(s, data_dir),
        trigger=_ONCE,
        partitions=_partitions(spark),
    )
    _finish(query)
    return sgate.counter_totals(spark, tables)


def gate_click_counters(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Final counters of the streaming click gate seeded with the stored ban set."""
    return gate_counters(spark, replay_click_table(spark, data_dir), data_dir, p)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of unparseable messages after the whole topic streamed."""
    root = state.work_dir(spark, "click_rejects")
    messages = replay_click_table(spark, data_dir)
    _finish(jobs.start_reject_quarantine(messages, f"{root}/rejects", f"{root}/checkpoint", _ONCE))
    return spark.read.schema(REJECTED_CLICK).parquet(f"{root}/rejects")


def _city_run(spark: SparkSession, data_dir: str, watermark: str | None) -> DataFrame:
    root = state.work_dir(spark, "city_ad_counts")
    table = f"{root}/counts"
    clicks = parse_clicks_with_arrival(replay_click_table(spark, data_dir))
    _finish(
        jobs.start_city_ad_counts(
            clicks, table, f"{root}/checkpoint", watermark, trigger=_ONCE,
            partitions=_partitions(spark),
        )
    )
    return jobs.current(spark, jobs.city_count_table(table))


def city_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clicks per day, area, city and ad after the whole topic streamed."""
    return _city_run(spark, data_dir, None)


def city_ad_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional running totals with a watermark that evicts closed days."""
    return _city_run(spark, data_dir, COUNT_WATERMARK)


def _top_run(spark: SparkSession, data_dir: str, p: ReportParams, watermark: str | None) -> DataFrame:
    root = state.work_dir(spark, "top_ads")
    table = f"{root}/ranked"
    clicks = parse_clicks_with_arrival(replay_click_table(spark, data_dir))
    _finish(
        jobs.start_top_ads(
            clicks,
            table,
            f"{root}/checkpoint",
            p.top_ads,
            watermark,
            counts_table=f"{root}/counts",
            trigger=_ONCE,
            partitions=_partitions(spark),
        )
    )
    return jobs.current(spark, jobs.top_ads_table(table))


def top_ads(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Daily top ads per area after the whole topic streamed."""
    return _top_run(spark, data_dir, p, None)


def top_ads_watermarked(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Daily top ads per area, re-ranking only the days and areas each batch touches."""
    return _top_run(spark, data_dir, p, COUNT_WATERMARK)


def _trend_run(spark: SparkSession, data_dir: str, watermark: str | None) -> DataFrame:
    root = state.work_dir(spark, "click_trend")
    table = f"{root}/windows"
    clicks = parse_clicks_with_arrival(replay_click_table(spark, data_dir))
    _finish(
        jobs.start_click_trend(
            clicks, table, f"{root}/checkpoint", 60, 10, 10, watermark, print_windows=1, trigger=_ONCE,
            partitions=_partitions(spark),
        )
    )
    return jobs.current(spark, jobs.trend_table(table))


def click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-minute click chart after the whole topic streamed; prints the newest whole window of each batch."""
    return _trend_run(spark, data_dir, None)


def click_trend_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-minute chart with a watermark that closes finished buckets."""
    return _trend_run(spark, data_dir, TREND_WATERMARK)


def click_bursts(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Runs of many clicks by one user on one ad, after the whole topic streamed."""
    root = state.work_dir(spark, "click_bursts")
    table = bursts.burst_table(f"{root}/bursts")
    _finish(
        bursts.start_click_bursts(
            parse_clicks(replay_click_table(spark, data_dir)),
            table,
            f"{root}/checkpoint",
            p.burst_pause_seconds,
            p.ban_threshold,
            trigger=_ONCE,
            partitions=_partitions(spark),
        )
    )
    return bursts.current_bursts(spark, table)


def billable_clicks(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Clicks to bill for each ad and day, after the whole topic streamed."""
    root = state.work_dir(spark, "billable_clicks")
    table = billing.billing_table(f"{root}/totals")
    clicks = parse_clicks(replay_click_table(spark, data_dir))
    _finish(billing.start_click_billing(clicks, table, f"{root}/checkpoint", _ONCE, _partitions(spark)))
    return billing.current_bill(spark, table, read_blacklist(spark, data_dir), p.ban_threshold)


def unpaid_orders(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Ordered products that were not paid for in time, after all actions streamed."""
    root = state.work_dir(spark, "unpaid_orders")
    table = reminders.unpaid_table(f"{root}/unpaid")
    actions = normalize_actions(replay_table(spark, data_dir, "user_visit_action", RAW_ACTION))
    _finish(
        reminders.start_unpaid_orders(
            actions, table, f"{root}/checkpoint", p.payment_seconds, _ONCE, _partitions(spark)
        )
    )
    return reminders.current_unpaid(spark, table)


def serving_store(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Everything a serving store holds after the whole topic streamed: (key, field, value).

    The store starts with the stored ban set and lies in a folder of its own.
    """
    root = state.work_dir(spark, "serving_store")
    store = partial(FolderStore, f"{root}/store")
    kv.write_set(kv.set_records(read_blacklist(spark, data_dir), kv.BLACKLIST_KEY), store)
    clicks = parse_clicks_with_arrival(replay_click_table(spark, data_dir))
    for query in serving.start_serving_store(
        clicks, root, store, p.ban_threshold, p.gate_batch_ms, p.top_ads, _ONCE, _partitions(spark)
    ):
        _finish(query)
    return read_store(spark, f"{root}/store")
