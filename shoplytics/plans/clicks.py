"""Batch jobs over a stored copy of the ad-click topic.

Each gives the state its streaming counterpart holds once the whole topic has
streamed: the counts, bans and rankings do not depend on micro-batch
boundaries (the click gate defines its batches by arrival time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import ads
from shoplytics.operators.gate import GateResult, gate_bans, run_gate
from shoplytics.plans.params import REPORT, ReportParams
from shoplytics.sinks import keyvalue as kv
from shoplytics.sinks.catalog import publish_table
from shoplytics.sources import clicks as src


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_click_log(spark, data_dir)


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parse_clicks(_messages(spark, data_dir))


def parse_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks of every message that parses."""
    return _clicks(spark, data_dir)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that do not parse, with the reason."""
    return src.click_rejects(_messages(spark, data_dir))


def daily_user_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.daily_user_ad_counts(_clicks(spark, data_dir))


def ban_triggers(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return ads.ban_triggers(_clicks(spark, data_dir), p.ban_threshold)


def click_blacklist(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Users banned by the click rule over the whole feed."""
    return ads.click_blacklist(_clicks(spark, data_dir), p.ban_threshold)


def drop_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of users outside the stored ban set."""
    return ads.drop_blacklisted(_clicks(spark, data_dir), src.read_blacklist(spark, data_dir))


def blacklist_members(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT, served: str = "served_blacklist"
) -> DataFrame:
    """Stored ban set merged with the users the click rule bans.

    The merged set becomes the catalog table ``served``, which is also the result.
    """
    merged = ads.blacklist_members(
        src.read_blacklist(spark, data_dir), _clicks(spark, data_dir), p.ban_threshold
    )
    return publish_table(merged, served)


def city_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.city_ad_counts(_clicks(spark, data_dir))


def area_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.area_ad_counts(_clicks(spark, data_dir))


def top_ads(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return ads.top_ads(_clicks(spark, data_dir), p.top_ads)


def top_ads_json(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return ads.top_ads_json(top_ads(spark, data_dir, p))


def click_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.click_buckets(_clicks(spark, data_dir))


def click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-minute chart in 10-second buckets, every 10 seconds, on event time."""
    return ads.click_trend(_clicks(spark, data_dir), 60, 10, 10)


def click_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-hour chart in 10-minute buckets, every 10 minutes, on event time."""
    return ads.click_trend(_clicks(spark, data_dir), 3600, 600, 600)


def click_trend_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-minute chart with windows on arrival time and buckets on event time."""
    clicks = src.parse_clicks_with_arrival(_messages(spark, data_dir))
    return ads.click_trend_by_arrival(clicks, 60, 10, 10)


def _gate(spark: SparkSession, data_dir: str, p: ReportParams) -> GateResult:
    clicks = src.parse_clicks_with_arrival(_messages(spark, data_dir))
    return run_gate(
        clicks, src.read_blacklist(spark, data_dir), p.ban_threshold, p.gate_batch_ms
    )


def gate_click_counters(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Final per-day, per-ad, per-user counters of the click gate."""
    return _gate(spark, data_dir, p).counters


def admitted_clicks(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Clicks the gate lets through."""
    return _gate(spark, data_dir, p).admitted.drop("batch", "arrival_ts")


def gate_click_bans(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Final ban set of the gate, with the time each new ban took effect."""
    return gate_bans(src.read_blacklist(spark, data_dir), _gate(spark, data_dir, p))


def blacklist_set_records(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return kv.set_records(blacklist_members(spark, data_dir, p), kv.BLACKLIST_KEY)


def city_ad_counter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.counter_records(
        city_ad_counts(spark, data_dir),
        kv.CITY_AD_COUNTS_KEY,
        ["date", "area", "city", "adid"],
        "click_count",
    )


def user_ad_counter_records(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return kv.counter_records(
        gate_click_counters(spark, data_dir, p),
        kv.USER_AD_COUNTS_KEY,
        ["date", "adid", "userid"],
        "click_count",
    )


def top3_hash_records(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return kv.top3_records(top_ads_json(spark, data_dir, p))
