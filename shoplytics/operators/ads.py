"""Ad-click analytics: per-day counters, the ban rule, regional totals, the
daily top ads and the click trend chart.

Days are UTC days of the click's event time; buckets and windows are aligned
to multiples of their length since the epoch.  All keys are exact text.  Each
function works on a static DataFrame of parsed clicks and, where Spark allows,
on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import epoch_ms, floor_multiple, utc_day
from shoplytics.operators.topk import top_k_per_group

SECOND_MS = 1000


def with_day(clicks: DataFrame) -> DataFrame:
    """Clicks with ``date``, the UTC day of their event time."""
    return clicks.withColumn("date", utc_day(F.col("ts")))


def daily_user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day, ad and user: the counts the ban rule looks at."""
    return (
        clicks.groupBy(utc_day(F.col("ts")).alias("date"), "adid", "userid")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def ban_triggers(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """The (day, ad, user) keys whose click count reaches ``threshold``."""
    return daily_user_ad_counts(clicks).where(F.col("click_count") >= threshold)


def click_blacklist(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one UTC day.

    Dropping a banned user's later clicks cannot change who is banned, so the
    ban set is this aggregate over all clicks, whatever the batching.
    """
    return ban_triggers(clicks, threshold).select("userid").distinct()


def drop_blacklisted(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks of users who are not in ``bans`` (exact text match on userid).

    The ban set is not hinted: Spark broadcasts it when its measured size is
    under the broadcast threshold and otherwise joins it by shuffle, where
    adaptive execution splits a hot user's partition.
    """
    return clicks.join(bans.select("userid"), "userid", "left_anti").select(*clicks.columns)


def blacklist_members(stored_bans: DataFrame, clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """The stored ban set merged with the users the ban rule finds, each once."""
    return (
        stored_bans.select("userid")
        .unionByName(click_blacklist(clicks, threshold))
        .distinct()
    )


def city_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day, area, city and ad."""
    return clicks.groupBy(
        utc_day(F.col("ts")).alias("date"), "area", "city", "adid"
    ).agg(F.count(F.lit(1)).alias("click_count"))


def area_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day, area and ad, over all cities."""
    return clicks.groupBy(utc_day(F.col("ts")).alias("date"), "area", "adid").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def rank_top_ads(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads of each day and area, numbered by ``rank``.

    Ties go to the smaller adid as text.
    """
    return top_k_per_group(
        counts,
        ["date", "area"],
        [F.col("click_count").desc(), F.col("adid").asc()],
        n,
        rank_col="rank",
    ).select("date", "area", "adid", "click_count", "rank")


def top_ads(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads of each UTC day and area."""
    return rank_top_ads(area_ad_counts(clicks), n)


def top_ads_json(ranked: DataFrame) -> DataFrame:
    """Each day and area's ranked ads as one compact JSON object in rank order.

    A group holds at most ``n`` ranked rows, so collecting it is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "adid", "click_count")))
    as_map = F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["adid"], e["click_count"]))
    )
    return ranked.groupBy("date", "area").agg(F.to_json(as_map).alias("ads_json"))


def _bucket_ms(ts: Column, bucket_ms: int) -> Column:
    return floor_multiple(epoch_ms(ts), bucket_ms)


def click_buckets(clicks: DataFrame, bucket_seconds: int = 10, ts_col: str = "ts") -> DataFrame:
    """Clicks per bucket of ``bucket_seconds`` of ``ts_col``; empty buckets give no row."""
    b = bucket_seconds * SECOND_MS
    return (
        clicks.groupBy(_bucket_ms(F.col(ts_col), b).alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(F.timestamp_millis("bucket_ms").alias("bucket_start"), "click_count")
    )


def _window_ends(start_ms: Column, length_ms: int, window_ms: int, slide_ms: int) -> Column:
    """Ends of every window ``[s, s + window)``, ``s`` a multiple of the slide,
    that wholly contains the span ``[start, start + length)``."""
    lo = start_ms + F.lit(length_ms) - F.lit(window_ms)
    first = floor_multiple(lo + F.lit(slide_ms - 1), slide_ms)
    last = floor_multiple(start_ms, slide_ms)
    starts = F.when(
        first <= last, F.sequence(first, last, F.lit(slide_ms).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))
    return F.transform(starts, lambda s: s + F.lit(window_ms))


def _check_trend_args(window_s: int, slide_s: int, bucket_s: int) -> None:
    if min(window_s, slide_s, bucket_s) <= 0:
        raise ValueError("window, slide and bucket must be positive")
    if window_s % bucket_s or slide_s % bucket_s:
        raise ValueError("window and slide must be whole multiples of the bucket")


def bucket_windows(
    buckets: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
) -> DataFrame:
    """Copy each ``(bucket_ms, click_count)`` row to every window containing it.

    Gives ``window_end, bucket_start, click_count``; a bucket appears in
    ``window / slide`` windows.
    """
    _check_trend_args(window_seconds, slide_seconds, bucket_seconds)
    w, s, b = (x * SECOND_MS for x in (window_seconds, slide_seconds, bucket_seconds))
    return buckets.select(
        F.explode(_window_ends(F.col("bucket_ms"), b, w, s)).alias("end_ms"),
        "bucket_ms",
        "click_count",
    ).select(
        F.timestamp_millis("end_ms").alias("window_end"),
        F.timestamp_millis("bucket_ms").alias("bucket_start"),
        "click_count",
    )


def click_trend(
    clicks: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
) -> DataFrame:
    """Clicks per bucket within each sliding window of event time.

    Buckets are counted first and each bucket count is then copied to the
    ``window / slide`` windows that contain it, so clicks are shuffled once as
    partial counts and never copied per window.
    """
    _check_trend_args(window_seconds, slide_seconds, bucket_seconds)
    b = bucket_seconds * SECOND_MS
    buckets = clicks.groupBy(_bucket_ms(F.col("ts"), b).alias("bucket_ms")).agg(
        F.count(F.lit(1)).alias("click_count")
    )
    return bucket_windows(buckets, window_seconds, slide_seconds, bucket_seconds)


def click_trend_by_arrival(
    clicks: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
) -> DataFrame:
    """Windows over the message's ``arrival_ts``, buckets over event time ``ts``.

    Clicks are first counted per (arrival slide slot, event bucket); each slot
    count is then copied to the windows containing that slot and summed.
    """
    _check_trend_args(window_seconds, slide_seconds, bucket_seconds)
    w, s, b = (x * SECOND_MS for x in (window_seconds, slide_seconds, bucket_seconds))
    slots = clicks.groupBy(
        _bucket_ms(F.col("arrival_ts"), s).alias("slot_ms"),
        _bucket_ms(F.col("ts"), b).alias("bucket_ms"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        slots.select(
            F.explode(_window_ends(F.col("slot_ms"), s, w, s)).alias("end_ms"), "bucket_ms", "n"
        )
        .groupBy("end_ms", "bucket_ms")
        .agg(F.sum("n").alias("click_count"))
        .select(
            F.timestamp_millis("end_ms").alias("window_end"),
            F.timestamp_millis("bucket_ms").alias("bucket_start"),
            "click_count",
        )
    )
