"""Relations between the jobs' results that must hold on any data."""

import pytest
from pyspark.sql import functions as F

from shoplytics.plans import actions as batch
from shoplytics.plans import clicks
from shoplytics.sources.actions import actions_in_range, read_actions
from shoplytics.sources.clicks import read_blacklist, read_click_log
from tests.helpers import bag, rows_of


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


def test_rates_are_shares(spark, data):
    rates = [r.rate for r in batch.page_conversion(spark, data).collect()]
    assert rates and all(0 < r <= 1 for r in rates)


def test_a_session_of_n_timed_actions_has_n_minus_1_steps(spark, data):
    acts = actions_in_range(read_actions(spark, data), "2026-06-01", "2026-06-07")
    timed = acts.where("action_time is not null").groupBy("session_id").count()
    steps = batch.page_transitions(spark, data).groupBy("session_id").agg(F.count("*").alias("steps"))
    joined = timed.join(steps, "session_id", "left").select(
        (F.col("count") - 1 - F.coalesce("steps", F.lit(0))).alias("gap")
    )
    assert joined.where("gap != 0").count() == 0


def test_steps_go_forward_in_time(spark, data):
    assert batch.page_transitions(spark, data).where("to_time < from_time").count() == 0


def test_dwell_average_is_truncated_mean_of_dwells(spark, data):
    mean = batch.action_dwell(spark, data).groupBy("page_id").agg(
        F.expr("sum(dwell_ms) div count(*)").alias("avg_dwell_ms")
    )
    assert rows_of(mean) == rows_of(batch.page_dwell(spark, data))


def test_long_counts_sum_to_wide_counts(spark, data):
    long = batch.category_kind_counts(spark, data).groupBy("category_id").pivot("kind", ["click", "order", "pay"]).sum("n")
    wide = long.select("category_id", *[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in ["click", "order", "pay"]])
    assert rows_of(wide) == rows_of(batch.category_counts(spark, data))


def test_every_message_is_parsed_or_rejected_once(spark, data):
    keys = lambda df: bag(df.select("kafka_partition", "kafka_offset").collect())
    assert keys(clicks.parse_clicks(spark, data)) + keys(clicks.click_rejects(spark, data)) == keys(
        read_click_log(spark, data)
    )


def test_area_counts_are_city_counts_summed(spark, data):
    summed = clicks.city_ad_counts(spark, data).groupBy("date", "area", "adid").agg(
        F.sum("click_count").alias("click_count")
    )
    assert rows_of(summed) == rows_of(clicks.area_ad_counts(spark, data))


def test_bans_and_triggers_agree(spark, data):
    from_triggers = clicks.ban_triggers(spark, data).select("userid").distinct()
    assert rows_of(from_triggers) == rows_of(clicks.click_blacklist(spark, data))
    gate_users = clicks.gate_click_bans(spark, data).select("userid")
    members = read_blacklist(spark, data).unionByName(clicks.click_blacklist(spark, data)).distinct()
    assert rows_of(gate_users) == rows_of(members)


def test_admitted_clicks_count_to_the_gate_counters(spark, data):
    counted = clicks.admitted_clicks(spark, data).groupBy(
        F.to_date(F.col("ts")).alias("date"), "adid", "userid"
    ).agg(F.count("*").alias("click_count"))
    assert rows_of(counted) == rows_of(clicks.gate_click_counters(spark, data))


def test_trend_rows_carry_their_bucket_count(spark, data):
    buckets = clicks.click_buckets(spark, data)
    trend = clicks.click_trend(spark, data)
    bad = trend.join(buckets.withColumnRenamed("click_count", "b"), "bucket_start").where("b != click_count")
    assert bad.count() == 0
    assert trend.groupBy("bucket_start").count().where("count != 6").count() == 0
