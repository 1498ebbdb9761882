"""Each report job equals its SQL statement on the stored test tables."""

import os

import duckdb
import pytest

from shoplytics.plans import actions as batch
from shoplytics.plans import clicks, journeys
from shoplytics.plans import sql_equivalents as sql
from shoplytics.plans import streams
from tests.conftest import data_root
from tests.helpers import bag

JOBS = [
    (batch.actions_in_range, sql.ACTIONS_IN_RANGE),
    (batch.publish_actions, sql.PUBLISHED_ACTIONS),
    (batch.unparseable_actions, sql.UNPARSEABLE_ACTIONS),
    (batch.action_kind_counts, sql.ACTION_KIND_COUNTS),
    (batch.category_events, sql.CATEGORY_EVENTS),
    (batch.category_kind_counts, sql.CATEGORY_KIND_COUNTS),
    (batch.category_counts, sql.CATEGORY_COUNTS),
    (batch.top_categories, sql.TOP_CATEGORIES),
    (batch.top_categories_as_written, sql.TOP_CATEGORIES_WITHOUT_PAYMENTS),
    (batch.top_sessions, sql.TOP_SESSIONS),
    (batch.top_sessions_as_written, sql.TOP_SESSIONS_WITHOUT_PAYMENTS),
    (batch.category_session_clicks, sql.CATEGORY_SESSION_CLICKS),
    (batch.category_top10_records, sql.CATEGORY_TOP10_RECORDS),
    (batch.category_top10_session_records, sql.CATEGORY_TOP10_SESSION_RECORDS),
    (batch.page_views, sql.PAGE_VIEWS),
    (batch.page_transitions, sql.PAGE_TRANSITIONS),
    (batch.page_transition_counts, sql.PAGE_TRANSITION_COUNTS),
    (batch.page_conversion, sql.PAGE_CONVERSION),
    (batch.action_dwell, sql.ACTION_DWELL),
    (batch.page_dwell, sql.PAGE_DWELL),
    (clicks.parse_clicks, sql.PARSED_CLICKS),
    (clicks.click_rejects, sql.CLICK_REJECTS),
    (clicks.daily_user_ad_counts, sql.DAILY_USER_AD_COUNTS),
    (clicks.ban_triggers, sql.BAN_TRIGGERS),
    (clicks.click_blacklist, sql.CLICK_BLACKLIST),
    (clicks.drop_blacklisted, sql.DROP_BLACKLISTED),
    (clicks.blacklist_members, sql.BLACKLIST_MEMBERS),
    (clicks.city_ad_counts, sql.CITY_AD_COUNTS),
    (clicks.area_ad_counts, sql.AREA_AD_COUNTS),
    (clicks.top_ads, sql.TOP_ADS),
    (clicks.top_ads_json, sql.TOP_ADS_JSON),
    (clicks.click_buckets, sql.CLICK_BUCKETS),
    (clicks.click_trend, sql.CLICK_TREND),
    (clicks.click_trend_hourly, sql.CLICK_TREND_HOURLY),
    (clicks.click_trend_arrival, sql.CLICK_TREND_BY_ARRIVAL),
    (clicks.gate_click_counters, sql.GATE_CLICK_COUNTERS),
    (clicks.gate_click_bans, sql.GATE_CLICK_BANS),
    (clicks.admitted_clicks, sql.ADMITTED_CLICKS),
    (clicks.blacklist_set_records, sql.BLACKLIST_SET_RECORDS),
    (clicks.city_ad_counter_records, sql.CITY_AD_COUNTER_RECORDS),
    (clicks.user_ad_counter_records, sql.USER_AD_COUNTER_RECORDS),
    (clicks.top3_hash_records, sql.TOP3_HASH_RECORDS),
    (journeys.session_summary, sql.SESSION_SUMMARY),
    (journeys.search_click_through, sql.SEARCH_CLICK_THROUGH),
    (journeys.category_purchase_funnel, sql.CATEGORY_PURCHASE_FUNNEL),
    (journeys.ad_order_credits, sql.AD_ORDER_CREDITS),
    (journeys.also_ordered, sql.ALSO_ORDERED),
    (journeys.product_suggestions, sql.PRODUCT_SUGGESTIONS),
    (journeys.traffic_report, sql.TRAFFIC_REPORT),
    (journeys.user_retention, sql.USER_RETENTION),
    (journeys.ad_audience, sql.AD_AUDIENCE),
    (batch.daily_action_load, sql.DAILY_ACTION_LOAD),
    (streams.billable_clicks, sql.BILLABLE_CLICKS),
    (streams.unpaid_orders, sql.UNPAID_ORDERS),
    (streams.serving_store, sql.SERVING_STORE),
]

TABLES = ["user_visit_action", "ads_log", "ad_blacklist", "city_info", "user_info"]


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _folders():
    root = data_root()
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


@pytest.mark.parametrize("job,statement", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_sql(spark, job, statement):
    folders = [f for f in _folders() if os.path.exists(f"{f}/ads_log.parquet")]
    assert folders
    for folder in folders:
        got = bag(job(spark, folder).collect())
        want = bag(_duck(folder).sql(statement).fetchall())
        assert got == want, folder
