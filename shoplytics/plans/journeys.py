"""Jobs on visitors, searches, orders and the ads that bring them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import audience, baskets, journeys
from shoplytics.plans.params import REPORT, ReportParams
from shoplytics.schemas import CITY_INFO, USER_INFO
from shoplytics.sources.actions import actions_in_range, normalize_actions, read_actions
from shoplytics.sources.clicks import parse_clicks, read_click_log
from shoplytics.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str, p: ReportParams) -> DataFrame:
    return actions_in_range(read_actions(spark, data_dir), p.start, p.end)


def session_summary(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """One line per visit: who came, when, where they entered and left, and what they did."""
    return journeys.session_summary(_actions(spark, data_dir, p))


def search_click_through(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Per search term, the share of searches that lead to a click before the next search."""
    return journeys.search_click_through(_actions(spark, data_dir, p))


def category_purchase_funnel(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Per category, how many users clicked it, then ordered it, then paid for it."""
    return journeys.category_purchase_funnel(_actions(spark, data_dir, p))


def ad_order_credits(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Which ads bring orders: each order counts for the ad its user clicked last in the day before."""
    clicks = parse_clicks(read_click_log(spark, data_dir))
    return journeys.ad_order_credits(clicks, _actions(spark, data_dir, p))


def also_ordered(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """For each product, the ten products most often bought in the same order."""
    return baskets.also_ordered(_actions(spark, data_dir, p))


def product_suggestions(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """For each user, the ten products that go best with what they have ordered."""
    return baskets.product_suggestions(_actions(spark, data_dir, p))


def traffic_report(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """The shop's figures per day and area, with totals."""
    return audience.traffic_report(_actions(spark, data_dir, p), read_table(spark, data_dir, "city_info", CITY_INFO))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first came on a day, the share that was back some days later."""
    return audience.user_retention(normalize_actions(read_actions(spark, data_dir)))


def ad_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who clicks each ad: clicks and users by gender and age group."""
    clicks = parse_clicks(read_click_log(spark, data_dir))
    return audience.ad_audience(clicks, read_table(spark, data_dir, "user_info", USER_INFO))
