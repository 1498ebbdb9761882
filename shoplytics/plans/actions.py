"""Batch jobs over the stored user action table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import categories as cat
from shoplytics.operators import navigation as nav
from shoplytics.plans.params import REPORT, ReportParams
from shoplytics.schemas import RAW_ACTION
from shoplytics.sinks.catalog import publish_table
from shoplytics.sinks.daily import create_clean_table, load_logged_date
from shoplytics.sinks.jdbc import with_task_id
from shoplytics.sources import actions as src
from shoplytics.streaming.state import work_dir

log = logging.getLogger(__name__)


def _in_range(spark: SparkSession, data_dir: str, p: ReportParams) -> DataFrame:
    return src.actions_in_range(src.read_actions(spark, data_dir), p.start, p.end)


def _all_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.normalize_actions(src.read_actions(spark, data_dir))


def actions_in_range(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Typed actions of the report's date range."""
    return _in_range(spark, data_dir, p)


def unparseable_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored actions whose time cannot be read, kept raw for inspection."""
    return src.unparseable_actions(src.read_actions(spark, data_dir))


def publish_actions(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_visit_action_typed",
    location: str | None = None,
) -> DataFrame:
    """Type the whole action table and publish it partitioned by day.

    The files go to ``location``, by default a fresh folder under the
    session's checkpoint folder.  Logs the number of published rows whose
    ``action_time`` is unreadable.
    """
    where = location or f"{work_dir(spark, 'publish')}/{table}"
    published = publish_table(
        _all_typed(spark, data_dir), table, partition_by=["date"], location=where
    )
    unreadable = published.where(F.col("action_time").isNull()).count()
    log.warning("published %s: %d rows with an unreadable action_time", table, unreadable)
    return published.select(*RAW_ACTION.fieldNames())


def daily_action_load(
    spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None
) -> DataFrame:
    """Load the action log one logged date after the other into a clean table; return the table.

    By default the table is a new one under the session's checkpoint folder.
    """
    where = location or work_dir(spark, "daily_actions")
    table = table or f"clean_actions_{uuid.uuid4().hex}"
    create_clean_table(spark, table, where)
    raw = src.read_actions(spark, data_dir)
    for (logged,) in raw.select("date").distinct().where("date is not null").orderBy("date").collect():
        load_logged_date(raw, logged, table, where)
    return spark.table(table).select(*RAW_ACTION.fieldNames())


def action_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored actions per day and kind, over the whole table."""
    return cat.action_kind_counts(_all_typed(spark, data_dir))


def category_events(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return cat.category_events(_in_range(spark, data_dir, p))


def category_kind_counts(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return cat.category_kind_counts(_in_range(spark, data_dir, p))


def category_counts(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return cat.category_counts(_in_range(spark, data_dir, p))


def top_categories(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Top categories by clicks, then orders, then payments."""
    return cat.top_categories(_in_range(spark, data_dir, p), p.top_categories)


def top_categories_as_written(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    """Top categories when payments are left out of the ranking."""
    return cat.top_categories(
        _in_range(spark, data_dir, p), p.top_categories, count_payments=False
    )


def category_session_clicks(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    return cat.category_session_clicks(_in_range(spark, data_dir, p))


def top_sessions(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Most active sessions of each top category."""
    return cat.top_sessions(_in_range(spark, data_dir, p), p.top_categories, p.top_sessions)


def top_sessions_as_written(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    """Most active sessions of each top category, payments left out of the ranking."""
    return cat.top_sessions(
        _in_range(spark, data_dir, p), p.top_categories, p.top_sessions, count_payments=False
    )


def category_top10_records(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    """Rows the category ranking appends to its report table."""
    return with_task_id(top_categories(spark, data_dir, p), p.task_id)


def category_top10_session_records(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    """Rows the session ranking appends to its report table."""
    rows = top_sessions(spark, data_dir, p).select(
        F.col("category_id").alias("categoryId"),
        F.col("session_id").alias("sessionId"),
        F.col("click_count").alias("clickCount"),
    )
    return with_task_id(rows, p.task_id)


def page_views(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return nav.page_views(_in_range(spark, data_dir, p))


def page_transitions(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return nav.page_transitions(_in_range(spark, data_dir, p))


def page_transition_counts(
    spark: SparkSession, data_dir: str, p: ReportParams = REPORT
) -> DataFrame:
    return nav.page_transition_counts(_in_range(spark, data_dir, p))


def page_conversion(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Step conversion rates along the report's funnel."""
    return nav.page_conversion(_in_range(spark, data_dir, p), list(p.funnel))


def action_dwell(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    return nav.action_dwell(_in_range(spark, data_dir, p))


def page_dwell(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """Average dwell per page."""
    return nav.page_dwell(_in_range(spark, data_dir, p))
