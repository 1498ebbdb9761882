"""What visitors do on the way to an order: visits, searches, purchase steps and ad credits.

All jobs take typed actions (see :mod:`shoplytics.sources.actions`).  Actions without
a readable time cannot be ordered and only count where the text says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import epoch_ms
from shoplytics.operators.categories import KINDS, action_kind, category_events
from shoplytics.operators.sequence import with_latest

# Users and sessions are cut into chunks of this many seconds when events are matched.
CHUNK_SECONDS = 300


def _chunk(time: str) -> Column:
    return F.floor(epoch_ms(F.col(time)) / F.lit(CHUNK_SECONDS * 1000))


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: its user, times, first and last page, and what was done.

    The first and last page go by time, then page id.  Times and pages are null if no
    action has a readable time; ``page_views`` counts those actions too.  All columns
    are aggregates that combine map-side, so a session of any length is one small row
    per task.
    """
    kind = action_kind()
    timed = F.when(F.col("action_time").isNotNull(), F.struct("action_time", "page_id"))
    names = {"click": "clicks", "order": "orders", "pay": "payments"}
    found = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min(timed).alias("first"),
        F.max(timed).alias("last"),
        F.count(F.lit(1)).alias("page_views"),
        *[F.count_if(kind == k).alias(names[k]) for k in KINDS],
    )
    return found.select(
        "session_id",
        "user_id",
        F.col("first.action_time").alias("started_at"),
        F.col("last.action_time").alias("ended_at"),
        F.col("first.page_id").alias("entry_page"),
        F.col("last.page_id").alias("exit_page"),
        "page_views",
        *names.values(),
    )


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per search term, how many searches led to a click before the session's next search.

    Terms are compared without surrounding blanks and in lower case.  Searches of one
    session in the same second share their outcome.  Each click is matched with the
    session's latest search before it, so no list of a session's actions is built.
    """
    timed = actions.where(F.col("action_time").isNotNull())
    term = F.lower(F.regexp_replace("search_keyword", r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    searches = (
        timed.where(F.col("search_keyword").isNotNull())
        .groupBy("session_id", "action_time", term.alias("term"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    clicks = timed.where(F.col("click_category_id").isNotNull()).select("session_id", "action_time").distinct()
    answered = (
        with_latest(
            clicks, searches.select("session_id", "action_time").distinct(), "session_id", "action_time", [], _chunk("action_time")
        )
        .where(F.col("latest_action_time").isNotNull())
        .select("session_id", F.col("latest_action_time").alias("action_time"), F.lit(True).alias("clicked"))
        .distinct()
    )
    found = searches.join(answered, ["session_id", "action_time"], "left").groupBy("term")
    return found.agg(
        F.sum("n").alias("searches"), F.sum(F.when(F.col("clicked"), F.col("n")).otherwise(F.lit(0))).alias("clicked_searches")
    ).withColumn("rate", F.col("clicked_searches") / F.col("searches"))


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category, the users who clicked it, then ordered it, then paid for it.

    A step counts at the time of the step before or later, in any session.  Each step's
    earliest time per user and category is a minimum over the events that the step
    before allows, so repeats change nothing and a busy user's events are combined
    before they are shuffled.
    """
    timed = actions.where(F.col("action_time").isNotNull())
    events = category_events(timed, keep=["user_id", "action_time"])
    at = {k: F.when(F.col("kind") == k, F.col("action_time")) for k in KINDS}
    key = ["user_id", "category_id"]
    clicked = events.groupBy(*key).agg(F.min(at["click"]).alias("clicked_at"), F.max(at["pay"]).alias("last_paid"))
    clicked = clicked.where(F.col("clicked_at").isNotNull())
    orders = events.where(F.col("kind") == "order").select(*key, "action_time").distinct()
    ordered = (
        orders.join(clicked, key)
        .where(F.col("action_time") >= F.col("clicked_at"))
        .groupBy(*key)
        .agg(F.min("action_time").alias("ordered_at"))
    )
    steps = clicked.join(ordered, key, "left").groupBy("category_id")
    return steps.agg(
        F.count(F.lit(1)).alias("clicked_users"),
        F.count("ordered_at").alias("ordered_users"),
        F.count_if(F.col("last_paid") >= F.col("ordered_at")).alias("paid_users"),
    )


def ad_order_credits(clicks: DataFrame, actions: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Per ad, its clicks and the orders credited to it.

    An order goes to the ad that its user clicked last, at the order's time or less than
    ``lookback_hours`` before; among clicks at one time, to the first ad id as text.
    Click user ids are text and must equal the order's user id written as a number.
    Clicks and orders are first reduced to one row per user and time, then matched
    within short spans of time, so a user with a very long history is spread over tasks.
    """
    history = clicks.groupBy("userid", "ts").agg(F.min("adid").alias("adid"))
    orders = (
        actions.where((action_kind() == "order") & F.col("action_time").isNotNull())
        .groupBy(F.col("user_id").cast("string").alias("userid"), F.col("action_time").alias("ts"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    matched = with_latest(orders, history, "userid", "ts", ["adid"], _chunk("ts"))
    recent = epoch_ms(F.col("ts")) - epoch_ms(F.col("latest_ts")) < lookback_hours * 3_600_000
    credits = matched.where(recent).groupBy(F.col("latest_adid").alias("adid")).agg(F.sum("n").alias("credited"))
    counts = clicks.groupBy("adid").agg(F.count(F.lit(1)).alias("click_count"))
    return counts.join(credits, "adid", "left").select("adid", "click_count", F.coalesce("credited", F.lit(0)).alias("order_count"))
