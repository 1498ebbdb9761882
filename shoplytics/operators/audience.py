"""Who visits the shop, who comes back, and who clicks the ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import utc_day
from shoplytics.operators.categories import KINDS, action_kind


def traffic_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Visits, visitors, buyers and actions per day and area, per day, per area and in all.

    ``level`` names the columns that a row splits by; the others are null.  Actions of
    an unknown city have a null area, which counts like any other.  Actions are counted
    per day, city and session first, so the four levels are built from those rows.
    """
    kind = action_kind()
    names = {"click": "clicks", "order": "orders", "pay": "payments"}
    sessions = actions.groupBy("date", "city_id", "session_id", "user_id").agg(
        F.count(F.lit(1)).alias("page_views"), *[F.count_if(kind == k).alias(names[k]) for k in KINDS]
    )
    placed = sessions.join(cities.select("city_id", "area"), "city_id", "left")
    levels = F.array(*map(F.lit, ("day_area", "day", "area", "total")))
    return placed.cube("date", "area").agg(
        F.grouping_id("date", "area").cast("int").alias("split"),
        F.count_distinct("session_id").alias("visits"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct(F.when(F.col("payments") > 0, F.col("user_id"))).alias("buyers"),
        *[F.sum(c).alias(c) for c in ("page_views", *names.values())],
    ).select(F.get(levels, F.col("split")).alias("level"), "date", "area", "visits", "visitors", "buyers", "page_views", *names.values())


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many were active again so many days later."""
    days = actions.where(F.col("action_time").isNotNull()).select("user_id", utc_day(F.col("action_time")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    since = days.withColumn("first_day", first).select("first_day", F.date_diff("day", "first_day").cast("long").alias("days_later"))
    active = since.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("active_users"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    found = active.withColumn("new_users", new)
    return found.select("first_day", "days_later", "new_users", "active_users", (F.col("active_users") / F.col("new_users")).alias("rate"))


def ad_audience(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks and users of each ad by gender and age group of ten years.

    A click's user id is text and must equal a user's id written as a number.  Gender and
    age are null where they are unknown.  Clicks are counted per ad and user before the
    users are looked up.
    """
    gender = F.lower(F.regexp_replace("gender", r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    known = users.select(
        F.col("user_id").cast("string").alias("userid"),
        F.when(gender != "", gender).alias("gender"),
        F.when(F.col("age") >= 1, F.col("age") - F.col("age") % 10).cast("int").alias("age_from"),
    )
    counts = clicks.groupBy("adid", "userid").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known, "userid", "left").groupBy("adid", "gender", "age_from").agg(
        F.sum("n").alias("click_count"), F.count(F.lit(1)).alias("user_count")
    )
