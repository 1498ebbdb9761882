"""Category ranking: which product categories draw the most clicks, orders and
payments, and which sessions click each top category most.

Every action counts as one kind only, click before order before payment.  A
click names one category; an order or payment names each token of its category
list, repeats included.  Category ids are compared as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.topk import top_k, top_k_per_group

KINDS = ("click", "order", "pay")


def action_kind(count_payments: bool = True) -> Column:
    """Kind of a typed action: ``click``, ``order``, ``pay`` or ``none``.

    With ``count_payments=False`` a payment counts as ``none``, which is how the
    ranking behaves when payments are left out.
    """
    kind = F.when(F.col("click_category_id").isNotNull(), F.lit("click")).when(
        F.col("order_category_ids").isNotNull(), F.lit("order")
    )
    if count_payments:
        kind = kind.when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
    return kind.otherwise(F.lit("none"))


def action_kind_counts(actions: DataFrame) -> DataFrame:
    """Number of typed actions per day and kind."""
    return actions.groupBy(F.col("date"), action_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("actions")
    )


def category_events(
    actions: DataFrame, count_payments: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """One ``(category_id, kind)`` row per category an action names, with the columns to ``keep``."""
    kind = action_kind(count_payments)
    ids = (
        F.when(kind == "click", F.array(F.col("click_category_id").cast("string")))
        .when(kind == "order", F.col("order_category_ids"))
        .when(kind == "pay", F.col("pay_category_ids"))
    )
    return actions.select(*keep, kind.alias("kind"), F.explode(ids).alias("category_id")).select(
        "category_id", "kind", *keep
    )


def category_kind_counts(actions: DataFrame, count_payments: bool = True) -> DataFrame:
    """Number of category events per category and kind, in long form."""
    return (
        category_events(actions, count_payments)
        .groupBy("category_id", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_counts(actions: DataFrame, count_payments: bool = True) -> DataFrame:
    """Clicks, orders and payments per category, 0 where a kind is missing.

    One pass: the explode feeds a hash aggregate that combines map-side, so
    the shuffle carries one row per category and task.
    """
    ev = category_events(actions, count_payments)
    return ev.groupBy("category_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in KINDS]
    )


def category_ranking(count_payments: bool = True) -> list[Column]:
    """Sort order of the ranking: counts descending, then id ascending as text."""
    keys = ["click_count", "order_count"] + (["pay_count"] if count_payments else [])
    return [F.col(k).desc() for k in keys] + [F.col("category_id").asc()]


def top_categories(actions: DataFrame, n: int = 10, count_payments: bool = True) -> DataFrame:
    """The ``n`` categories ranked by clicks, then orders, then payments.

    With ``count_payments=False`` payments are ignored: ``pay_count`` is 0 and
    the ranking uses clicks and orders only.
    """
    counts = category_counts(actions, count_payments)
    return top_k(counts, category_ranking(count_payments), n).select(
        "category_id", "click_count", "order_count", "pay_count"
    )


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per category (as text) and session, for every clicked category."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").cast("string").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions(
    actions: DataFrame,
    n_categories: int = 10,
    n_sessions: int = 10,
    count_payments: bool = True,
) -> DataFrame:
    """For each top category, the sessions that clicked it most.

    The top categories (at most ``n_categories`` rows) are broadcast to a semi
    join ahead of the session count, so only clicks on them are shuffled.
    Sessions are ranked by clicks descending, then session id ascending.
    """
    top = top_categories(actions, n_categories, count_payments).select("category_id")
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id"
    )
    counts = (
        clicks.join(F.broadcast(top), "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    return top_k_per_group(
        counts, ["category_id"], [F.col("click_count").desc(), F.col("session_id").asc()], n_sessions
    )
