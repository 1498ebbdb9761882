"""Navigation: page-to-page steps inside sessions, funnel conversion and dwell.

A session's actions are ordered by ``action_time``, then ``page_id``, or by a
``seq_col`` in between if the table has one; actions without a readable time are
left out of the ordering.  Steps come from the
whole session, so a detour A, X, B is not a step from A to B.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplytics.operators.sequence import with_next


def page_views(actions: DataFrame) -> DataFrame:
    """Actions per page, of any kind and any time value: the funnel denominator."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("page_views"))


# Sessions are cut into chunks of this many seconds when pairing actions.
CHUNK_SECONDS = 300


def step_keys(
    actions: DataFrame, chunk_seconds: int = CHUNK_SECONDS, untimed: bool = False, seq_col: str | None = None
) -> DataFrame:
    """Distinct timed (session, time, page) keys with their row count ``n`` and the next key.

    Identical rows are interchangeable, so a key's ``n`` rows step ``n - 1``
    times to the same key and once to the next key of the session.  Collapsing
    them first combines map-side.  Times are whole seconds, so a session's
    chunk of ``chunk_seconds`` holds at most that many seconds times the
    number of distinct pages, however many actions the session has.  With
    ``untimed``, actions without a time are kept as keys that lead nowhere.
    ``seq_col`` names a column that orders the actions of one second, before their page.
    """
    order = ["action_time", *([seq_col] if seq_col else []), "page_id"]
    ordered = actions if untimed else actions.where(F.col("action_time").isNotNull())
    keys = ordered.groupBy("session_id", *order).agg(F.count(F.lit(1)).alias("n"))
    chunk = F.floor(F.unix_seconds(F.col("action_time")) / F.lit(chunk_seconds))
    return with_next(
        keys,
        group="session_id",
        order=order,
        carry=["action_time", "page_id"],
        chunk=chunk,
    )


def _step_pairs(keys: DataFrame, views: bool = False) -> DataFrame:
    """(from_page, to_page, steps) weighted pairs of each key: repeats, then the next key.

    With ``views``, a pair without ``to_page`` also counts the key's actions.
    """
    has_next = F.col("next_page_id").isNotNull()
    seen = F.struct(
        F.col("page_id").alias("from_page"), F.lit(None).cast("long").alias("to_page"), F.col("n").alias("steps")
    )
    pairs = F.array(
        *([seen] if views else []),
        F.struct(
            F.col("page_id").alias("from_page"),
            F.col("page_id").alias("to_page"),
            F.when(F.col("action_time").isNotNull(), F.col("n") - 1).otherwise(F.lit(0)).alias("steps"),
        ),
        F.struct(
            F.col("page_id").alias("from_page"),
            F.col("next_page_id").alias("to_page"),
            F.when(has_next, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("steps"),
        ),
    )
    return keys.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("steps") > 0)


# Repeats of one key that are listed at a time, so that no row holds a long list.
_REPEATS = 1024


def _expanded(keys: DataFrame) -> DataFrame:
    """One row per timed action with the next action's time and page (null for the last)."""
    last = F.col("i") == F.col("n")
    blocks = keys.select("*", F.explode(F.expr(f"sequence(0L, (n - 1) div {_REPEATS})")).alias("block"))
    within = F.expr(f"sequence(block * {_REPEATS} + 1, least(n, (block + 1) * {_REPEATS}))")
    rows = blocks.select("*", F.explode(within).alias("i"))
    return rows.select(
        "session_id",
        "action_time",
        "page_id",
        F.when(last, F.col("next_action_time")).otherwise(F.col("action_time")).alias("next_time"),
        F.when(last, F.col("next_page_id")).otherwise(F.col("page_id")).alias("next_page"),
    )


def page_transitions(actions: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Each timed action paired with the next timed action of its session."""
    return _expanded(step_keys(actions, seq_col=seq_col)).where(F.col("next_page").isNotNull()).select(
        "session_id",
        F.col("action_time").alias("from_time"),
        F.col("page_id").alias("from_page"),
        F.col("next_time").alias("to_time"),
        F.col("next_page").alias("to_page"),
    )


def page_transition_counts(actions: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Number of direct steps for every (from_page, to_page) pair."""
    return (
        _step_pairs(step_keys(actions, seq_col=seq_col))
        .groupBy("from_page", "to_page")
        .agg(F.sum("steps").alias("transitions"))
    )


def funnel_steps(spark: SparkSession, funnel: Sequence[int]) -> DataFrame:
    """Consecutive (from_page, to_page) pairs of a funnel, each pair once."""
    if isinstance(funnel, (str, bytes)) or not all(
        isinstance(p, int) and not isinstance(p, bool) for p in funnel
    ):
        raise ValueError(f"funnel must be a list of integer page ids, got {funnel!r}")
    pairs = sorted({(a, b) for a, b in zip(funnel, funnel[1:])})
    schema = StructType([StructField("from_page", LongType()), StructField("to_page", LongType())])
    return spark.createDataFrame(pairs, schema)


def page_conversion(actions: DataFrame, funnel: Sequence[int], seq_col: str | None = None) -> DataFrame:
    """Per funnel step A to B: direct A-to-B steps over all views of A.

    Views count every action, those without a readable time too.  Steps without
    transitions give no row.  Steps and views come from one pass over the
    actions, and only pairs that start on the funnel's pages are counted.
    """
    steps = F.broadcast(funnel_steps(actions.sparkSession, funnel))
    counts = (
        _step_pairs(step_keys(actions, untimed=True, seq_col=seq_col), views=True)
        .where(F.col("from_page").isin(list(funnel)))
        .groupBy("from_page", "to_page")
        .agg(F.sum("steps").alias("transitions"))
    )
    views = F.max(F.when(F.col("to_page").isNull(), F.col("transitions"))).over(Window.partitionBy("from_page"))
    return counts.withColumn("page_views", views).join(steps, ["from_page", "to_page"], "left_semi").select(
        "from_page",
        "to_page",
        "transitions",
        "page_views",
        (F.col("transitions") / F.col("page_views")).alias("rate"),
    )


def action_dwell(actions: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Milliseconds from each timed action to the next one of its session."""
    return _expanded(step_keys(actions, seq_col=seq_col)).where(F.col("next_time").isNotNull()).select(
        "session_id",
        "page_id",
        "action_time",
        (F.unix_millis(F.col("next_time")) - F.unix_millis(F.col("action_time"))).alias("dwell_ms"),
    )


def page_dwell(actions: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Mean dwell per page in whole milliseconds: sum of dwells div their count.

    A key's repeated rows dwell 0 ms each; its last row dwells until the next key.
    """
    keys = step_keys(actions, seq_col=seq_col)
    has_next = F.col("next_action_time").isNotNull()
    gap = F.when(
        has_next, F.unix_millis(F.col("next_action_time")) - F.unix_millis(F.col("action_time"))
    ).otherwise(F.lit(0))
    dwells = (F.col("n") - 1) + F.when(has_next, F.lit(1)).otherwise(F.lit(0))
    return (
        keys.select("page_id", gap.alias("gap"), dwells.alias("dwells"))
        .where(F.col("dwells") > 0)
        .groupBy("page_id")
        .agg(F.expr("sum(gap) div sum(dwells)").alias("avg_dwell_ms"))
    )
