"""The click gate: admitted clicks, durable counters and bans with feedback.

Clicks arrive in batches.  A click is dropped when its user is banned at the
start of its batch; otherwise it is admitted and added to the running count of
its (UTC day, ad, user).  After a batch, every user with some running count at
the threshold is banned from the next batch on.

Users never affect each other, and before its ban all of a user's clicks are
admitted.  So a user's ban batch is simply the first batch in which the
cumulative count of some (day, ad) of theirs reaches the threshold, and their
admitted clicks are those of that batch and earlier.  This closed form turns
the feedback loop into one running sum per key over batch-level partial
counts; it needs no loop over batches, and it applies to a micro-batch that
spans many batches as well as to a whole replayed feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import epoch_ms, utc_day

KEY = ["date", "adid", "userid"]


@dataclass(frozen=True)
class GateResult:
    """Outputs of one gate run over a set of batches."""

    admitted: DataFrame  # admitted clicks, with their ``batch`` number
    counters: DataFrame  # date, adid, userid, click_count: keys with an admitted click
    new_bans: DataFrame  # userid, banned_from, batch: users banned in this run


def batch_of(arrival: str = "arrival_ts", batch_ms: int = 5000) -> F.Column:
    """Number of the epoch-aligned arrival slot of ``batch_ms`` a message fell in."""
    return F.floor(epoch_ms(F.col(arrival)) / F.lit(batch_ms)).cast("long")


# A click of batch b is dropped when its user's rule says ``b > blocked_after``.
_ALWAYS = -(2**63)


def _rules(bans: DataFrame) -> DataFrame:
    """Per user, the last batch whose clicks still pass (``blocked_after``).

    A standing ban (no ``batch``) blocks every click; a ban decided in batch
    ``b`` blocks the clicks of later batches.
    """
    after = F.coalesce(F.col("batch"), F.lit(_ALWAYS)) if "batch" in bans.columns else F.lit(_ALWAYS)
    return bans.groupBy("userid").agg(F.min(after.cast("long")).alias("blocked_after"))


def _passes(batch: F.Column) -> F.Column:
    return F.col("blocked_after").isNull() | (batch <= F.col("blocked_after"))


def batch_counts(clicks: DataFrame, bans: DataFrame, batch_ms: int = 5000) -> DataFrame:
    """Clicks per (date, adid, userid, batch) that ``bans`` lets through, as ``n``.

    Clicks are counted before the join, combining map-side, so a user with a
    huge share of the clicks reaches the ban rules as at most one row per day,
    ad and batch.  Neither side is hinted for broadcast: Spark broadcasts the
    rules when their measured size is small and otherwise joins by shuffle.
    """
    return (
        clicks.groupBy(
            utc_day(F.col("ts")).alias("date"),
            "adid",
            "userid",
            batch_of("arrival_ts", batch_ms).alias("batch"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .join(_rules(bans), "userid", "left")
        .where(_passes(F.col("batch")))
        .select(*KEY, "batch", "n")
    )


def ban_batches(counts: DataFrame, threshold: int) -> DataFrame:
    """userid, ban_batch: the first batch after which some key of the user is at ``threshold``."""
    # Per key, one row per batch that touched it: a bounded running sum even
    # for a key holding a large share of the clicks.  The explicit shuffle on
    # the whole key spreads one user's keys over many tasks.
    running = Window.partitionBy(*KEY).orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        counts.repartition(*KEY)
        .withColumn("total", F.sum("n").over(running))
        .where(F.col("total") >= threshold)
        .groupBy("userid")
        .agg(F.min("batch").alias("ban_batch"))
    )


def admitted_totals(counts: DataFrame, banned: DataFrame) -> DataFrame:
    """Each key's admitted clicks; 0 where the user's ban came before all of them."""
    counted = F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))
    return (
        counts.join(banned, "userid", "left")
        .groupBy(*KEY)
        .agg(F.sum(F.when(counted, F.col("n")).otherwise(0)).alias("click_count"))
    )


def as_bans(banned: DataFrame, batch_ms: int = 5000) -> DataFrame:
    """userid, banned_from, batch: a ban starts when the batch that decided it ends."""
    return banned.select(
        "userid",
        F.timestamp_millis((F.col("ban_batch") + 1) * F.lit(batch_ms)).alias("banned_from"),
        F.col("ban_batch").alias("batch"),
    )


def run_gate(
    clicks: DataFrame, bans: DataFrame, threshold: int = 100, batch_ms: int = 5000
) -> GateResult:
    """Gate ``clicks`` (parsed, with ``arrival_ts``) against ``bans``.

    ``bans`` is the ban set at the start of the first batch, optionally with
    the ``batch`` each ban was decided in (null for standing bans).  Batches
    are ``batch_ms`` slots of arrival time.
    """
    counts = batch_counts(clicks, bans, batch_ms)
    banned = ban_batches(counts, threshold)
    # Row-level clicks meet one per-user rule table in a single join, which
    # adaptive execution can split when one user's clicks are skewed.
    all_rules = _rules(
        _rules(bans).select("userid", F.col("blocked_after").alias("batch")).unionByName(
            banned.select("userid", F.col("ban_batch").alias("batch"))
        )
    )
    admitted = (
        clicks.withColumn("batch", batch_of("arrival_ts", batch_ms))
        .join(all_rules, "userid", "left")
        .where(_passes(F.col("batch")))
        .select(*clicks.columns, "batch")
    )
    return GateResult(
        admitted=admitted,
        counters=admitted_totals(counts, banned).where("click_count > 0"),
        new_bans=as_bans(banned, batch_ms),
    )


def gate_bans(initial_bans: DataFrame, result: GateResult) -> DataFrame:
    """Final ban set: starting members (``banned_from`` null) and new bans."""
    start = initial_bans.select(
        "userid", F.lit(None).cast("timestamp").alias("banned_from")
    ).distinct()
    return start.unionByName(result.new_bans.select("userid", "banned_from"))
