"""The user action table: binding, typing and date-range selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions import id_list, not_blank, parse_exact_timestamp, utc_day
from shoplytics.functions.time import parse_timestamp
from shoplytics.schemas import RAW_ACTION
from shoplytics.sources.tables import read_table

_DAY = r"\A\d{4}-\d{2}-\d{2}\z"

LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def read_actions(spark: SparkSession, data_dir: str, name: str = "user_visit_action") -> DataFrame:
    """Scan the stored action table bound to the fixed raw schema by column name."""
    return read_table(spark, data_dir, name, RAW_ACTION)


def parse_day(c: Column) -> Column:
    """Read exactly ``yyyy-MM-dd`` text as a date; anything else is null."""
    return F.when(c.rlike(_DAY), c.try_cast("date"))


def _missing_id(c: Column) -> Column:
    return F.when(c != F.lit(-1), c)


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Type stored actions once.

    ``date`` becomes a date (rows whose date is not ``yyyy-MM-dd`` are dropped),
    ``action_time`` a UTC timestamp of exactly zero-padded text or null, a blank
    keyword null, the ``-1`` id sentinel null, and each comma list an array of
    untrimmed non-empty tokens (null when blank).  Extra columns pass through.
    """
    day, time = parse_day(F.col("date")), parse_exact_timestamp(F.col("action_time"))
    return _typed(raw, day, time).where(F.col("date").isNotNull())


def repaired_actions(raw: DataFrame) -> DataFrame:
    """Typed actions under the UTC day of their own time, each once.

    Times are read in several spellings (see :func:`shoplytics.functions.time.parse_timestamp`),
    and rows without a readable one are left out.  The day a row was logged under plays no
    part, so an action that was logged twice gives one row even if the days differ.
    """
    time = parse_timestamp(F.col("action_time"))
    return _typed(raw.where(time.isNotNull()), utc_day(time), time).distinct()


def _typed(raw: DataFrame, day: Column, time: Column) -> DataFrame:
    typed = {
        "date": day,
        "action_time": time,
        "search_keyword": F.when(not_blank(F.col("search_keyword")), F.col("search_keyword")),
        "click_category_id": _missing_id(F.col("click_category_id")),
        "click_product_id": _missing_id(F.col("click_product_id")),
    }
    for name in LIST_COLUMNS:
        typed[name] = id_list(F.col(name))
    return raw.select([typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns])


def _as_date(bound: object, name: str) -> dt.date | None:
    if bound is None:
        return None
    if isinstance(bound, dt.datetime):
        raise ValueError(f"{name} must be a date, not a datetime: {bound!r}")
    if isinstance(bound, dt.date):
        return bound
    if isinstance(bound, str):
        if not bound.strip():
            return None
        try:
            if len(bound) == 10:
                return dt.date.fromisoformat(bound)
        except ValueError:
            pass
    raise ValueError(f"{name} must be a yyyy-MM-dd date, got {bound!r}")


def filter_dates(actions: DataFrame, start: object = None, end: object = None) -> DataFrame:
    """Keep actions whose ``date`` lies in ``[start, end]``; a missing bound is open.

    Bounds are dates or ``yyyy-MM-dd`` text; anything else raises ``ValueError``.
    The predicate is on the stored column, so it reaches the Parquet scan and
    prunes ``date`` partitions of a published table.
    """
    lo, hi = _as_date(start, "start"), _as_date(end, "end")
    as_text = dict(actions.dtypes).get("date") == "string"
    # On the stored text column, canonical yyyy-MM-dd text orders like dates,
    # so the bounds are compared as text and Parquet can skip row groups.
    conv = (lambda d: d.isoformat()) if as_text else (lambda d: d)
    cond = F.col("date").isNotNull()
    if lo is not None:
        cond = cond & (F.col("date") >= F.lit(conv(lo)))
    if hi is not None:
        cond = cond & (F.col("date") <= F.lit(conv(hi)))
    return actions.where(cond)


def actions_in_range(raw: DataFrame, start: object = None, end: object = None) -> DataFrame:
    """Typed actions of stored rows whose day lies in ``[start, end]``.

    The bounds are applied to the stored text first, where the scan can use
    them, and once more after typing, which drops days that do not parse.
    """
    return filter_dates(normalize_actions(filter_dates(raw, start, end)), start, end)


def unparseable_actions(raw: DataFrame) -> DataFrame:
    """Stored actions whose ``action_time`` cannot be read, as raw text columns."""
    return raw.where(parse_exact_timestamp(F.col("action_time")).isNull()).select(
        "date", "session_id", "page_id", "action_time"
    )
