"""Time parsing and time arithmetic that does not depend on the session time zone.

Days and buckets are computed from epoch milliseconds with integer arithmetic,
so a click always lands in its UTC day whatever zone the session renders in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# Exactly zero-padded ``yyyy-MM-dd HH:mm:ss``.
_EXACT_TS = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# The same parts in the spellings that other writers use.
_LOOSE_TS = r"\A\d{4}[-/]\d{1,2}[-/]\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?\z"
_FRACTION = r"\.\d+\z"


def parse_exact_timestamp(c: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp.

    Only exactly zero-padded text naming a real calendar time parses; anything
    else (unpadded fields, fractions, other separators, spaces, empty, a 60th
    second) is null.  The text is cast with an explicit UTC designator, so the
    session time zone plays no part.
    """
    return F.when(c.rlike(_EXACT_TS), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parse_timestamp(c: Column) -> Column:
    """Read text with year, month, day, hour, minute and second as a UTC timestamp.

    Parts after the year may lack their leading zero, ``/`` may stand for ``-`` and ``T``
    for the space, and a fraction of a second is dropped.  Anything else is null.
    """
    text = F.translate(F.regexp_replace(c, _FRACTION, ""), "/", "-")
    return F.when(c.rlike(_LOOSE_TS), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def floor_multiple(c: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``c`` (exact for negative values)."""
    return c - F.pmod(c, F.lit(step).cast("long"))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(ts)


def utc_day_from_ms(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date((floor_multiple(ms, DAY_MS) / F.lit(DAY_MS)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return utc_day_from_ms(epoch_ms(ts))
