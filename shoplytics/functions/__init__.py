"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from shoplytics.functions.text import id_list, is_blank, not_blank
from shoplytics.functions.time import (
    DAY_MS,
    epoch_ms,
    floor_multiple,
    parse_exact_timestamp,
    utc_day,
    utc_day_from_ms,
)

__all__ = [
    "DAY_MS",
    "epoch_ms",
    "floor_multiple",
    "id_list",
    "is_blank",
    "not_blank",
    "parse_exact_timestamp",
    "utc_day",
    "utc_day_from_ms",
]
