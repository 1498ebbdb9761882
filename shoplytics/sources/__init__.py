"""Readers that bind stored tables and topics to the fixed schemas."""

from shoplytics.sources.actions import (
    actions_in_range,
    filter_dates,
    normalize_actions,
    read_actions,
    unparseable_actions,
)
from shoplytics.sources.clicks import (
    click_rejects,
    parse_clicks,
    read_blacklist,
    read_click_log,
)
from shoplytics.sources.tables import read_table

__all__ = [
    "actions_in_range",
    "click_rejects",
    "filter_dates",
    "normalize_actions",
    "parse_clicks",
    "read_actions",
    "read_blacklist",
    "read_click_log",
    "read_table",
    "unparseable_actions",
]
