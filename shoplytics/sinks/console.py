"""Printing small results for people reading a job's output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_report(df: DataFrame, order: Sequence[str] = (), rows: int | None = None) -> None:
    """Print ``df``, or its first ``rows`` rows, sorted by ``order`` when given.

    A leading ``-`` sorts that column from high to low.  Reports are small by
    their nature, and all printed rows pass through the driver.
    """
    shown = df.orderBy(*(F.desc(c[1:]) if c.startswith("-") else c for c in order)) if order else df
    shown.show(shown.count() if rows is None else rows, truncate=False)
