"""Parameters of the standard reports.

The weekly batch report covers 2026-06-01 to 2026-06-07 and follows the funnel
of pages 1 to 7.  The click gate and the ban rule use a threshold of 100 clicks
per user, ad and UTC day, and the gate works in 5-second arrival batches.  A burst
of clicks ends with a pause of more than ten minutes, and orders are to be paid within
half an hour.
Every job also accepts its own values as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportParams:
    start: dt.date | None = dt.date(2026, 6, 1)
    end: dt.date | None = dt.date(2026, 6, 7)
    funnel: tuple[int, ...] = field(default=(1, 2, 3, 4, 5, 6, 7))
    top_categories: int = 10
    top_sessions: int = 10
    top_ads: int = 3
    ban_threshold: int = 100
    gate_batch_ms: int = 5000
    burst_pause_seconds: int = 600
    payment_seconds: int = 1800
    task_id: str = "task-0001"


REPORT = ReportParams()
