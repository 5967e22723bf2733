"""Tumbling event-time windows as plain arithmetic on epoch milliseconds.

For batch jobs a window start is ``t - pmod(t - origin, size)``: the window is
half-open ``[start, start + size)`` and aligned to ``origin`` (the epoch by
default).  Being arithmetic, it adds no Expand or generator node to the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from diskpulse.schemas import DAY_MS


def window_start_ms(ms: Column, size_ms: int, origin_ms: int = 0) -> Column:
    """Start (epoch ms) of the tumbling window of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms - F.lit(origin_ms), F.lit(size_ms))


def day_start_ms(ts: Column) -> Column:
    """Epoch ms of the UTC midnight starting the day of timestamp ``ts``."""
    return window_start_ms(F.unix_millis(ts), DAY_MS)
