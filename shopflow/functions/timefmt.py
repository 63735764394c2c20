"""UTC calendar fields of epoch-millisecond timestamps.

These use integer arithmetic on the epoch value, so results do not depend on
the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
LIMIT_MS = 2**63 - 10**9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_text(ts_ms: Column | str) -> Column:
    """`yyyy-MM-dd` of the UTC day holding `ts_ms`; null when that lies outside
    the range of dates, as with a timestamp in nanoseconds."""
    ts = _col(ts_ms)
    return F.date_from_unix_date(F.floor(ts / DAY_MS).try_cast("int")).cast("string")


def utc_hour_text(ts_ms: Column | str) -> Column:
    """Two-digit UTC hour (`00` to `23`) of `ts_ms`."""
    ts = _col(ts_ms)
    return F.lpad((F.pmod(ts, F.lit(DAY_MS)) / HOUR_MS).cast("int").cast("string"), 2, "0")


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_col(ts))


def align_down(ts_ms: Column | str, step_ms: int) -> Column:
    """Largest multiple of `step_ms` not after `ts_ms` (floor, also for negative
    values); null within a billion of the 64-bit limits, where windows around it would overflow."""
    ts = _col(ts_ms)
    return F.when(ts.between(-LIMIT_MS, LIMIT_MS), ts - F.pmod(ts, F.lit(step_ms)))
