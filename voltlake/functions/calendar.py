"""Calendar buckets for usage rollups.

A bucket is the UTC calendar period holding a reading start: its first
instant and its last microsecond (inclusive end), both as naive UTC
``timestamp_ntz``.  Weeks run Monday to Sunday.  Callers must run with the
session time zone set to UTC (see :func:`voltlake.session.use_utc`), because
Spark truncates timestamps in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted period names (pandas-style aliases and plain words) -> Spark
# date_trunc unit and the interval that spans one period.
_UNITS: dict[str, tuple[str, str]] = {
    "min": ("MINUTE", "INTERVAL 1 MINUTE"),
    "minute": ("MINUTE", "INTERVAL 1 MINUTE"),
    "h": ("HOUR", "INTERVAL 1 HOUR"),
    "hour": ("HOUR", "INTERVAL 1 HOUR"),
    "d": ("DAY", "INTERVAL 1 DAY"),
    "day": ("DAY", "INTERVAL 1 DAY"),
    "w": ("WEEK", "INTERVAL 7 DAYS"),
    "week": ("WEEK", "INTERVAL 7 DAYS"),
    "m": ("MONTH", "INTERVAL 1 MONTH"),
    "month": ("MONTH", "INTERVAL 1 MONTH"),
    "q": ("QUARTER", "INTERVAL 3 MONTHS"),
    "quarter": ("QUARTER", "INTERVAL 3 MONTHS"),
    "y": ("YEAR", "INTERVAL 1 YEAR"),
    "a": ("YEAR", "INTERVAL 1 YEAR"),
    "year": ("YEAR", "INTERVAL 1 YEAR"),
}


def period_unit(window: str) -> tuple[str, str]:
    """Map a period name (``'D'``, ``'h'``, ``'week'``, ...) to (unit, span)."""
    key = window.strip().lower()
    if key not in _UNITS:
        raise ValueError(f"unsupported bucket period {window!r}; use one of {sorted(set(_UNITS))}")
    return _UNITS[key]


def to_naive_utc(ts: Column | str) -> Column:
    """A UTC instant as naive UTC ``timestamp_ntz`` (session zone must be UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("timestamp_ntz")


def bucket_bounds(ts: Column | str, window: str = "D") -> tuple[Column, Column]:
    """(bucket_start, bucket_end) of the calendar period holding ``ts``."""
    unit, span = period_unit(window)
    # date_trunc always returns a session-zone timestamp; cast back to naive UTC.
    start = F.date_trunc(unit, to_naive_utc(ts)).cast("timestamp_ntz")
    end = start + F.expr(span) - F.expr("INTERVAL 1 MICROSECOND")
    return start, end
