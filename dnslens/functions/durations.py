"""Durations given as timedelta, seconds or text such as '30 days'."""

from __future__ import annotations

import re
from datetime import timedelta

_UNITS = {
    "microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60,
    "hour": 3600, "day": 86400, "week": 604800,
}


def to_timedelta(value) -> timedelta:
    """Parse a duration: timedelta, number of seconds, or '<n> <unit>' text."""
    if isinstance(value, timedelta):
        return value
    if isinstance(value, (int, float)):
        return timedelta(seconds=value)
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", str(value).lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"cannot read duration {value!r}")
    return timedelta(seconds=float(m.group(1)) * _UNITS[m.group(2)])


def to_micros(value) -> int:
    """A duration in whole microseconds."""
    td = to_timedelta(value)
    return (td.days * 86400 + td.seconds) * 1_000_000 + td.microseconds


def spark_interval(value) -> str:
    """A duration as Spark interval text, e.g. '600 seconds'."""
    micros = to_micros(value)
    if micros % 1_000_000 == 0:
        return f"{micros // 1_000_000} seconds"
    return f"{micros} microseconds"
