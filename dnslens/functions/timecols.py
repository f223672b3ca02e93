"""Time and ratio expressions.

Month and day buckets are computed from epoch microseconds, so they are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F


def as_timestamp(value) -> datetime:
    """Normalise an instant given as datetime or ISO text to an aware UTC datetime."""
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def from_collected(value: datetime | None) -> datetime | None:
    """A timestamp collected from Spark (naive, in the Python process's local
    time zone) as an aware UTC datetime."""
    if value is None:
        return None
    return value.astimezone(timezone.utc)


def period_bounds(hours, as_of) -> tuple[datetime, datetime]:
    """Inclusive bounds [as_of - hours, as_of] of a lookback period."""
    end = as_of if isinstance(as_of, datetime) else as_timestamp(as_of)
    end = as_timestamp(end)
    return end - timedelta(hours=hours), end


def in_period(ts: Column, hours, as_of) -> Column:
    """as_of - hours <= ts <= as_of, both ends inclusive; literals fold into the scan filter."""
    lo, hi = period_bounds(hours, as_of)
    return (ts >= F.lit(lo)) & (ts <= F.lit(hi))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, from epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date(ts)


def utc_month(ts: Column) -> Column:
    """year * 100 + month of a timestamp in UTC, as int."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, unrounded, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), F.lit(0.0))


def utc_iso(ts: Column, always_fraction: bool = True) -> Column:
    """ISO-8601 UTC text 'yyyy-MM-ddTHH:mm:ss[.ffffff]' of a timestamp.

    Built from epoch microseconds, so the text does not depend on the session
    time zone. Without ``always_fraction`` the fraction is left out when the
    microseconds are zero.
    """
    micros = F.unix_micros(ts)
    day_us = F.lit(86_400_000_000)
    of_day = F.pmod(micros, day_us)
    secs = F.floor(of_day / F.lit(1_000_000))
    frac = F.pmod(micros, F.lit(1_000_000))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    base = F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
                    two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                    F.lit(":"), two(F.pmod(secs, F.lit(60))))
    with_frac = F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    if always_fraction:
        return with_frac
    return F.when(frac == 0, base).otherwise(with_frac)


def micros_bucket(ts: Column, width_us: int) -> Column:
    """Index of the ``width_us``-wide interval (aligned to the epoch) holding ts, exact in integers."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(width_us))) / F.lit(width_us)).cast("long")
