"""Reports answered from the flat archive layout.

The flat layout has no event id, so every stored row counts, repeated rows
included. When the input carries the ``month`` partition column (the
month-partitioned store), the period also becomes a predicate on ``month``
so that only the months the period touches are listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dnslens.functions.timecols import in_period, period_bounds
from dnslens.operators.recent import with_position
from dnslens.operators.reports import top_by


def months_between(lo, hi) -> list[int]:
    """yyyymm values of every month from lo to hi inclusive."""
    out, y, m = [], lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def flat_in_period(flat: DataFrame, hours=24, as_of=None, ts_col: str = "timestamp") -> DataFrame:
    """Rows with as_of - hours <= timestamp <= as_of, pruning month partitions when present."""
    if hours is None:
        return flat
    out = flat.filter(in_period(F.col(ts_col), hours, as_of))
    if "month" in flat.columns:
        lo, hi = period_bounds(hours, as_of)
        out = out.filter(F.col("month").isin(months_between(lo, hi)))
    return out


def _counts(flat, col, out, hours, as_of):
    return flat_in_period(flat, hours, as_of).groupBy(F.col(col).alias(out)).agg(
        F.count(F.lit(1)).alias("count"))


def archive_top_clients(flat: DataFrame, limit: int = 10, hours=24, as_of=None) -> DataFrame:
    """Busiest clients of the period from stored rows → ip, count."""
    return top_by(_counts(flat, "src_ip", "ip", hours, as_of), "ip", limit)


def archive_top_domains(flat: DataFrame, limit: int = 10, hours=24, as_of=None) -> DataFrame:
    """Busiest domains of the period from stored rows → domain, count."""
    return top_by(_counts(flat, "domain", "domain", hours, as_of), "domain", limit)


def archive_record_types(flat: DataFrame, hours=24, as_of=None) -> DataFrame:
    """Rows per record type in the period, largest first → record_type, count."""
    return _counts(flat, "record_type", "record_type", hours, as_of).orderBy(
        F.desc("count"), F.asc("record_type"))


def archive_protocols(flat: DataFrame, hours=24, as_of=None) -> DataFrame:
    """Rows per protocol in the period, largest first → protocol, count."""
    return _counts(flat, "protocol", "protocol", hours, as_of).orderBy(
        F.desc("count"), F.asc("protocol"))


def archive_unique_clients(flat: DataFrame, hours=24, as_of=None) -> DataFrame:
    """Exact number of distinct src_ip values in the period."""
    return flat_in_period(flat, hours, as_of).agg(F.count_distinct("src_ip").alias("unique_clients"))


def archive_unique_domains(flat: DataFrame, hours=24, as_of=None) -> DataFrame:
    """Exact number of distinct domain values in the period."""
    return flat_in_period(flat, hours, as_of).agg(F.count_distinct("domain").alias("unique_domains"))


def archive_recent_queries(flat: DataFrame, limit: int = 100) -> DataFrame:
    """Newest stored rows: position, timestamp, src_ip, domain, record_type,
    protocol, is_query (boolean)."""
    if limit is None or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    order = [F.desc("timestamp"), F.asc("src_ip"), F.asc("domain"), F.asc("record_type"),
             F.asc("protocol"), F.desc("is_query")]
    top = flat.select("timestamp", "src_ip", "domain", "record_type", "protocol",
                      (F.col("is_query") == 1).alias("is_query")).orderBy(*order).limit(int(limit))
    return with_position(top, order).select(
        "position", "timestamp", "src_ip", "domain", "record_type", "protocol", "is_query"
    ).orderBy("position")
