"""Newest events: the recent list and its display form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dnslens.functions.timecols import utc_iso
from dnslens.operators.events import distinct_events
from dnslens.schemas import EVENT_COLUMNS


def _check_limit(limit: int) -> int:
    if limit is None or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    return int(limit)


def newest_events(ev: DataFrame, limit: int = 100, ts_col: str = "ts", id_col: str = "packet_id") -> DataFrame:
    """The ``limit`` newest distinct events by (ts, packet_id) descending.

    Removing re-deliveries from the whole table would shuffle every row just
    to keep a short list. Instead the cutoff key is found with top-k scans
    (TakeOrderedAndProject: each task keeps its own ``limit`` newest rows, no
    shuffle of the table): a scan returns at most ``limit`` keys, and the
    next scan looks only below the oldest key seen, so the copies of an event
    are passed over as a block however many there are. Each scan finds at
    least one new event and usually all of them. Only rows at or above the
    cutoff are then de-duplicated.
    """
    limit = _check_limit(limit)
    if limit == 0:
        return ev.limit(0)
    order = [F.desc(ts_col), F.desc(id_col)]
    # Keys are compared in the driver as epoch microseconds: local times repeat when clocks go back.
    keys = ev.select(ts_col, id_col)
    found: set = set()
    below = None
    while len(found) < limit:
        scope = keys if below is None else keys.filter(_key_below(ts_col, id_col, *below))
        batch = [(r[0], r[1]) for r in scope.orderBy(*order).limit(limit).select(F.unix_micros(ts_col), id_col).collect()]
        found.update(batch)
        if len(batch) < limit:
            break
        below = min(batch)
    if not found:
        return ev.limit(0)
    c_ts, c_id = sorted(found, reverse=True)[:limit][-1]
    cutoff = F.timestamp_micros(F.lit(c_ts))
    at_or_above = (F.col(ts_col) >= cutoff) & ((F.col(ts_col) > cutoff) | (F.col(id_col) >= F.lit(c_id)))
    return distinct_events(ev.filter(at_or_above)).orderBy(*order).limit(limit)


def _key_below(ts_col: str, id_col: str, micros: int, pid) -> Column:
    t = F.timestamp_micros(F.lit(micros))
    return (F.col(ts_col) <= t) & ((F.col(ts_col) < t) | (F.col(id_col) < F.lit(pid)))


def recent_queries(ev: DataFrame, limit: int = 100) -> DataFrame:
    """The newest events, whole, ordered by ts then packet_id descending."""
    return newest_events(ev, limit).select(*EVENT_COLUMNS)


def iso_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' in UTC, plus '.ffffff' unless the microseconds are zero."""
    return utc_iso(ts, always_fraction=False)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number a short, limited list (at most ``limit`` rows) from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_report(ev: DataFrame, limit: int = 50) -> DataFrame:
    """The newest events as display text: position, timestamp, src_ip, domain,
    record_type, protocol ('N/A' when missing) and is_query as 'Sí' / 'No'."""
    newest = newest_events(ev, limit)
    numbered = with_position(newest, [F.desc("ts"), F.desc("packet_id")])
    na = F.lit("N/A")
    return numbered.select(
        "position",
        iso_text(F.col("ts")).alias("timestamp"),
        F.coalesce(F.col("src_ip"), na).alias("src_ip"),
        F.coalesce(F.col("domain"), na).alias("domain"),
        F.coalesce(F.col("record_type"), na).alias("record_type"),
        F.coalesce(F.col("protocol"), na).alias("protocol"),
        F.when(F.col("is_query"), F.lit("Sí")).otherwise(F.lit("No")).alias("is_query"),
    ).orderBy("position")
