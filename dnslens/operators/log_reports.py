"""Reports served from the stored event documents, selected by flush time.

Only valid current documents count (the latest write of each entry_key that
parses and is complete), so every measure uses the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dnslens.functions.timecols import as_timestamp, from_collected
from dnslens.operators.recent import with_position
from dnslens.operators.reports import DEFAULT_PERIODS, period_summaries, type_mix
from dnslens.session import materialize
from dnslens.sources.event_log import valid_documents

# Where the newest documents are looked for first, in hours before the last flush.
NEWEST_HOURS = 24


def log_period_stats(log: DataFrame, periods=DEFAULT_PERIODS, as_of=None) -> DataFrame:
    """Per period of flush time: total_queries, unique_clients, unique_domains,
    tcp_count, udp_count, tcp_pct; empty periods included."""
    as_of = as_timestamp(as_of)
    return period_summaries(valid_documents(log, max(periods, default=0), as_of), periods, as_of, ts_col="flushed_at", key_col="entry_key")


def log_period_record_types(log: DataFrame, hours=24, as_of=None) -> DataFrame:
    """Record type mix of the documents flushed in one period → record_type, count, pct."""
    return type_mix(valid_documents(log, hours, as_timestamp(as_of)))


def log_recent_queries(log: DataFrame, limit: int = 100) -> DataFrame:
    """Newest valid documents by flush time then write position: position,
    entry_key, flushed_at, ts, src_ip, domain, record_type, protocol, is_query.

    The whole log is looked through only if its newest day has too few valid documents."""
    if limit is None or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    order = [F.desc("flushed_at"), F.desc("write_seq")]
    newest = from_collected(log.agg(F.max("flushed_at")).first()[0])
    top = materialize(valid_documents(log, NEWEST_HOURS if newest else None, newest).orderBy(*order).limit(int(limit)))
    if top.count() < limit:
        top = valid_documents(log).orderBy(*order).limit(int(limit))
    return with_position(top, order).select(
        "position", "entry_key", "flushed_at", "ts", "src_ip", "domain", "record_type",
        "protocol", "is_query").orderBy("position")
