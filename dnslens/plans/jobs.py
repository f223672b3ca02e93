"""Report jobs over a data folder: one function per report, taking
(spark, data_dir) plus the report's own parameters with their defaults.

A report that needs an instant (a lookback period, live counters) is
evaluated at ``as_of`` when given, else at the close of the last day that
holds data (``tables.report_instant``), so rerunning on the same files
always gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnslens.operators import archive_reports as ar
from dnslens.operators import counters, events, history, packets, rate, recent, reports
from dnslens.plans.tables import read_table, report_instant
from dnslens.sources import event_log as elog


def _instant(src, ts_col, as_of, hours=0):
    """as_of as given; else, when a period is asked for, the close of the last day in ``src``."""
    if as_of is not None or hours is None:
        return as_of
    return report_instant(src, ts_col)


def _events(spark, data_dir):
    return read_table(spark, data_dir, "dns_events")


def _packets(spark, data_dir):
    return read_table(spark, data_dir, "dns_packets")


def _flat(spark, data_dir):
    return read_table(spark, data_dir, "dns_archive")


def _log(spark, data_dir):
    return read_table(spark, data_dir, "event_log")


# Reports over typed events.

def client_counts(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Events per client (source address), each packet_id once; hours=None covers every row."""
    src = _events(spark, data_dir)
    return reports.client_counts(src, hours, _instant(src, "ts", as_of, hours))


def domain_counts(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Events per requested name, case-sensitive, the root name '' included."""
    src = _events(spark, data_dir)
    return reports.domain_counts(src, hours, _instant(src, "ts", as_of, hours))


def record_type_stats(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Events per record type name, largest first (ties by name)."""
    src = _events(spark, data_dir)
    return reports.record_type_stats(src, hours, _instant(src, "ts", as_of, hours))


def protocol_stats(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Events per observed transport protocol."""
    src = _events(spark, data_dir)
    return reports.protocol_stats(src, hours, _instant(src, "ts", as_of, hours))


def unique_clients(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Exact number of distinct source addresses in the period."""
    src = _events(spark, data_dir)
    return reports.unique_clients(src, hours, _instant(src, "ts", as_of, hours))


def unique_domains(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Exact number of distinct names in the period ('' counts as one)."""
    src = _events(spark, data_dir)
    return reports.unique_domains(src, hours, _instant(src, "ts", as_of, hours))


def overview(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Dashboard headline row: unique clients, unique domains, total events and TCP share."""
    src = _events(spark, data_dir)
    return reports.overview(src, hours, _instant(src, "ts", as_of, hours))


def protocol_split(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """TCP versus UDP (anything not TCP) with shares; both rows even when one is zero."""
    src = _events(spark, data_dir)
    return reports.protocol_split(src, hours, _instant(src, "ts", as_of, hours))


def client_summary(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Number of clients, total events and mean events per client."""
    src = _events(spark, data_dir)
    return reports.client_summary(src, hours, _instant(src, "ts", as_of, hours))


def domain_summary(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Number of domains, total events and mean events per domain."""
    src = _events(spark, data_dir)
    return reports.domain_summary(src, hours, _instant(src, "ts", as_of, hours))


def top_clients(spark: SparkSession, data_dir: str, limit=10, hours=None, as_of=None) -> DataFrame:
    """The busiest clients (default ten), ties settled by address."""
    src = _events(spark, data_dir)
    return reports.top_clients(src, limit, hours, _instant(src, "ts", as_of, hours))


def top_domains(spark: SparkSession, data_dir: str, limit=10, hours=None, as_of=None) -> DataFrame:
    """The most requested names (default ten), ties settled by name."""
    src = _events(spark, data_dir)
    return reports.top_domains(src, limit, hours, _instant(src, "ts", as_of, hours))


def top_domains_last_day(spark: SparkSession, data_dir: str, limit=10, as_of=None) -> DataFrame:
    """Which ten domains were requested most in the 24 hours before as_of?"""
    src = _events(spark, data_dir)
    return reports.top_domains(src, limit, 24, _instant(src, "ts", as_of))


def top_record_types(spark: SparkSession, data_dir: str, limit=5) -> DataFrame:
    """The most frequent record types (default five)."""
    return reports.top_record_types(_events(spark, data_dir), limit)


def ranked_clients(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Every client numbered from 1, busiest first, without a single-task window."""
    src = _events(spark, data_dir)
    return reports.ranked_clients(src, hours, _instant(src, "ts", as_of, hours))


def ranked_domains(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Every domain numbered from 1, busiest first, without a single-task window."""
    src = _events(spark, data_dir)
    return reports.ranked_domains(src, hours, _instant(src, "ts", as_of, hours))


def period_stats(spark: SparkSession, data_dir: str, periods=reports.DEFAULT_PERIODS,
                 as_of=None) -> DataFrame:
    """Totals, distinct clients and domains and the TCP/UDP split for each dashboard period (1, 6, 24, 48 h), empty periods included."""
    src = _events(spark, data_dir)
    return reports.period_stats(src, periods, _instant(src, "ts", as_of))


def period_record_types(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Record type mix of one lookback period with each type's share."""
    src = _events(spark, data_dir)
    return reports.period_record_types(src, hours, _instant(src, "ts", as_of, hours))


def distinct_members(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """The distinct clients and domains of a period as (dimension, key) rows."""
    src = _events(spark, data_dir)
    return reports.distinct_members(src, hours, _instant(src, "ts", as_of, hours))


def lookback(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """The rows of the last N hours before as_of (both ends inclusive), unchanged."""
    src = _events(spark, data_dir)
    return events.lookback(src, hours, _instant(src, "ts", as_of, hours))


def to_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the fourteen-column flat archive layout, one row per packet_id."""
    return events.to_flat_rows(_events(spark, data_dir))


def recent_queries(spark: SparkSession, data_dir: str, limit=100) -> DataFrame:
    """The newest events, whole (default 100)."""
    return recent.recent_queries(_events(spark, data_dir), limit)


def recent_report(spark: SparkSession, data_dir: str, limit=50) -> DataFrame:
    """The dashboard's recent-events table as display text (default 50 rows)."""
    return recent.recent_report(_events(spark, data_dir), limit)


def traffic_rate(spark: SparkSession, data_dir: str, interval="10 seconds") -> DataFrame:
    """Events per fixed interval with rate and cumulative totals, idle intervals as 0."""
    return rate.traffic_rate(_events(spark, data_dir), interval)


# Live counters of the running store.

def expiring_counts(spark: SparkSession, data_dir: str, ttl=counters.DEFAULT_TTL,
                    as_of=None) -> DataFrame:
    """Live counters: lifetime counts per client, domain, type and protocol that restart after ttl of idleness."""
    src = _events(spark, data_dir)
    return counters.expiring_counts(src, ttl, _instant(src, "ts", as_of))


def live_top_clients(spark: SparkSession, data_dir: str, limit=10, ttl=counters.DEFAULT_TTL,
                     as_of=None) -> DataFrame:
    """Busiest clients among the live counters."""
    src = _events(spark, data_dir)
    return counters.live_top_clients(src, limit, ttl, _instant(src, "ts", as_of))


def live_top_domains(spark: SparkSession, data_dir: str, limit=10, ttl=counters.DEFAULT_TTL,
                     as_of=None) -> DataFrame:
    """Busiest domains among the live counters."""
    src = _events(spark, data_dir)
    return counters.live_top_domains(src, limit, ttl, _instant(src, "ts", as_of))


def live_record_types(spark: SparkSession, data_dir: str, ttl=counters.DEFAULT_TTL,
                      as_of=None) -> DataFrame:
    """Live record type counters, largest first."""
    src = _events(spark, data_dir)
    return counters.live_record_types(src, ttl, _instant(src, "ts", as_of))


def live_overview(spark: SparkSession, data_dir: str, ttl=counters.DEFAULT_TTL,
                  as_of=None) -> DataFrame:
    """Headline row as the running store computes it: membership sets and live protocol counters."""
    src = _events(spark, data_dir)
    return counters.live_overview(src, ttl, _instant(src, "ts", as_of))


def dataset_diagnostics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One-row profile of the running store (live keys, recent events, sets, key total, has_data); fails with
    NoDataError when the store holds nothing."""
    src = _events(spark, data_dir)
    return counters.require_data(counters.dataset_diagnostics(src, _instant(src, "ts", as_of)))


# Reports over the whole history.

def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of clients: since when and how regularly each one asks, and for what."""
    return history.client_profiles(_events(spark, data_dir))


def new_domains(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Names requested in the last ``hours`` that were never seen before, with who asked first."""
    src = _events(spark, data_dir)
    return history.new_domains(src, hours, _instant(src, "ts", as_of))


def resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer ever seen for a name, how often and from when to when."""
    return history.resolution_history(_events(spark, data_dir))


def failing_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose lookups fail, how often and for how many clients."""
    return history.failing_domains(_packets(spark, data_dir))


# Packets before admission.

def filter_traffic(spark: SparkSession, data_dir: str, port=53, protocol=None, host=None,
                   interface=None) -> DataFrame:
    """Packets selected as a capture filter would (port, protocol, host, interface)."""
    return packets.filter_traffic(_packets(spark, data_dir), port, protocol, host, interface)


def admit_dns(spark: SparkSession, data_dir: str, port_match="dst") -> DataFrame:
    """Packets that become DNS events (IPv4, TCP/UDP, DNS to port 53, a question or an answer)."""
    return packets.admit_dns(_packets(spark, data_dir), port_match)


def reject_reasons(spark: SparkSession, data_dir: str, port_match="dst") -> DataFrame:
    """Packets per first failed admission rule, seven rows, to show what ingest drops."""
    return packets.reject_reasons(_packets(spark, data_dir), port_match)


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question record of each decoded DNS packet (queries only)."""
    return packets.extract_questions(_packets(spark, data_dir))


def extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer records of each decoded DNS response, in wire order up to the declared count."""
    return packets.extract_answers(_packets(spark, data_dir))


def to_events(spark: SparkSession, data_dir: str, port_match="dst") -> DataFrame:
    """Admitted packets as typed DNS events."""
    return packets.to_events(_packets(spark, data_dir), port_match)


def capture_stats(spark: SparkSession, data_dir: str, port_match="dst") -> DataFrame:
    """Packets seen, events admitted, their TCP/UDP split and decode errors."""
    return packets.capture_stats(_packets(spark, data_dir), port_match)


# The flat archive layout.

def read_flat_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat archive rows back as typed events (repeated rows kept)."""
    return events.from_flat_rows(_flat(spark, data_dir))


def archive_top_clients(spark: SparkSession, data_dir: str, limit=10, hours=24,
                        as_of=None) -> DataFrame:
    """Busiest clients of the last 24 hours from the flat archive (every stored row counts)."""
    src = _flat(spark, data_dir)
    return ar.archive_top_clients(src, limit, hours, _instant(src, "timestamp", as_of, hours))


def archive_top_domains(spark: SparkSession, data_dir: str, limit=10, hours=24,
                        as_of=None) -> DataFrame:
    """Busiest domains of the last 24 hours from the flat archive."""
    src = _flat(spark, data_dir)
    return ar.archive_top_domains(src, limit, hours, _instant(src, "timestamp", as_of, hours))


def archive_record_types(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Record type counts of the last 24 hours from the flat archive, largest first."""
    src = _flat(spark, data_dir)
    return ar.archive_record_types(src, hours, _instant(src, "timestamp", as_of, hours))


def archive_protocols(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Protocol counts of the last 24 hours from the flat archive, largest first."""
    src = _flat(spark, data_dir)
    return ar.archive_protocols(src, hours, _instant(src, "timestamp", as_of, hours))


def archive_unique_clients(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Distinct clients of the last 24 hours from the flat archive."""
    src = _flat(spark, data_dir)
    return ar.archive_unique_clients(src, hours, _instant(src, "timestamp", as_of, hours))


def archive_unique_domains(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Distinct domains of the last 24 hours from the flat archive."""
    src = _flat(spark, data_dir)
    return ar.archive_unique_domains(src, hours, _instant(src, "timestamp", as_of, hours))


def archive_recent_queries(spark: SparkSession, data_dir: str, limit=100) -> DataFrame:
    """The newest stored flat rows with time, client, domain, type, protocol and direction."""
    return ar.archive_recent_queries(_flat(spark, data_dir), limit)


# The event log's write history.

def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current stored documents as typed events (latest write per key)."""
    return elog.read_event_log(_log(spark, data_dir))


def event_log_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored documents skipped by reading, per reason."""
    return elog.event_log_skips(_log(spark, data_dir))


def log_period_stats(spark: SparkSession, data_dir: str, periods=reports.DEFAULT_PERIODS,
                     as_of=None) -> DataFrame:
    """Period summaries of the stored documents, selected by flush time."""
    from dnslens.operators import log_reports
    src = _log(spark, data_dir)
    return log_reports.log_period_stats(src, periods, _instant(src, "flushed_at", as_of))


def log_period_record_types(spark: SparkSession, data_dir: str, hours=24, as_of=None) -> DataFrame:
    """Record type mix of the documents flushed in one period."""
    from dnslens.operators import log_reports
    src = _log(spark, data_dir)
    return log_reports.log_period_record_types(src, hours, _instant(src, "flushed_at", as_of, hours))


def log_recent_queries(spark: SparkSession, data_dir: str, limit=100) -> DataFrame:
    """The newest valid stored documents, as the recent list serves them."""
    from dnslens.operators import log_reports
    return log_reports.log_recent_queries(_log(spark, data_dir), limit)
