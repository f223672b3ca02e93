"""Streaming jobs over a data folder: each streams its table in file order
with a checkpoint under the shared checkpoint root, drains everything
available, and returns what its sink holds afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnslens.operators.counters import DEFAULT_TTL
from dnslens.plans import refresh
from dnslens.plans.tables import read_table, report_instant, stream_table
from dnslens.session import scratch_path
from dnslens.sources import archive
from dnslens.streaming import counters, feed, ingest, rate
from dnslens.streaming.common import AVAILABLE_NOW


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_capture_ingest(spark: SparkSession, data_dir: str, port_match="dst") -> DataFrame:
    """Stream packets in file order, admit and convert them, append events to the archive; return the drained archive."""
    root = scratch_path(spark, "stream-ingest")
    packets = stream_table(spark, data_dir, "dns_packets")
    _drain(ingest.stream_ingest(packets, root, f"{root}/_checkpoint", AVAILABLE_NOW, port_match))
    return archive.read_archive(spark, f"{root}/archive")


def stream_fanout(spark: SparkSession, data_dir: str, sinks=ingest.SINKS) -> DataFrame:
    """Stream events to the archive and the JSON event log; return what each sink holds."""
    root = scratch_path(spark, "fanout")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(ingest.stream_fanout(events, root, f"{root}/_checkpoint", sinks, AVAILABLE_NOW))
    return ingest.fanout_contents(spark, root, sinks)


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the four counter families current from a stream of events; return the final counters."""
    root = scratch_path(spark, "running-counts")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(counters.running_counts(events, root, f"{root}/_checkpoint", AVAILABLE_NOW))
    return counters.read_running_counts(spark, root)


def running_uniques(spark: SparkSession, data_dir: str, ttl=DEFAULT_TTL) -> DataFrame:
    """Keep the exact client and domain sets from a stream of events; return their final sizes."""
    root = scratch_path(spark, "running-uniques")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(counters.running_uniques(events, f"{root}/members", f"{root}/_checkpoint", ttl, AVAILABLE_NOW))
    return counters.read_running_uniques(spark, f"{root}/members", ttl)


def stream_expiring_counts(spark: SparkSession, data_dir: str, ttl=DEFAULT_TTL,
                           watermark="10 minutes") -> DataFrame:
    """Streaming expiring counters with event-time expiry; return the counters still live."""
    root = scratch_path(spark, "expiring-counts")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(counters.stream_expiring_counts(events, f"{root}/counters", f"{root}/_checkpoint", ttl,
                                           watermark, AVAILABLE_NOW))
    return counters.read_expiring_counts(spark, f"{root}/counters")


def recent_feed(spark: SparkSession, data_dir: str, limit=100, days=7) -> DataFrame:
    """Keep the newest-events table current from a stream; return the final feed."""
    root = scratch_path(spark, "recent-feed")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(feed.recent_feed(events, f"{root}/feed", f"{root}/_checkpoint", limit, days, AVAILABLE_NOW))
    return feed.read_recent_feed(spark, f"{root}/feed")


def stream_traffic_rate(spark: SparkSession, data_dir: str, interval="10 seconds",
                        watermark="10 minutes") -> DataFrame:
    """Stream the interval rate series with a watermark; return the closed intervals with totals."""
    root = scratch_path(spark, "traffic-rate")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(rate.stream_traffic_rate(events, f"{root}/rate", f"{root}/_checkpoint", interval, watermark,
                                    AVAILABLE_NOW))
    return rate.read_stream_traffic_rate(spark, f"{root}/rate", interval)


def refresh_reports(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write every dashboard report table from one snapshot at as_of (default: the close of the
    last day with events); return what was written."""
    ev = read_table(spark, data_dir, "dns_events")
    return refresh.refresh_reports(ev, scratch_path(spark, "reports"), as_of or report_instant(ev, "ts"))


def refresh_dashboard_choices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the report tables behind the dashboard's choices of period and number of events; return their values."""
    ev, out = read_table(spark, data_dir, "dns_events"), scratch_path(spark, "choices")
    refresh.refresh_choices(ev, out, as_of or report_instant(ev, "ts"))
    return refresh.latest_reports(spark, out)


def stream_refresh_reports(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Keep every dashboard report table current from a stream of events; return the values of the last refresh."""
    root = scratch_path(spark, "live-reports")
    as_of = as_of or report_instant(read_table(spark, data_dir, "dns_events"), "ts")
    events = stream_table(spark, data_dir, "dns_events")
    _drain(refresh.refresh_on_trigger(events, f"{root}/archive", f"{root}/reports", f"{root}/_checkpoint",
                                      AVAILABLE_NOW, as_of))
    return refresh.latest_reports(spark, f"{root}/reports")
