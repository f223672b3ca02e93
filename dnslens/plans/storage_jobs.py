"""Jobs that write the stores: each writes into a fresh folder under the
shared checkpoint root (spark.checkpoint.dir) and returns what the store
holds afterwards, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnslens.operators import reports
from dnslens.plans import ingest
from dnslens.plans.tables import read_table, report_instant
from dnslens.session import scratch_path
from dnslens.sources import archive, event_log, export, flat_archive, retention
from dnslens.sources.frames import decode_failures as _decode_failures
from dnslens.sources.frames import decode_packets as _decode_packets


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive dns_events and read it back."""
    path = scratch_path(spark, "archive")
    ev = read_table(spark, data_dir, "dns_events")
    archive.write_archive(ev, path)
    return archive.read_archive(spark, path)


def read_archive(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """The archive written from dns_events, scanned for a period."""
    path = scratch_path(spark, "archive")
    ev = read_table(spark, data_dir, "dns_events")
    archive.write_archive(ev, path)
    if hours is not None and as_of is None:
        as_of = report_instant(ev, "ts")
    return archive.read_archive(spark, path, hours, as_of)


def fold_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive dns_events in one write for each quarter of the day, fold the months' folders into one each and read the
    result."""
    path = scratch_path(spark, "archive")
    ev = read_table(spark, data_dir, "dns_events")
    for quarter in range(4):
        archive.write_archive(ev.filter(F.expr(f"pmod(unix_seconds(ts), 86400) div 21600 = {quarter}")), path)
    return archive.fold_archive(spark, path, scratch_path(spark, "archive-folded"), most_folders=1)


def write_flat_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append dns_events to the flat archive and read it back."""
    path = scratch_path(spark, "flat-archive")
    ev = read_table(spark, data_dir, "dns_events")
    flat_archive.write_flat_archive(ev, path)
    return flat_archive.read_flat_store(spark, path)


def write_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dns_events as JSON documents and read the log back."""
    path = scratch_path(spark, "event-log")
    ev = read_table(spark, data_dir, "dns_events")
    event_log.write_event_log(ev, path)
    return event_log.read_event_log_store(spark, path)


def archive_retention(spark: SparkSession, data_dir: str, days=90, as_of=None) -> DataFrame:
    """Store dns_archive by month, expire rows older than ``days`` and return the new snapshot."""
    path = scratch_path(spark, "flat-archive")
    flat = read_table(spark, data_dir, "dns_archive")
    flat_archive.store_flat_rows(flat, path, "loaded")
    as_of = as_of or report_instant(flat, "timestamp")
    return retention.expire_flat_archive(spark, path, scratch_path(spark, "flat-archive-kept"), days, as_of)


def event_log_retention(spark: SparkSession, data_dir: str, days=7, as_of=None) -> DataFrame:
    """Store the event write log by day, expire old writes and return the new snapshot."""
    path = scratch_path(spark, "write-log")
    log = read_table(spark, data_dir, "event_log")
    retention.store_write_log(log, path)
    as_of = as_of or report_instant(log, "flushed_at")
    return retention.expire_write_log(spark, path, scratch_path(spark, "write-log-kept"), days, as_of)


def export_client_csv(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Export the full client ranking as one CSV file and read it back."""
    out = scratch_path(spark, "exports")
    ev = read_table(spark, data_dir, "dns_events")
    as_of = as_of or report_instant(ev, "ts")
    counts = reports.client_counts(ev, hours, as_of)
    path = export.export_ranking_csv(counts, "ip", out, export.CLIENT_PREFIX, as_of)
    return export.read_ranking_csv(spark, path, "ip")


def export_domain_csv(spark: SparkSession, data_dir: str, hours=None, as_of=None) -> DataFrame:
    """Export the full domain ranking as one CSV file and read it back."""
    out = scratch_path(spark, "exports")
    ev = read_table(spark, data_dir, "dns_events")
    as_of = as_of or report_instant(ev, "ts")
    counts = reports.domain_counts(ev, hours, as_of)
    path = export.export_ranking_csv(counts, "domain", out, export.DOMAIN_PREFIX, as_of)
    return export.read_ranking_csv(spark, path, "domain")


def decode_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames decoded into packet headers and DNS sections, one row per frame."""
    return _decode_packets(read_table(spark, data_dir, "capture_frames"))


def decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that cannot be decoded, with their length and reason, for inspection."""
    return _decode_failures(read_table(spark, data_dir, "capture_frames"))


def _ingest(spark: SparkSession, data_dir: str, port_match="dst", port=53) -> str:
    root = scratch_path(spark, "ingest")
    ingest.capture_to_archive(read_table(spark, data_dir, "capture_frames"), root, port_match=port_match, port=port)
    return root


def capture_to_archive(spark: SparkSession, data_dir: str, port_match="dst", port=53) -> DataFrame:
    """Run the capture ingest job over capture_frames and read the archive back."""
    return archive.read_archive(spark, f"{_ingest(spark, data_dir, port_match, port)}/archive")


def capture_to_archive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals that one run of the capture ingest job recorded."""
    return ingest.read_capture_stats(spark, _ingest(spark, data_dir)).drop("run")


def quarantine_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frames that one run of the capture ingest job could not decode, with their reason."""
    return ingest.read_quarantine(spark, _ingest(spark, data_dir)).select(
        "packet_id", "ts", "interface", "link_type", "frame", "decode_error")
