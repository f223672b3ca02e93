"""The batch ingest job: captured frames → decoded packets → DNS events → stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dnslens.functions.timecols import utc_day
from dnslens.operators.packets import capture_stats, filter_traffic, to_events
from dnslens.sources import archive, event_log
from dnslens.sources.frames import decode_with
from dnslens.session import materialize
from dnslens.sources.store import batch_label, write_batch


def capture_to_archive(frames: DataFrame, root: str, port_match: str = "dst", port: int | None = 53,
                       protocol: str | None = None, host: str | None = None,
                       interface: str | None = None, label: str | None = None) -> dict:
    """Decode frames, select and admit DNS traffic, and store the events.

    Writes under ``root``: ``archive`` (events by month), ``event_log`` (JSON
    documents by day), ``quarantine`` (frames that failed to decode, with the
    reason) and ``capture_stats`` (one row per run). Decoded packets are
    checkpointed once so the Python decoder runs a single time for all four
    outputs; failed frames carry their bytes through the decode, so the
    quarantine needs no join back to the frames. Rerunning on the same frames reuses the same batch label, so no
    store gains duplicates. Returns the run's capture statistics as a dict.
    """
    spark = frames.sparkSession
    src = frames.select("packet_id", "ts", "interface", "link_type", "frame")
    label = label or batch_label(src)
    decoded_all = materialize(decode_with(src, ("link_type", "frame_length", "frame")))
    quarantine = decoded_all.filter(F.col("decode_error").isNotNull()).select(
        "packet_id", "ts", "interface", "link_type", "frame_length", "decode_error", "frame")
    decoded = decoded_all.drop("link_type", "frame_length", "frame")
    write_batch(quarantine.withColumn("day", utc_day(F.col("ts"))), f"{root}/quarantine", ["day"], label, "parquet")
    selected = filter_traffic(decoded, port, protocol, host, interface)
    events = to_events(selected, port_match)
    archive.write_archive(events, f"{root}/archive", label)
    event_log.write_event_log(events, f"{root}/event_log", label)
    stats = capture_stats(decoded, port_match)
    write_batch(stats, f"{root}/capture_stats", [], label, "parquet")
    return stats.first().asDict()


def read_capture_stats(spark, root: str) -> DataFrame:
    """Capture statistics recorded by each ingest run under ``root``: run label plus the counts."""
    from dnslens.sources.store import read_store
    schema = ("total_packets long, dns_packets long, tcp_count long, udp_count long, errors long, "
              "batch string")
    return read_store(spark, f"{root}/capture_stats", schema).withColumnRenamed("batch", "run")


def read_quarantine(spark, root: str) -> DataFrame:
    """Frames that failed to decode in the ingest runs under ``root``, with their reason and bytes."""
    from dnslens.sources.store import read_store
    schema = ("packet_id long, ts timestamp, interface string, link_type int, frame_length int, "
              "decode_error string, frame binary, day date, batch string")
    return read_store(spark, f"{root}/quarantine", schema).drop("day", "batch")
