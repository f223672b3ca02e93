"""Continuous ingest: packets → events → archive (and event log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from dnslens.operators.packets import filter_traffic, to_events
from dnslens.schemas import EVENT_COLUMNS
from dnslens.sources import archive, event_log
from dnslens.streaming.common import start

SINKS = ("archive", "event_log")


def stream_ingest(packets: DataFrame, root: str, checkpoint: str, trigger: str = "1 second",
                  port_match: str = "dst", port: int | None = None) -> StreamingQuery:
    """Continuously admit and convert streamed packets and append the events
    to ``<root>/archive``.

    Conversion is stateless (no watermark), so late packets are never
    dropped; each micro-batch is written under its own batch label and skips
    events the archive already holds, so a restart from the checkpoint
    neither loses nor duplicates events. ``port`` optionally applies the
    capture filter first.
    """
    selected = packets if port is None else filter_traffic(packets, port)
    events = to_events(selected, port_match)

    def write(batch: DataFrame, label: str) -> None:
        archive.write_archive(batch, f"{root}/archive", label)

    return start(events, write, checkpoint, trigger, name=None)


def stream_fanout(events: DataFrame, root: str, checkpoint: str, sinks=SINKS,
                  trigger: str = "1 second") -> StreamingQuery:
    """Deliver each micro-batch of events to the archive and/or the JSON event
    log under ``root``. The batch is persisted so it is read once for all
    sinks; each sink write is idempotent on the batch id."""
    chosen = tuple(sinks)
    for s in chosen:
        if s not in SINKS:
            raise ValueError(f"unknown sink {s!r}; choose from {SINKS}")
    src = events.select(*EVENT_COLUMNS)

    def deliver(batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            if "archive" in chosen:
                archive.write_archive(batch, f"{root}/archive", label)
            if "event_log" in chosen:
                event_log.write_event_log(batch, f"{root}/event_log", label)
        finally:
            batch.unpersist()

    return start(src, deliver, checkpoint, trigger)


def fanout_contents(spark, root: str, sinks=SINKS) -> DataFrame:
    """What the fan-out sinks hold: sink, packet_id, ts, domain."""
    parts = []
    if "archive" in sinks:
        stored = archive.read_archive(spark, f"{root}/archive")
        parts.append(stored.select(F.lit("archive").alias("sink"), "packet_id", "ts", "domain"))
    if "event_log" in sinks:
        logged = event_log.read_event_log_store(spark, f"{root}/event_log", columns=["packet_id", "ts", "domain"])
        parts.append(logged.select(F.lit("event_log").alias("sink"), "packet_id", "ts", "domain"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
