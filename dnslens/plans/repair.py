"""Bringing the event archive and the event log back in line after an outage of one of them."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from dnslens.functions.timecols import as_timestamp, utc_month
from dnslens.schemas import EVENT_COLUMNS
from dnslens.sources import archive, event_log
from dnslens.sources.store import read_store

# Batch labels of repairs start with this word.
REPAIR = "repair"


def repair_stores(spark: SparkSession, archive_path: str, log_path: str, as_of=None, days: float = 7) -> None:
    """Add to each store the events that only the other one holds.

    The log keeps ``days`` days, so it takes no older event. Both writes skip
    events that are stored already, so a repeated or interrupted repair adds
    nothing twice.
    """
    label = f"{REPAIR}-{uuid.uuid4().hex[:12]}"
    since = F.lit(as_timestamp(as_of) - timedelta(days=days))
    # The archive as it was before the repair; its months are pruned by the same time.
    recent = archive.read_archive(spark, archive_path).filter(
        (F.col("month") >= utc_month(since)) & (F.col("ts") >= since))
    archive.write_archive(event_log.read_event_log_store(spark, log_path), archive_path, label)
    event_log.write_event_log(recent, log_path, label)


def repaired_contents(spark: SparkSession, archive_path: str, log_path: str) -> DataFrame:
    """Both stores' events → store, the event columns, restored (whether a repair added the event to that store)."""
    stores = {"archive": read_store(spark, archive_path, archive.ARCHIVE_SCHEMA),
              "event_log": event_log.read_event_log_store(spark, log_path, with_batch=True)}
    parts = [held.select(F.lit(name).alias("store"), *EVENT_COLUMNS, F.col("batch").startswith(REPAIR).alias("restored"))
             for name, held in stores.items()]
    return parts[0].unionByName(parts[1])
