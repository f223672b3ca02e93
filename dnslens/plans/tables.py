"""Loading the named input tables of a data folder with explicit schemas."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from dnslens import schemas


TABLE_SCHEMAS = {
    "dns_events": schemas.EVENTS,
    "dns_archive": schemas.FLAT_ROWS,
    "dns_packets": schemas.PACKETS,
    "capture_frames": schemas.FRAMES,
    "event_log": schemas.EVENT_LOG,
}


def report_instant(df: DataFrame, ts_col: str) -> datetime:
    """Default report instant for a table: the UTC midnight that ends the day of
    its latest record (now, for an empty table).

    Reports over a stored history are evaluated at the close of its last day,
    so the same files always give the same report; one aggregate over a
    single column finds it.
    """
    latest = df.agg(F.max(ts_col)).first()[0]
    if latest is None:
        return datetime.now(timezone.utc)
    latest = latest.astimezone(timezone.utc)
    midnight = latest.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight if midnight == latest else midnight + timedelta(days=1)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, read with its explicit schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


# Bytes of files in one micro-batch of a table read as a stream: a few million events.
BATCH_BYTES = 128 << 20


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of the data folder read as a file stream, in file order.

    Every micro-batch has fixed costs (state commits, listings, the jobs of its sinks), so it takes as many files as
    fit in ``batch_bytes``, at least one: a table of many small files needs no more micro-batches than one of few large ones.

    A table stored as one file is matched by a glob of its own name, since
    a file stream watches a folder or a pattern.
    """
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes).parquet(path))
