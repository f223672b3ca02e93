"""The recent-event feed kept current as micro-batches arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dnslens.functions.durations import to_timedelta
from dnslens.functions.timecols import from_collected
from dnslens.operators.recent import newest_events
from dnslens.schemas import EVENT_COLUMNS, EVENTS
from dnslens.sources.store import batch_labels, require_own_store, write_batch
from dnslens.streaming.common import start

FEED_SCHEMA = T.StructType(EVENTS.fields + [
    T.StructField("as_of", T.TimestampType()), T.StructField("batch", T.StringType())])


def _previous_feed(spark: SparkSession, path: str, label: str) -> DataFrame | None:
    earlier = [lb for lb in batch_labels(spark, path) if lb < label]
    if not earlier:
        return None
    return spark.read.schema(FEED_SCHEMA).parquet(path).filter(F.col("batch") == earlier[-1])


def recent_feed(events: DataFrame, path: str, checkpoint: str, limit: int = 100, days=7,
                trigger: str = "1 second") -> StreamingQuery:
    """Keep a table of the ``limit`` newest events (ts then packet_id
    descending) among those at most ``days`` older than the latest event seen.

    Each micro-batch merges its own newest events with the previous feed (at
    most ``limit`` rows) and writes the new feed under its batch label; a
    replayed batch rebuilds the same feed from the same previous version.
    Late events enter the feed whenever they qualify.
    """
    window = to_timedelta(timedelta(days=days) if isinstance(days, (int, float)) else days)
    src = events.select(*EVENT_COLUMNS)

    def update(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        require_own_store(spark, path, label)
        prev = _previous_feed(spark, path, label)
        cand = newest_events(batch, limit)
        prev_as_of = None
        if prev is not None:
            prev_as_of = prev.agg(F.max("as_of")).first()[0]
            cand = cand.unionByName(prev.select(*EVENT_COLUMNS))
        cand = cand.persist()
        batch_max = batch.agg(F.max("ts")).first()[0]
        marks = [from_collected(t) for t in (prev_as_of, batch_max) if t is not None]
        if not marks:
            cand.unpersist()
            return
        as_of = max(marks)
        kept = newest_events(cand.filter(F.col("ts") >= F.lit(as_of - window)), limit)
        write_batch(kept.withColumn("as_of", F.lit(as_of)), path, [], label, "parquet")
        cand.unpersist()

    return start(src, update, checkpoint, trigger)


def read_recent_feed(spark: SparkSession, path: str) -> DataFrame:
    """The current feed: the version written by the latest micro-batch."""
    labels = batch_labels(spark, path)
    if not labels:
        return spark.createDataFrame([], EVENTS)
    stored = spark.read.schema(FEED_SCHEMA).parquet(path)
    return stored.filter(F.col("batch") == labels[-1]).select(*EVENT_COLUMNS).orderBy(
        F.desc("ts"), F.desc("packet_id"))
