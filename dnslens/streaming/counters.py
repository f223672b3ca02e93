"""The running store's counters and membership sets as streaming state."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from dnslens.functions.durations import spark_interval, to_micros, to_timedelta
from dnslens.functions.timecols import as_timestamp, from_collected, micros_bucket
from dnslens.operators.counters import DEFAULT_TTL, current_lives, dimension_rows, generation_marks, life_buckets
from dnslens.operators.events import distinct_events
from dnslens.operators.reports import DIMENSIONS
from dnslens.sources import seen_ids
from dnslens.sources.store import read_store, require_own_store, write_batch
from dnslens.streaming.common import compact, current_rows, many_updates, start

# ---------------------------------------------------------------- running counts


def running_counts(events: DataFrame, root: str, checkpoint: str, trigger: str = "1 second") -> StreamingQuery:
    """Keep the four counter families (client, domain, type, protocol)
    current: dimension, key, count, last_seen.

    An exact index of the packet ids counted so far, one bit each, lies at
    ``<root>/counted_ids``. Each micro-batch drops the events that it holds and
    aggregates the others into counter deltas, written under the batch label
    at ``<root>/counts``; late rows always count. The index is the stream's own,
    so whatever else is stored under ``root`` changes no count. A replayed
    batch does not see its own ids and rewrites the same deltas, so restarts
    neither lose nor double-count. ``read_running_counts`` sums the deltas
    into the current table.
    """
    src = events.select("packet_id", "ts", *[column for column, _ in DIMENSIONS.values()])
    counts, index = f"{root}/counts", f"{root}/counted_ids"

    def update(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        require_own_store(spark, counts, label)
        new = seen_ids.unseen(distinct_events(batch), index, label).persist()
        try:
            deltas = dimension_rows(new).groupBy("dimension", "key").agg(
                F.count(F.lit(1)).alias("count"), F.max("ts").alias("last_seen"))
            write_batch(deltas, counts, [], label, "parquet")
            seen_ids.remember(new, index, label)
        finally:
            new.unpersist()
        if many_updates(spark, counts):
            compact_running_counts(spark, root)

    return start(src, update, checkpoint, trigger)


_DELTAS = "dimension string, key string, count long, last_seen timestamp, batch string"


def _sum_counts(table: DataFrame) -> DataFrame:
    return table.groupBy("dimension", "key").agg(
        F.sum("count").cast("long").alias("count"), F.max("last_seen").alias("last_seen"))


def read_running_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counter table: the latest base plus the deltas written after it, summed."""
    return current_rows(spark, f"{root}/counts", _DELTAS, _sum_counts)


def compact_running_counts(spark: SparkSession, root: str) -> str | None:
    """Fold every counter delta written so far into one base version and return its label,
    so reading cost stays proportional to the number of counters plus recent batches.
    The stream does so itself after many micro-batches."""
    seen_ids.fold(spark, f"{root}/counted_ids")
    return compact(spark, f"{root}/counts", _DELTAS, _sum_counts)


# ---------------------------------------------------------------- running uniques


def running_uniques(events: DataFrame, path: str, checkpoint: str, ttl=DEFAULT_TTL,
                    trigger: str = "1 second") -> StreamingQuery:
    """Keep the exact membership sets of clients and domains.

    Each micro-batch stores min/max ts per member and per ttl-wide time
    bucket, all in one keyed aggregate (dimension 'client', 'domain' or
    'bucket'), and reading merges them. Both are monotone, so late rows only
    raise a member's latest time or widen a bucket, replays are harmless, and
    the stream needs no state besides the store. The current sets are the
    members seen at or after the start of the current generation (after the
    last gap longer than ttl), see ``read_running_uniques``.
    """
    ttl_us = to_micros(ttl)
    bucket = micros_bucket(F.col("ts"), ttl_us).cast("string")
    rows = events.select("ts", F.explode(F.array(
        F.struct(F.lit("client").alias("dimension"), F.col("src_ip").alias("key")),
        F.struct(F.lit("domain").alias("dimension"), F.col("domain").alias("key")),
        F.struct(F.lit("bucket").alias("dimension"), bucket.alias("key")))).alias("m"))

    def write(batch: DataFrame, label: str) -> None:
        require_own_store(batch.sparkSession, path, label)
        members = batch.groupBy("m.dimension", "m.key").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        write_batch(members, path, [], label, "parquet")

    return start(rows, write, checkpoint, trigger)


_MEMBERS = "dimension string, key string, first_ts timestamp, last_ts timestamp, batch string"


def _merge_members(table: DataFrame) -> DataFrame:
    return table.groupBy("dimension", "key").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def compact_running_uniques(spark: SparkSession, path: str) -> str | None:
    """Fold the membership updates written so far into one base version."""
    return compact(spark, path, _MEMBERS, _merge_members)


def read_running_uniques(spark: SparkSession, path: str, ttl=DEFAULT_TTL, as_of=None) -> DataFrame:
    """One row: unique_clients, unique_domains of the current generation.

    With ``as_of`` (default: the latest event), sets whose latest event is
    more than ttl before ``as_of`` have expired and count 0.
    """
    merged = current_rows(spark, path, _MEMBERS, _merge_members)
    ttl_us = to_micros(ttl)
    buckets = merged.filter(F.col("dimension") == "bucket").select(F.col("key").cast("long").alias("b"),
                                                                  F.col("first_ts").alias("lo"),
                                                                  F.col("last_ts").alias("hi"))
    marks = generation_marks(buckets, ttl_us)
    row = marks.agg(F.max(F.when(F.col("new_gen"), F.col("lo"))).alias("start"),
                    F.max("hi").alias("latest")).first()
    start_ts, latest = from_collected(row["start"]), from_collected(row["latest"])
    members = merged.filter(F.col("dimension") != "bucket").withColumnRenamed("last_ts", "hi")
    expired = start_ts is None or (as_of is not None and latest < as_timestamp(as_of) - to_timedelta(ttl))
    live = members.limit(0) if expired else members.filter(F.col("hi") >= F.lit(start_ts))
    return live.agg(F.count_if(F.col("dimension") == "client").alias("unique_clients"),
                    F.count_if(F.col("dimension") == "domain").alias("unique_domains"))


# ---------------------------------------------------------------- expiring counters

_EXPIRING = ("dimension string, key string, bucket long, first_seen timestamp, last_seen timestamp, count long, "
             "expired boolean, ttl_us long, batch string")


def _merge_buckets(table: DataFrame) -> DataFrame:
    """One row per key and time bucket; a bucket stays expired unless a later event reached it."""
    closed = F.max(F.when(F.col("expired"), F.col("last_seen")))
    return table.groupBy("dimension", "key", "bucket").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("count").alias("count"),
        F.coalesce(closed >= F.max("last_seen"), F.lit(False)).alias("expired"), F.max("ttl_us").alias("ttl_us"))


def _open_buckets(table: DataFrame) -> DataFrame:
    """The merged buckets without those of lives that a tombstone has closed."""
    closed = F.max(F.when(F.col("expired"), F.col("bucket"))).over(Window.partitionBy("dimension", "key"))
    merged = _merge_buckets(table).withColumn("closed", closed)
    return merged.filter(F.col("closed").isNull() | (F.col("bucket") > F.col("closed"))).drop("closed")


def _tombstones(buckets: DataFrame, before: datetime) -> DataFrame:
    """A row of count 0 for each key whose latest event is before the given time and that has no tombstone yet."""
    latest = buckets.groupBy("dimension", "key").agg(
        F.max(F.struct("last_seen", "bucket", "expired", "ttl_us")).alias("l"))
    return latest.filter(~F.col("l.expired") & (F.col("l.last_seen") < F.lit(before))).select(
        "dimension", "key", "l.bucket", F.col("l.last_seen").alias("first_seen"), "l.last_seen",
        F.lit(0).cast("long").alias("count"), F.lit(True).alias("expired"), "l.ttl_us")


def stream_expiring_counts(events: DataFrame, path: str, checkpoint: str, ttl=DEFAULT_TTL,
                           watermark: str = "10 minutes", trigger: str = "1 second") -> StreamingQuery:
    """Counters that expire after ``ttl`` of event-time idleness, with tombstones.

    Each micro-batch is reduced to one row per (dimension, key, ttl-wide time
    bucket), so a hot key shrinks before the shuffle, and only these rows are
    stored; ``read_expiring_counts`` derives the current lives from them as
    ``operators.counters.expiring_counts`` does from events. Re-deliveries
    are removed by (packet_id, ts) within the watermark; later rows are
    dropped. When event time enters a new hour, keys idle for longer than
    ttl at the watermark get a tombstone (count 0, expired true), found in the
    store alone and written under a label of its own, so that only one job
    of a micro-batch deals with the stream's state.
    """
    ttl_us = to_micros(ttl)
    idle = to_timedelta(ttl) + to_timedelta(watermark)
    src = (events.select("packet_id", "ts", *[column for column, _ in DIMENSIONS.values()])
           .withWatermark("ts", spark_interval(watermark)).dropDuplicates(["packet_id", "ts"]))
    swept: list[datetime] = []

    def write(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        require_own_store(spark, path, label)
        rows = life_buckets(dimension_rows(batch), ttl_us).select(
            "*", F.lit(False).alias("expired"), F.lit(ttl_us).cast("long").alias("ttl_us"))
        write_batch(rows, path, [], label, "parquet")
        written = read_store(spark, path, _EXPIRING).filter(F.col("batch") == label)
        latest = from_collected(written.agg(F.max("last_seen")).first()[0])
        if latest is None:
            return
        hour = latest.replace(minute=0, second=0, microsecond=0)
        if not swept or hour > swept[-1]:
            # Between this batch's label and the next one's. A replayed batch must not see the tombstones of its first run.
            closing = label.replace("-", "t-", 1)
            buckets = current_rows(spark, path, _EXPIRING, lambda t: _merge_buckets(t.filter(F.col("batch") != closing)))
            write_batch(_tombstones(buckets, latest - idle), path, [], closing, "parquet")
            swept[:] = [hour]

    return start(src, write, checkpoint, trigger)


def read_expiring_counts(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Live counters from ``stream_expiring_counts`` → dimension, key, count, last_seen.

    A counter is live while its latest event is at most ttl before ``as_of``,
    which defaults to the latest event stored and may not lie before it.
    """
    buckets = current_rows(spark, path, _EXPIRING, _merge_buckets)
    last = buckets.agg(F.max("last_seen").alias("ts"), F.max("ttl_us").alias("ttl_us")).first()
    latest = from_collected(last["ts"])
    at = as_timestamp(as_of) if as_of is not None else latest
    if latest is not None and at < latest:
        raise ValueError(f"as_of {at} lies before the latest event stored ({latest})")
    lives = current_lives(buckets, F.col("ttl_us"))
    if latest is None:
        return lives
    return lives.filter(F.col("last_seen") >= F.lit(at - timedelta(microseconds=last["ttl_us"])))


def compact_expiring_counts(spark: SparkSession, path: str) -> str | None:
    """Fold the counter updates written so far into one base version that leaves out expired lives."""
    return compact(spark, path, _EXPIRING, _open_buckets)
