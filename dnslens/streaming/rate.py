"""The event rate series as a stream, one row per interval once it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from dnslens.functions.durations import spark_interval, to_micros
from dnslens.functions.timecols import micros_bucket
from dnslens.operators.ordering import running_totals
from dnslens.sources.store import read_store, write_batch
from dnslens.streaming.common import start


def stream_traffic_rate(events: DataFrame, path: str, checkpoint: str, interval="10 seconds",
                        watermark: str = "10 minutes", trigger: str = "1 second") -> StreamingQuery:
    """Events per tumbling interval, emitted once the watermark closes it.

    Re-deliveries are removed with watermarked de-duplication on
    (packet_id, ts), and the windowed aggregate runs in append mode, so each
    interval is written exactly once (rows later than the watermark are not
    counted here; the batch ``traffic_rate`` over the archive gives the
    corrected series). Idle intervals and cumulative totals are added on
    read by ``read_stream_traffic_rate``.
    """
    step = spark_interval(interval)
    once = events.withWatermark("ts", spark_interval(watermark)).dropDuplicates(["packet_id", "ts"])
    per = once.groupBy(F.window("ts", step)).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("protocol") == "TCP", F.lit(False))).alias("tcp"))
    rows = per.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "events", "tcp")

    def write(batch: DataFrame, label: str) -> None:
        write_batch(batch, path, [], label, "parquet")

    return start(rows, write, checkpoint, trigger, mode="append")


def read_stream_traffic_rate(spark: SparkSession, path: str, interval="10 seconds") -> DataFrame:
    """The closed intervals written so far, with idle intervals as 0 and
    cumulative total, tcp_total and udp_total."""
    us = to_micros(interval)
    stored = read_store(spark, path,
                        "window_start timestamp, window_end timestamp, events long, tcp long, batch string")
    per = stored.groupBy(micros_bucket(F.col("window_start"), us).alias("idx")).agg(
        F.max("events").alias("events"), F.max("tcp").alias("tcp"))
    bounds = per.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, events bigint, "
                                         "rate double, total bigint, tcp_total bigint, udp_total bigint")
    grid = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).withColumnRenamed("id", "idx")
    full = grid.join(per, "idx", "left").select(
        "idx", F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("tcp", F.lit(0)).alias("tcp"))
    cum = running_totals(full, "idx", ["events", "tcp"])
    return cum.select(
        F.timestamp_micros(F.col("idx") * F.lit(us)).alias("window_start"),
        F.timestamp_micros((F.col("idx") + 1) * F.lit(us)).alias("window_end"),
        F.col("events").cast("long").alias("events"), (F.col("events") / F.lit(us / 1e6)).alias("rate"),
        F.col("events_cum").alias("total"), F.col("tcp_cum").alias("tcp_total"),
        (F.col("events_cum") - F.col("tcp_cum")).alias("udp_total"))
