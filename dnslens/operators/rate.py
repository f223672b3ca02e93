"""Event rate time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dnslens.functions.durations import to_micros
from dnslens.functions.timecols import micros_bucket
from dnslens.operators.events import distinct_events
from dnslens.operators.ordering import running_totals


def interval_counts(events: DataFrame, interval_us: int) -> DataFrame:
    """Events and TCP events per aligned interval index."""
    idx = micros_bucket(F.col("ts"), interval_us).alias("idx")
    return events.groupBy(idx).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("protocol") == "TCP", F.lit(False))).alias("tcp"))


def traffic_rate(ev: DataFrame, interval="10 seconds") -> DataFrame:
    """One row per interval from the first to the last event, idle ones as 0:
    window_start, window_end, events, rate (events per second), total,
    tcp_total and udp_total (cumulative).

    Intervals are aligned to multiples of the interval since the epoch. The
    grid of intervals is generated with a distributed ``range`` and the
    cumulative totals use block-wise running sums, so no step runs in a
    single task.
    """
    us = to_micros(interval)
    if us <= 0:
        raise ValueError("interval must be positive")
    spark = ev.sparkSession
    per = interval_counts(distinct_events(ev, ["ts", "protocol"]), us)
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
        F.col("events").cast("long").alias("events"),
        (F.col("events") / F.lit(us / 1_000_000)).alias("rate"),
        F.col("events_cum").alias("total"),
        F.col("tcp_cum").alias("tcp_total"),
        (F.col("events_cum") - F.col("tcp_cum")).alias("udp_total"),
    )
