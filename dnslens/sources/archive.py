"""The event archive: typed events partitioned by month.

Layout: ``<path>/month=<yyyymm>/batch=<label>/part-*.parquet``, each file
sorted by ts, src_ip and domain with microsecond timestamps whose min/max
statistics let a time filter skip row groups. One row per packet_id: a write
skips events the archive already holds.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from dnslens.functions.timecols import as_timestamp, in_period, period_bounds, utc_day, utc_month
from dnslens.operators.archive_reports import months_between
from dnslens.operators.events import distinct_events
from dnslens.schemas import EVENT_COLUMNS, EVENTS
from dnslens.sources.store import (NO_VALUE, carry_folders, label_and_summary, make_dirs, partition_folders, read_store,
                                    write_batch)

ARCHIVE_SCHEMA = T.StructType(EVENTS.fields + [
    T.StructField("month", T.IntegerType()), T.StructField("batch", T.StringType())])

ARCHIVE_SORT = ["ts", "src_ip", "domain"]


def with_month(ev: DataFrame) -> DataFrame:
    """Add the UTC month partition value (yyyymm) of ts."""
    return ev.withColumn("month", utc_month(F.col("ts")))


# Most time ranges in the filter that finds stored copies of a batch.
MOST_RANGES = 32


def touched_ranges(hours: list[int], most: int = MOST_RANGES) -> list[tuple[int, int]]:
    """Ranges (first hour, hour after the last) that cover all the given hours; of more than ``most`` ranges, those
    with the shortest gaps between them are joined."""
    hours = sorted(hours)
    gaps = sorted(((b - a, i) for i, (a, b) in enumerate(zip(hours, hours[1:]), 1) if b - a > 1), reverse=True)
    cuts = [0, *sorted(i for _, i in gaps[:most - 1]), len(hours)]
    return [(hours[a], hours[b - 1] + 1) for a, b in zip(cuts, cuts[1:]) if b > a]


def _stored_keys(spark: SparkSession, path: str, months: list[int], label: str, hours: list[int], first_id: int | None,
                 last_id: int | None) -> DataFrame:
    stored = read_store(spark, path, ARCHIVE_SCHEMA)
    touched = reduce(or_, ((F.col("ts") >= F.timestamp_seconds(F.lit(a * 3600)))
                           & (F.col("ts") < F.timestamp_seconds(F.lit(b * 3600))) for a, b in touched_ranges(hours)))
    return stored.filter(F.col("month").isin(months) & (F.col("batch") != label) & touched
                         & F.col("packet_id").between(first_id, last_id)).select("packet_id")


def write_archive(ev: DataFrame, path: str, batch: str | None = None) -> DataFrame | None:
    """Create the archive if absent and append the events it does not hold yet.

    Re-delivered input rows are stored once; an event already archived by an
    earlier write is skipped (an anti-join against the packet_ids of the
    hours that the input touches, within the range of its own, so that
    row-group statistics skip the rest and one late event does not widen the
    scan of hours); writing the same input again replaces its own
    batch and so changes nothing. Returns the events this write added, read
    back from the archive, or None for empty input.
    """
    spark = ev.sparkSession
    make_dirs(spark, path)
    src = ev.select(*EVENT_COLUMNS)
    # Copies share ts, so the hours and months of the input are those of its events.
    label, span = label_and_summary(
        src, batch, F.collect_set(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))).alias("hours"),
        F.collect_set(utc_month(F.col("ts"))).alias("months"), F.min("packet_id").alias("first_id"), F.max("packet_id").alias("last_id"))
    if not span["hours"]:
        return None
    months = sorted(span["months"])
    events = with_month(distinct_events(src))
    keys = _stored_keys(spark, path, months, label, span["hours"], span["first_id"], span["last_id"])
    fresh = events.join(keys, "packet_id", "left_anti")
    write_batch(fresh, path, ["month"], label, "parquet", sort_cols=ARCHIVE_SORT, rows=span["_n"])
    stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return stored.filter(F.col("month").isin(months) & (F.col("batch") == label)).select(*EVENT_COLUMNS)


def read_archive(spark: SparkSession, path: str, hours=None, as_of=None) -> DataFrame:
    """Archived events (with month) of a period; hours=None reads every row.

    The period becomes a predicate on the month partition column, so only the
    months it overlaps are listed and read, and a ts predicate that reaches
    the Parquet scan.
    """
    stored = read_store(spark, path, ARCHIVE_SCHEMA)
    if hours is not None:
        lo, hi = period_bounds(hours, as_timestamp(as_of))
        stored = stored.filter(F.col("month").isin(months_between(lo, hi))
                               & in_period(F.col("ts"), hours, as_of))
    return stored.select(*EVENT_COLUMNS, "month")


def fold_archive(spark: SparkSession, path: str, out_path: str, most_folders: int = 24) -> DataFrame:
    """A snapshot of the archive with few files, for months that many small writes have filled.

    Months of more than ``most_folders`` write folders are rewritten to ``out_path`` as one, sorted; the folders of all
    others are carried over by name. The archive itself stays as it was. The snapshot takes further writes, and a
    repeated write adds nothing, since it holds the same packet_ids. Returns the snapshot with all its months.
    """
    by_month = defaultdict(list)
    for folder in partition_folders(spark, path):
        by_month[folder.split("/")[-2].partition("=")[2]].append(folder)
    full = {month for month, folders in by_month.items() if len(folders) > most_folders}
    make_dirs(spark, out_path)
    if full:
        stored = read_store(spark, path, ARCHIVE_SCHEMA).filter(F.coalesce(F.col("month").cast("string"), F.lit(NO_VALUE)).isin(sorted(full)))
        write_batch(stored.drop("batch"), out_path, ["month"], f"folded-{uuid4().hex[:12]}", "parquet", sort_cols=ARCHIVE_SORT,
                    rows=stored.count())
    carry_folders(spark, out_path, [f for month, folders in by_month.items() if month not in full for f in folders])
    return read_archive(spark, out_path)


def archive_folders(spark: SparkSession, path: str) -> set[str]:
    """The partition folders of the archive, such as ``202512/<batch label>``, from the listing alone."""
    found = [folder.split("/")[-2:] for folder in partition_folders(spark, path)]
    return {f"{month.partition('=')[2]}/{batch.partition('=')[2]}" for month, batch in found}


def folder() -> Column:
    """The folder of an archive row, as ``archive_folders`` names it; a filter on it prunes partitions."""
    return F.concat_ws("/", F.col("month").cast("string"), F.col("batch"))


def read_days(spark: SparkSession, path: str, days: list[date]) -> DataFrame:
    """The archived events of some UTC days; only their months and row groups are read."""
    epoch = date(1970, 1, 1)
    inside = reduce(or_, ((F.col("ts") >= F.timestamp_seconds(F.lit(a * 86_400))) & (F.col("ts") < F.timestamp_seconds(F.lit(b * 86_400)))
                          for a, b in touched_ranges([(day - epoch).days for day in days])))
    months = sorted({day.year * 100 + day.month for day in days})
    return read_store(spark, path, ARCHIVE_SCHEMA).filter(F.col("month").isin(months) & inside & utc_day(F.col("ts")).isin(days))


def merge_into_archive(batch: DataFrame, path: str, label: str | None = None) -> None:
    """Merge a batch of events by packet_id: only unseen events are added,
    only the months the batch touches receive files, and merging the same
    batch again changes nothing."""
    write_archive(batch, path, label)
