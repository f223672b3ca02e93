"""Retention for the partitioned stores.

Expiry makes a new snapshot of the store rather than deleting files in place. Partitions wholly after the cutoff are
carried over by name: the snapshot lists their folders, and no row of them is read or copied. Only the partition that the
cutoff falls into is rewritten, to ``out_path``. Expired partitions are in neither. A failure midway leaves the old
snapshot as it was; once the call returns, readers and writers switch to the new one, and the storage owner may
discard all folders that it does not name. Running expiry again with the same ``as_of`` yields the same rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from dnslens.functions.durations import to_timedelta
from dnslens.functions.timecols import as_timestamp, utc_day
from dnslens.sources.archive import ARCHIVE_SCHEMA, ARCHIVE_SORT
from dnslens.sources.flat_archive import FLAT_STORE_SCHEMA
from dnslens.sources.store import NO_VALUE, carry_folders, fs_path, micros_timestamps, partition_folders, read_store
from dnslens.schemas import EVENT_LOG, FLAT_COLUMNS


def retention_cutoff(days, as_of):
    """The oldest instant kept: as_of minus the retention period (days or a duration)."""
    return as_timestamp(as_of) - to_timedelta(timedelta(days=days) if isinstance(days, (int, float)) else days)


# Bytes of stored Parquet per range partition (one output file each) in a rewritten partition.
SNAPSHOT_BYTES_PER_FILE = 256 * 1024 * 1024


def _expire(spark: SparkSession, path: str, out_path: str, schema: T.StructType, cutoff: datetime, boundary: int | date,
            time_col: str, sort_cols: list[str]) -> DataFrame:
    """The snapshot without rows before the cutoff. ``boundary`` is the partition that the cutoff falls into; partition
    values are in order as text."""
    partition_col = schema.names[-2]
    # Rows without a time have none to be kept by.
    later, size = [], 0
    for folder in partition_folders(spark, path):
        value = folder.split("/")[-2].partition("=")[2]
        if value == str(boundary):
            fs, p = fs_path(spark, folder)
            size += int(fs.getContentSummary(p).getLength())
        elif value > str(boundary) and value != NO_VALUE:
            later.append(folder)
    kept = read_store(spark, path, schema).filter((F.col(partition_col) == F.lit(boundary)) & (F.col(time_col) >= F.lit(cutoff)))
    with micros_timestamps(spark):
        (kept.repartitionByRange(max(1, -(-size // SNAPSHOT_BYTES_PER_FILE)), *sort_cols).sortWithinPartitions("batch", *sort_cols)
         .write.mode("errorifexists").partitionBy(partition_col, "batch").parquet(out_path))
    carry_folders(spark, out_path, later)
    return read_store(spark, out_path, schema)


def expire_flat_archive(spark: SparkSession, path: str, out_path: str, days=90, as_of=None) -> DataFrame:
    """Keep flat archive rows with timestamp >= as_of - days, each repeated row included. Returns the new snapshot."""
    cutoff = retention_cutoff(days, as_of)
    kept = _expire(spark, path, out_path, FLAT_STORE_SCHEMA, cutoff, cutoff.year * 100 + cutoff.month, "timestamp",
                   ["timestamp", "src_ip", "domain"])
    return kept.select(*FLAT_COLUMNS, "month")


def expire_archive(spark: SparkSession, path: str, out_path: str, days=90, as_of=None) -> DataFrame:
    """The same expiry for the typed event archive (by ts)."""
    cutoff = retention_cutoff(days, as_of)
    return _expire(spark, path, out_path, ARCHIVE_SCHEMA, cutoff, cutoff.year * 100 + cutoff.month, "ts", ARCHIVE_SORT).drop("batch")


# The store's write log, partitioned by the UTC day of flushed_at.
LOG_STORE_SCHEMA = T.StructType(EVENT_LOG.fields + [
    T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])


def store_write_log(log: DataFrame, path: str, batch: str = "initial") -> None:
    """Store write-log rows (write_seq, entry_key, flushed_at, doc) partitioned by day."""
    rows = log.select("write_seq", "entry_key", "flushed_at", "doc",
                      utc_day(F.col("flushed_at")).alias("day")).withColumn("batch", F.lit(batch))
    with micros_timestamps(log.sparkSession):
        (rows.repartitionByRange("day", "write_seq").sortWithinPartitions("day", "write_seq")
         .write.mode("errorifexists").partitionBy("day", "batch").parquet(path))


def expire_write_log(spark: SparkSession, path: str, out_path: str, days=7, as_of=None) -> DataFrame:
    """Keep log rows with flushed_at >= as_of - days whatever their doc holds. Returns the new snapshot."""
    cutoff = retention_cutoff(days, as_of)
    kept = _expire(spark, path, out_path, LOG_STORE_SCHEMA, cutoff, cutoff.date(), "flushed_at", ["write_seq"])
    return kept.select("write_seq", "entry_key", "flushed_at", "doc")
