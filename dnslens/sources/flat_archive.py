"""The flat archive: the fourteen-column layout partitioned by month.

Layout: ``<path>/month=<yyyymm>/batch=<label>/part-*.parquet``, sorted by
timestamp, src_ip and domain. The layout has no event id, so idempotency is
per batch: a batch label is a fingerprint of the input (or a micro-batch id)
and rewriting a batch replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from dnslens.functions.timecols import utc_month
from dnslens.operators.archive_reports import flat_in_period
from dnslens.operators.events import distinct_events, to_flat_rows
from dnslens.schemas import EVENT_COLUMNS, FLAT_COLUMNS, FLAT_ROWS
from dnslens.sources.store import batch_label, label_and_summary, read_store, write_batch

FLAT_STORE_SCHEMA = T.StructType(FLAT_ROWS.fields + [
    T.StructField("month", T.IntegerType()), T.StructField("batch", T.StringType())])


def store_flat_rows(flat: DataFrame, path: str, batch: str | None = None) -> None:
    """Append flat rows as they are (repeated rows kept) as one batch."""
    src = flat.select(*FLAT_COLUMNS)
    label, summary = label_and_summary(src, batch)
    rows = src.withColumn("month", utc_month(F.col("timestamp")))
    write_batch(rows, path, ["month"], label, "parquet", sort_cols=["timestamp", "src_ip", "domain"],
                rows=summary["_n"])


def write_flat_archive(ev: DataFrame, path: str, batch: str | None = None) -> None:
    """Append events to the flat archive, one row per distinct packet_id.

    The batch label defaults to a fingerprint of the input, so writing the
    same input again (or retrying a failed insert) replaces the same batch
    and adds nothing.
    """
    events = ev.select(*EVENT_COLUMNS)
    label = batch or batch_label(events)
    store_flat_rows(to_flat_rows(distinct_events(events), dedupe=False), path, label)


def read_flat_store(spark: SparkSession, path: str, hours=None, as_of=None) -> DataFrame:
    """Rows of a flat archive (with month) for a period; month partitions outside it are pruned."""
    stored = read_store(spark, path, FLAT_STORE_SCHEMA)
    return flat_in_period(stored, hours, as_of).select(*FLAT_COLUMNS, "month")
