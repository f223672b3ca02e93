"""An exact index of packet ids: one bit per id, in bitmaps of 32,768 consecutive ids.

Each write adds the bitmaps of its own ids under its batch label, so that a repeated write finds what its first run
found. ``compact`` folds them into one bitmap per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dnslens.sources.archive import touched_ranges
from dnslens.sources.store import write_batch
from dnslens.streaming.common import compact, current_rows

SCHEMA = "bucket long, bits binary, batch string"
# Buckets are looked up in blocks of this many, as a power of two.
BLOCK_BITS = 10


def _is_set(bits: Column, position: Column) -> Column:
    """Whether the bit at a position of a bitmap is set; the lowest bit of a byte comes first."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def merge_bitmaps(table: DataFrame) -> DataFrame:
    """One bitmap per bucket."""
    return table.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def unseen(rows: DataFrame, path: str, label: str, id_col: str = "packet_id") -> DataFrame:
    """The rows whose id no other write has added to the index.

    Only the parts of the index near the rows' ids are read. The bitmaps are looked at inside an anti-join and never
    copied into rows.
    """
    spark = rows.sparkSession
    bucket = F.bitmap_bucket_number(F.col(id_col))
    blocks = rows.agg(F.collect_set(F.shiftright(bucket, BLOCK_BITS))).first()[0]
    if not blocks:
        return rows
    near = F.lit(False)
    for first, end in touched_ranges(blocks):
        near |= (F.col("bucket") >= first << BLOCK_BITS) & (F.col("bucket") < end << BLOCK_BITS)
    index = current_rows(spark, path, SCHEMA, lambda t: merge_bitmaps(t.filter((F.col("batch") != label) & near)))
    return rows.join(index, (bucket == F.col("bucket")) & _is_set(F.col("bits"), F.bitmap_bit_position(F.col(id_col))), "left_anti")


def remember(rows: DataFrame, path: str, label: str, id_col: str = "packet_id") -> None:
    """Adds the rows' ids to the index."""
    bitmaps = rows.groupBy(F.bitmap_bucket_number(F.col(id_col)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col(id_col))).alias("bits"))
    write_batch(bitmaps, path, [], label, "parquet", sort_cols=["bucket"])


def fold(spark: SparkSession, path: str) -> str | None:
    """Folds all writes but the last, which a restarted stream may repeat, into one; returns its label."""
    return compact(spark, path, SCHEMA, merge_bitmaps, keep_last=True)
