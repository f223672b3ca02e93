"""Scalable numbering and running totals.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
These helpers keep that work distributed: rows are range-partitioned on the
order, each partition is numbered (or summed) locally, and only one small row
per partition (or per block) is combined to offset the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dnslens.session import materialize


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total order without a global window.

    The sort is range-partitioned, so each partition holds a contiguous slice
    of the order. The sorted result is checkpointed (reliable storage) so the
    partition layout is fixed; then each row's position is its index in its
    partition (from monotonically_increasing_id) plus the sizes of all earlier
    partitions, taken from a per-partition count table with one row per
    partition.
    """
    sorted_df = materialize(df.orderBy(*order))
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * F.lit(1 << 33)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_pid", "_local", "_off"))


def running_totals(df: DataFrame, index_col: str, cols: list[str], block: int = 65_536,
                   suffix: str = "_cum") -> DataFrame:
    """Cumulative sums of ``cols`` in order of an integer ``index_col``.

    Rows are grouped in blocks of ``block`` consecutive indices. Each block is
    summed (one row per block), block offsets come from a window over that
    small table, and the running sum inside a block is a window partitioned
    by block, so no task holds more than one block.
    """
    b = F.floor(F.col(index_col) / F.lit(block)).alias("_block")
    with_block = df.withColumn("_block", b)
    block_sums = with_block.groupBy("_block").agg(*[F.sum(c).alias(f"_bs_{c}") for c in cols])
    w_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select("_block", *[
        F.coalesce(F.sum(f"_bs_{c}").over(w_blocks), F.lit(0)).alias(f"_off_{c}") for c in cols])
    w_in = Window.partitionBy("_block").orderBy(index_col).rowsBetween(Window.unboundedPreceding, 0)
    out = with_block.join(F.broadcast(offsets), "_block")
    for c in cols:
        out = out.withColumn(c + suffix, (F.sum(c).over(w_in) + F.col(f"_off_{c}")).cast("long"))
    return out.drop("_block", *[f"_off_{c}" for c in cols])
