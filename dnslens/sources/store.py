"""Helpers shared by the partitioned stores.

Every store is a folder of partitions ``<part>=<value>/batch=<label>/``. A
batch label names one write: a micro-batch id for streams, or a fingerprint
of the input content for batch writes. Writing uses Spark's dynamic partition
overwrite, so a write replaces exactly the partitions of its own label and a
retried or replayed batch lands in the same place instead of adding copies.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F


def fs_path(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) of a path, for any Hadoop-compatible store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as microseconds while inside the block.

    They carry min/max statistics (INT96 has none), so time filters skip row
    groups; the session's own setting is restored afterwards.
    """
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in its file system."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if absent."""
    fs, p = fs_path(spark, path)
    fs.mkdirs(p)


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of a partition column present in a store folder, from the listing alone."""
    if not exists(spark, folder):
        return []
    fs, p = fs_path(spark, folder)
    prefix = f"{column}="
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def batch_labels(spark: SparkSession, folder: str) -> list[str]:
    """Batch labels present in a store folder, sorted, from the listing alone (no data read)."""
    if not exists(spark, folder):
        return []
    fs, p = fs_path(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("batch="))


# Spark's name for the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Where a store lists partition folders of other stores that belong to it. Spark's readers pass over such a name.
CARRIED = "_carried"


def carry_folders(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Make partition folders of other stores part of this one, without copying them."""
    if folders:
        spark.createDataFrame([(f,) for f in folders], "value string").coalesce(1).write.text(f"{path}/{CARRIED}")


def carried_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders of other stores that belong to this one."""
    if not exists(spark, f"{path}/{CARRIED}"):
        return []
    return [r["value"] for r in spark.read.text(f"{path}/{CARRIED}").collect()]


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """All partition folders ``<part>=<value>/batch=<label>`` of a store with full paths, from listings alone."""
    fs, pattern = fs_path(spark, f"{path}/*=*/batch=*")
    own = [str(status.getPath().toString()) for status in fs.globStatus(pattern) or []]
    return sorted(own + carried_folders(spark, path))


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet store read with its schema, carried folders included; empty (not an error) when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    roots = defaultdict(list)
    for folder in carried_folders(spark, path):
        roots[folder.rsplit("/", 2)[0]].append(folder)
    carried = [spark.read.schema(schema).option("basePath", root).parquet(*folders) for root, folders in sorted(roots.items())]
    return reduce(DataFrame.unionByName, carried, spark.read.schema(schema).parquet(path))


def _fingerprint_aggs(df: DataFrame) -> list:
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return [F.count(F.lit(1)).alias("_n"), F.bit_xor(h).alias("_x"),
            F.sum(F.pmod(h, F.lit(2_147_483_647)).cast("decimal(38,0)")).alias("_s")]


def _label_of(row) -> str:
    digest = hashlib.sha1(f"{row['_n']}:{row['_x']}:{row['_s']}".encode()).hexdigest()[:16]
    return f"w{digest}"


def batch_label(df: DataFrame) -> str:
    """A content fingerprint of a DataFrame, independent of row order and partitioning.

    Computed with one aggregate (row count, xor and modular sum of row hashes),
    so equal inputs get equal labels and their writes overwrite each other.
    """
    return _label_of(df.agg(*_fingerprint_aggs(df)).first())


def label_and_summary(df: DataFrame, label: str | None, *aggs):
    """(batch label, row of ``aggs`` plus the row count ``_n``) from a single pass over ``df``.

    The label is ``label`` when given, else the content fingerprint, computed
    in the same aggregate as the summary.
    """
    if label is not None:
        return label, df.agg(*aggs, F.count(F.lit(1)).alias("_n")).first()
    row = df.agg(*aggs, *_fingerprint_aggs(df)).first()
    return _label_of(row), row


def stream_label(batch_id: int, stream_id: str) -> str:
    """Batch label of a streaming micro-batch: in order within a stream, and different between streams."""
    return f"s{int(batch_id):012d}-{stream_id[:13]}"


def require_own_store(spark: SparkSession, folder: str, label: str) -> None:
    """Raise if another stream has written to a store whose batches build on each other."""
    stream = label.partition("-")[2]
    others = {lb.partition("-")[2] for lb in batch_labels(spark, folder)} - {stream}
    if others:
        raise ValueError(f"{folder} belongs to another stream ({', '.join(sorted(others))}); use a folder of its own, "
                         "or the checkpoint it was written with")


# Rows per range partition (one output file each) when the input size is known.
ROWS_PER_FILE = 1_000_000


def write_batch(df: DataFrame, path: str, partition_cols: list[str], label: str, fmt: str,
                sort_cols: list[str] | None = None, options: dict | None = None,
                rows: int | None = None) -> None:
    """Write ``df`` as batch ``label`` of a partitioned store.

    With sort columns, rows are range-partitioned on these and the partition columns, so each task writes a
    contiguous slice into few partitions, with tight min/max statistics. With ``rows`` (an upper bound of the rows
    written, known from an earlier pass) there are about ROWS_PER_FILE rows to a slice, since adaptive execution can
    merge small partitions but never splits a range partition. Without sort columns, each partition value stays
    together, and adaptive execution splits those above the advisory partition size: a value gets as many files as
    its own size asks for, however many others the batch has.

    A partition that was carried over from another store under the same label holds this write's rows already, so it
    takes none.
    """
    spark = df.sparkSession
    make_dirs(spark, path)
    held = [folder.split("/")[-2].partition("=")[2] for folder in carried_folders(spark, path) if folder.endswith(f"/batch={label}")]
    if held:
        df = df.filter(~F.coalesce(F.col(partition_cols[0]).cast("string"), F.lit(NO_VALUE)).isin(held))
    staged = df.withColumn("batch", F.lit(label))
    order = list(partition_cols) + [c for c in (sort_cols or []) if c not in partition_cols]
    if partition_cols and not sort_cols:
        staged = staged.hint("rebalance", *partition_cols)
    elif order:
        count = [max(1, -(-int(rows) // ROWS_PER_FILE))] if rows else []
        staged = staged.repartitionByRange(*count, *order).sortWithinPartitions(*order)
    writer = (staged.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols, "batch"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    with micros_timestamps(spark):
        writer.format(fmt).save(path)
