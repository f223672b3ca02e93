"""CSV export of the full client and domain rankings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from dnslens.functions.timecols import as_timestamp
from dnslens.session import materialize
from dnslens.sources.store import fs_path

# Fields quoted when needed; an empty name is written as "" and reads back as ''.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "nullValue": ""}
# Rankings hold no nulls; a marker longer than any DNS name keeps every name from reading as null. Names may hold line breaks.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "null" * 100, "multiLine": "true"}

# File name prefixes of the two exports.
CLIENT_PREFIX = "clientes_dns"
DOMAIN_PREFIX = "dominios_dns"


def export_ranking_csv(counts: DataFrame, key: str, out_dir: str, prefix: str, as_of=None) -> str:
    """Write ``key,count`` rows by count descending then key ascending as one
    CSV file ``<prefix>_YYYYMMDD_HHMMSS.csv`` in ``out_dir``; returns its path.

    The ranking is sorted range-partitioned across the cluster and
    checkpointed; the single output file is then written by one task reading
    the sorted partitions, the one step a single-file export requires. That
    task re-sorts its input, which arrives already ordered, so the file order
    never depends on how partitions are concatenated.
    """
    spark = counts.sparkSession
    stamp = as_timestamp(as_of).strftime("%Y%m%d_%H%M%S")
    target = f"{out_dir.rstrip('/')}/{prefix}_{stamp}.csv"
    ordered = materialize(counts.select(key, "count").orderBy(F.desc("count"), F.asc(key)))
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (ordered.coalesce(1).sortWithinPartitions(F.desc("count"), F.asc(key))
     .write.options(**CSV_WRITE_OPTIONS).csv(staging))
    fs, staging_path = fs_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    _, target_path = fs_path(spark, target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the export to {target}")
    fs.delete(staging_path, True)
    return target


def read_ranking_csv(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read an exported ranking back: key as text (empty stays ''), count as bigint."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(f"`{key}` string, count bigint").csv(path)
