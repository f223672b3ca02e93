"""The index of counted packet ids, and counters on a folder that other streams fill as well."""

import os

from pyspark.sql import functions as F

from dnslens.operators import counters as batch_counters
from dnslens.operators.events import distinct_events
from dnslens.schemas import EVENTS
from dnslens.sources import seen_ids
from dnslens.streaming import counters


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "packet_id long")


def found(rows):
    return sorted(r[0] for r in rows.collect())


def test_the_index_is_exact(spark, tmp_dir):
    path = os.path.join(tmp_dir, "index")
    # Ids at the borders of buckets and bytes, far apart, and negative.
    first = [1, 2, 7, 8, 9, 32768, 32769, 65536, 5 << 28, (5 << 28) + 1, -1, -40_000, 0, 2**62]
    assert found(seen_ids.unseen(ids(spark, *first), path, "s1-a")) == sorted(first)
    seen_ids.remember(ids(spark, *first), path, "s1-a")
    near = [v + d for v in first for d in (-1, 0, 1)]
    assert found(seen_ids.unseen(ids(spark, *near), path, "s2-a")) == sorted(v for v in near if v not in first)
    # A repeated write does not see what it added itself.
    assert found(seen_ids.unseen(ids(spark, *first), path, "s1-a")) == sorted(first)
    seen_ids.remember(ids(spark, 3, 4), path, "s2-a")
    seen_ids.remember(ids(spark, 5), path, "s3-a")
    assert seen_ids.fold(spark, path) == "c2-a"
    assert found(seen_ids.unseen(ids(spark, *range(12)), path, "s4-a")) == [6, 10, 11]
    assert found(seen_ids.unseen(ids(spark, *range(12)), path, "s3-a")) == [5, 6, 10, 11]
    assert seen_ids.fold(spark, path) is None


def by_key(rows):
    return {(r.dimension, r.key): (r["count"], r.last_seen) for r in rows.collect()}


def counts_of(events):
    return by_key(batch_counters.dimension_rows(distinct_events(events)).groupBy("dimension", "key").agg(
        F.count(F.lit(1)).alias("count"), F.max("ts").alias("last_seen")))
