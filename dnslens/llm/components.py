"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnslens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of the edges (a, b: bigint, not null).

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest one, then its smaller
    ones. Both keep what is connected and never add edges, and the number of rounds grows with the logarithm of the longest path. Each
    round is checkpointed; nodes with very many neighbours are only ever joined, never gathered.
    """
    links = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.filter("b > a").join(least, "a").filter("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select("b", "least").union(least)
        links = materialize(small.toDF("a", "b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.toDF("node", "component").union(roots.select("b", F.col("b").alias("component")))
