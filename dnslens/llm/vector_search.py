"""Searching all vectors for the neighbours of many queries, in blocks that fit a task.

Vectors are dealt into lanes and queries into groups, both by hash, so that equal vectors spread out as well. Each pair of a lane
and a group is one task's work and returns the best few of that lane for each query; these are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# (query vectors, vectors in ascending order of id, each query's own row or -1, k)
# -> query row, vector row and score of the k best per query, ties to the lower row
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

LANE_ROWS, SMALL_LANE_ROWS, GROUP_ROWS = 65_536, 4_096, 8_192


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and vector (array<double>) of the rows that take part: those with an id and finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros, which changes no inner product."""
    if len({len(v) for v in vectors}) == 1 and len(vectors.iloc[0]) == width:
        return np.stack(vectors.to_numpy())
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def own_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The first row with each query's id and vector, -1 if the lane lacks it. ids are in ascending order."""
    own = np.full(len(query_ids), -1)
    low, high = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, side="right")
    for q in np.flatnonzero(high > low):
        same = np.flatnonzero((vectors[low[q]:high[q]] == queries[q]).all(axis=1))
        own[q] = low[q] + same[0] if len(same) else -1
    return own


def first_k(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best pairs of each query, by falling score, then by row."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    start = np.searchsorted(query, query)
    keep = np.arange(len(query)) - start < k
    return query[keep], row[keep], score[keep]


def nearest(vectors: DataFrame, every: int, k: int, search: Search, score_type: str) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for each query.

    vectors comes from usable(). Queries are the rows whose vec_id is divisible by `every`; all rows but the query's own are
    candidates, rows that repeat it included. Repeated query rows return their result as often.
    """
    spark = vectors.sparkSession
    rows, width, asked = vectors.agg(F.count("*"), F.max(F.size("vector")), F.count_if(F.col("vec_id") % every == 0)).first()
    lanes = max(1, math.ceil(rows / LANE_ROWS),
                min(2 * spark.sparkContext.defaultParallelism, math.ceil(rows / SMALL_LANE_ROWS)))
    groups = max(1, math.ceil(asked / GROUP_ROWS))

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    identity = F.xxhash64("vec_id", "vector")
    left = (vectors.filter(F.col("vec_id") % every == 0).groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
            .select(F.pmod(identity, F.lit(groups)).cast("int").alias("group"), "vec_id", "vector", "copies",
                    numbers(lanes).alias("lane")))
    right = vectors.select(F.pmod(identity, F.lit(lanes)).cast("int").alias("lane"), "vec_id", "vector",
                           numbers(groups).alias("group"))

    def run(queries: pd.DataFrame, lane: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(lane):
            return pd.DataFrame({"query_id": [], "query": [], "copies": [], "vec_id": [], "score": []})
        lane = lane.sort_values("vec_id", kind="stable")
        ids, x = lane["vec_id"].to_numpy(), matrix(lane["vector"], width)
        query_ids, q = queries["vec_id"].to_numpy(), matrix(queries["vector"], width)
        at, row, score = search(q, x, own_rows(query_ids, q, ids, x), k)
        return pd.DataFrame({"query_id": query_ids[at], "query": queries["query"].to_numpy()[at],
                             "copies": queries["copies"].to_numpy()[at], "vec_id": ids[row], "score": score})

    # Two queries may share an id, so a hash that includes the vector tells them apart.
    left = left.withColumn("query", identity)
    found = (left.groupBy("lane", "group").cogroup(right.groupBy("lane", "group"))
             .applyInPandas(run, f"query_id bigint, query bigint, copies bigint, vec_id bigint, score {score_type}"))
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("query_id", "rank", "vec_id", "score"))
