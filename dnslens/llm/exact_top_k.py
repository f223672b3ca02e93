"""Exact search for the largest inner products, with most of the work pruned by bounds.

Vectors are visited by falling length. After a rotation onto the singular vectors, the first components hold most of
each vector, so an inner product is at most the sum over these plus the product of both remaining lengths
(Cauchy-Schwarz). Only pairs whose bound reaches the query's k-th best score so far are computed in full, and a query
ends once even the longest vector left cannot reach it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnslens.llm.vector_search import first_k, nearest, usable

SCALE = 256
EXACT = 2.0 ** 53


def longest_first(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int,
                  head_share: float = 0.6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query; components are whole numbers stored as doubles."""
    length = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    x, length = vectors[order], length[order]
    values, rotation = np.linalg.eigh(x.T @ x)
    rotation = rotation[:, ::-1]
    energy = np.cumsum(np.maximum(values[::-1], 0))
    head = int(np.searchsorted(energy, head_share * energy[-1])) + 1 if len(energy) and energy[-1] > 0 else 1
    xh, qh = x @ rotation[:, :head], queries @ rotation[:, :head]
    q_length = np.sqrt((queries ** 2).sum(axis=1))
    x_rest = np.sqrt(np.maximum(length ** 2 - (xh ** 2).sum(axis=1), 0))
    q_rest = np.sqrt(np.maximum(q_length ** 2 - (qh ** 2).sum(axis=1), 0))
    # Bounds are rounded up by more than the rotation can lose.
    slack = 1e-6 * (1 + q_length * (length[0] if len(length) else 0))
    # Doubles multiply whole numbers exactly up to 2^53; beyond, 64-bit integers do.
    small = q_length.max(initial=0) * length.max(initial=0) < EXACT
    qi, xi = (queries, x) if small else (queries.astype("int64"), x.astype("int64"))

    best = (np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "int64"))
    kth = np.full(len(queries), -np.inf)
    start, step = 0, 256
    while start < len(x):
        end = min(start + step, len(x))
        open_ = np.flatnonzero(q_length * length[start] + slack >= kth)
        if not len(open_):
            break
        bound = qh[open_] @ xh[start:end].T + np.outer(q_rest[open_], x_rest[start:end]) + slack[open_, None]
        hit = bound >= kth[open_, None]
        rows, cols = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
        score = qi[open_[rows]] @ xi[start + cols].T
        r, c = np.nonzero(hit[np.ix_(rows, cols)] & (score >= kth[open_[rows], None]))
        query, row = open_[rows[r]], order[start + cols[c]]
        other = row != own[query]
        best = first_k(*(np.concatenate(p) for p in zip(best, (
            query[other], row[other], score[r, c][other].astype("int64")), strict=True)), k)
        seen = np.bincount(best[0], minlength=len(queries))
        last = np.cumsum(seen) - 1
        kth = np.where(seen >= k, best[2][np.maximum(last, 0)] if len(best[2]) else 0, -np.inf)
        start, step = end, min(2 * step, 4096)
    return best


def top_inner_products(vectors: DataFrame, every: int = 50, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k highest inner products, ties to the smaller id.

    Every component x counts as floor(256 * x). Queries are the rows whose id is divisible by `every`, candidates all rows but
    the query's own. Vectors that are null, or hold a null, NaN or infinity, and rows without an id take no part;
    shorter vectors count as filled up with zeros. Scores must stay below 2^63.
    """
    whole = usable(vectors, vec_id, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    return nearest(whole, every, k, longest_first, "bigint")
