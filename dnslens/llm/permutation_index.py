"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

A vector is represented by its nearest pivots, in order. An inverted file per pivot lists the vectors that have it
among these, each with its place. A query adds up the lists of its own nearest pivots: the smaller the difference of
places (Spearman's footrule, where a missing pivot costs the most), the likelier a vector is near. The best by this
measure are compared with the query itself. Equal vectors are indexed and compared once, so copies take no place from others.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnslens.llm.vector_search import first_k, matrix, nearest, usable

PIVOTS, PLACES = 256, 48
# At least this many, and at least this share, of a lane's vectors are compared with each query.
COMPARED, COMPARED_SHARE = 1024, 1 / 8


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :places]


def distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first row of each distinct vector in ascending order, all rows grouped in that order, and where each group starts."""
    seen: dict[bytes, int] = {}
    # Adding zero makes -0.0 equal to 0.0.
    group = np.array([seen.setdefault(blake2b((v + 0.0).tobytes(), digest_size=16).digest(), len(seen)) for v in vectors])
    members = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[members], np.arange(len(seen) + 1))
    return members[starts[:-1]], members, starts


def search_lists(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int, pivots: np.ndarray,
                 places: int = PLACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products found for each query."""
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    total = len(vectors)
    first, members, starts = distinct_rows(vectors)
    if len(first) < total:
        vectors = vectors[first]
    places = min(places, len(pivots))
    seen = nearest_pivots(vectors, pivots, places)
    by_pivot = np.argsort(seen, axis=None, kind="stable")
    ends = np.searchsorted(seen.ravel()[by_pivot], np.arange(len(pivots) + 1))
    member, place = by_pivot // places, by_pivot % places
    compared = min(len(vectors), max(COMPARED, int(COMPARED_SHARE * total)))
    rank_down = -np.arange(len(vectors))
    found = []
    for q, (query, order) in enumerate(zip(queries, nearest_pivots(queries, pivots, places), strict=True)):
        lists = [slice(ends[p], ends[p + 1]) for p in order]
        saved = np.concatenate([places - np.abs(place[s] - i) for i, s in enumerate(lists)])
        near = np.bincount(np.concatenate([member[s] for s in lists]), saved, minlength=len(vectors))
        # Ties go to the smaller id, as in the result.
        rows = np.argpartition(near * len(vectors) + rank_down, len(vectors) - compared)[len(vectors) - compared:]
        score = (vectors[rows] * query).sum(axis=1)  # row by row, so that equal vectors score equal
        # One more than k, as the query's own row is left out below.
        if len(rows) > k + 1:
            keep = score >= np.partition(score, len(rows) - k - 1)[len(rows) - k - 1]
            rows, score = rows[keep], score[keep]
        copies = [members[starts[r]:min(starts[r + 1], starts[r] + k + 1)] for r in rows]
        rows, score = np.concatenate(copies), np.repeat(score, [len(c) for c in copies])
        rows, score = rows[rows != own[q]], score[rows != own[q]]
        found.append(first_k(np.full(len(rows), q), rows, score, k))
    return first_k(*(np.concatenate(p) for p in zip(*found, strict=True)), k)


def near_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                    pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the exact inner product, of the k nearest found for each query.

    Queries are the rows whose id is divisible by `every`, candidates all rows but the query's own. Vectors that are null, zero, or
    hold a null, NaN or infinity, and rows without an id take no part. Every other row is indexed; the pivots are a
    bounded sample of `pivots` vectors, picked by hash.
    """
    whole = usable(vectors, vec_id, vector).filter(F.exists("vector", lambda x: x != 0))
    sample = whole.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots).toPandas()["vector"]
    if not len(sample):
        return whole.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    search = partial(search_lists, pivots=matrix(sample, max(map(len, sample))))
    return nearest(whole, every, k, search, "double")
