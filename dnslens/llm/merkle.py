"""A manifest of a dataset as a hash tree, and proofs that a document belongs to it unchanged.

Every document is a leaf. The leaves of a source, by doc_id, form a tree in which sixteen consecutive nodes have one
parent; the trees' roots, by source, form another of the same kind, whose root stands for the whole dataset.

Trees are built by aligned builders. A builder takes a segment of 4096 consecutive nodes and appends each node to its log as soon
as it is complete, children before parents. So a node's position follows from its level and its number alone, and the
siblings that prove a leaf are read from the log without any search. The roots of a tree's segments are the
nodes of the next builders, until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnslens.operators.joins import join_small
from dnslens.operators.ordering import number_rows
from dnslens.session import materialize

FAN_OUT = 16
HEIGHT = 3
SEGMENT = FAN_OUT ** HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Characters of a digest in hexadecimal.
DIGITS = 64
Path = list[tuple[str, str]]
PATH = "array<struct<before:string,after:string>>"
SEGMENTS = "tree bigint, segment bigint, size bigint, root string, log string, ids array<bigint>, given array<string>"
SEGMENT_COLUMNS = [c.split()[0] for c in SEGMENTS.split(", ")]
# Paths above the sources' roots are broadcast for this many sources at most: a few kilobytes each.
MOST_BROADCAST_PATHS = 10_000
AUDIT = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(text: Column | None = None) -> Column:
    """The digest of a document's columns: each as its number of bytes, a colon and its value, or a hyphen for null."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    columns = [F.col(c) for c in FIELDS[:-1]] + [F.col("text") if text is None else text]
    return F.sha2(F.concat(*map(part, columns)), 256)


def position(level: int, number: int, leaves: int, height: int) -> int:
    """Where a node stands in the log of a segment: after all nodes that are complete before it."""
    below = min((number + 1) * FAN_OUT ** level, leaves)
    return (sum(-(-below // FAN_OUT ** k) for k in range(level)) + number
            + sum(number // FAN_OUT ** (k - level) for k in range(level + 1, height + 1)))


def segment_height(leaves: int, whole: bool) -> int:
    """Levels above the leaves: up to a single node if the segment is a whole tree, else always HEIGHT."""
    return next(h for h in range(HEIGHT + 1) if FAN_OUT ** h >= leaves) if whole else HEIGHT


def build_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a segment in the order of their completion; the last one is its root."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        if level < height:
            open_runs[level].append(digest)
            if len(open_runs[level]) == FAN_OUT:
                close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        complete(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def sibling_paths(log: list[str], leaves: int, height: int) -> Iterator[Path]:
    """For each leaf of a segment, the siblings before and after each node on its way to the segment's root."""
    levels, count = [], leaves
    for level in range(height):
        numbers = [range(start, min(start + FAN_OUT, count)) for start in range(0, count, FAN_OUT)]
        levels.append(["".join(log[position(level, n, leaves, height)] for n in run) for run in numbers])
        count = len(numbers)
    for leaf in range(leaves):
        path, number = [], leaf
        for runs in levels:
            number, place = divmod(number, FAN_OUT)
            path.append((runs[number][:DIGITS * place], runs[number][DIGITS * (place + 1):]))
        yield path


def fold(leaf: str, path: Path) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in path:
        leaf = sha256((before + leaf + after).encode()).hexdigest()
    return leaf


def _number_leaves(leaves: DataFrame) -> DataFrame:
    """Adds tree, the number of the source, place, the leaf's number in it, and size, the source's number of leaves.

    Leaves are sorted over all tasks, so that a large source is spread, and numbered by the sizes of the parts before.
    """
    order = ["source", "doc_id", "leaf", "given"]
    dealt = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    by_source = Window.partitionBy("name")
    before = F.sum("n").over(by_source.orderBy("part")) - F.col("n")
    parts = (dealt.groupBy(F.col("source").alias("name"), F.col("task").alias("part"))
             .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("name", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(by_source).alias("size")))
    sources = number_rows(parts.select(F.col("name").alias("source")).distinct(), [F.asc("source")], "tree")
    parts = materialize(parts.join(sources, F.col("name").eqNullSafe(F.col("source"))).drop("source"))
    return (dealt.join(parts, (F.col("task") == F.col("part")) & F.col("source").eqNullSafe(F.col("name")))
            .select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", F.col("doc_id").alias("id"), "leaf", "given"))


def _build(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    size = int(nodes["size"].iloc[0])
    log = build_log(nodes["leaf"].tolist(), segment_height(len(nodes), size <= SEGMENT))
    ids = [None if pd.isna(i) else int(i) for i in nodes["id"]]
    return pd.DataFrame([(*key, size, log[-1], "".join(log), ids, nodes["given"].tolist())], columns=SEGMENT_COLUMNS)


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """The segments of all trees, by tier. nodes has tree, place, size, id, leaf and given."""
    tiers = []
    while True:
        tiers.append(materialize(nodes.groupBy("tree", F.expr(f"place div {SEGMENT}").alias("segment"))
                                 .applyInPandas(_build, SEGMENTS)))
        above = tiers[-1].filter(F.col("size") > SEGMENT)
        if above.isEmpty():
            return tiers
        nodes = above.select("tree", F.col("segment").alias("place"), F.expr(f"(size + {SEGMENT - 1}) div {SEGMENT}").alias("size"),
                             F.lit(None).cast("bigint").alias("id"), F.col("root").alias("leaf"), F.lit(None).cast("string").alias("given"))


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and root of all trees; each is complete in the tier where one segment holds all of it."""
    return reduce(DataFrame.union, [t.filter(F.col("size") <= SEGMENT).select("tree", "root") for t in tiers])


def _as_structs(path: Path) -> list[dict[str, str]]:
    return [{"before": before, "after": after} for before, after in path]


def _segment_paths(row) -> Iterator[tuple[str, Path]]:
    """Each leaf of a segment with its path up to the top root."""
    log = [row.log[i:i + DIGITS] for i in range(0, len(row.log), DIGITS)]
    n = len(row.ids)
    height = segment_height(n, row.size <= SEGMENT)
    above = [(s["before"], s["after"]) for s in row.above]
    for leaf, path in enumerate(sibling_paths(log, n, height)):
        yield log[position(0, leaf, n, height)], path + above


def _node_paths(segments: DataFrame) -> DataFrame:
    """tree, place, id, subroot and path of every node of the segments, whose own paths are in the column above."""
    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            paths = [_as_structs(path) for _, path in _segment_paths(row)]
            yield pd.DataFrame({"tree": row.tree, "place": [row.segment * SEGMENT + i for i in range(len(paths))],
                                "id": pd.array(row.ids, "Int64"), "subroot": row.subroot, "path": paths})

    return materialize(segments.mapInPandas(extend, f"tree bigint, place bigint, id bigint, subroot string, path {PATH}"))


def _lowest_segments(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The segments of the lowest tier with subroot and above, the path from their own root upwards.

    roots has these two for the root of each tree.
    """
    segments = None
    for tier in reversed(tiers):
        whole = join_small(tier.filter(F.col("size") <= SEGMENT), roots, "tree", max_rows=MOST_BROADCAST_PATHS)
        if segments is not None:
            paths = _node_paths(segments).select("tree", F.col("place").alias("segment"), "subroot", F.col("path").alias("above"))
            whole = whole.unionByName(tier.filter(F.col("size") > SEGMENT).join(paths, ["tree", "segment"]))
        segments = whole
    return segments


def audit_documents(docs: DataFrame, given: str = "text", keep_path: bool = False) -> DataFrame:
    """Builds the manifest of docs and checks the texts in the column `given` against it; one row per document.

    leaf, subroot and root are the digests of the document, of its source and of the dataset. proof_sha256 is the digest of
    the leaf's siblings on its way to the root, which keep_path adds as the column path. folded_root is what the given
    text leads to with these siblings, and verified tells whether that is the root.

    Any column may be null. Rows with the same source and doc_id stand in the order of their digests. Only the columns
    of documents and `given` are read. A table without rows gives none.
    """
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), leaf_digest(F.col(given)).alias("given"))
    tiers = build_trees(_number_leaves(leaves.withColumn("given", F.when(F.col("given") != F.col("leaf"), F.col("given")))))
    subroots = materialize(tree_roots(tiers))
    top = build_trees(subroots.select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(subroots.count()).cast("bigint").alias("size"),
        F.col("tree").alias("id"), F.col("root").alias("leaf"), F.lit(None).cast("string").alias("given")))
    found = tree_roots(top).first()
    root = found["root"] if found else None
    start = subroots.sparkSession.range(1).selectExpr("id AS tree", "'' AS subroot", f"cast(array() as {PATH}) AS above")
    sources = _node_paths(_lowest_segments(top, start)).select(F.col("id").alias("tree"), F.col("path").alias("above"))
    sources = materialize(sources.join(subroots.withColumnRenamed("root", "subroot"), "tree"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            out = []
            for doc_id, given_leaf, (leaf, path) in zip(row.ids, row.given, _segment_paths(row), strict=True):
                proof = sha256("".join(before + after for before, after in path).encode()).hexdigest()
                folded = fold(given_leaf or leaf, path)
                out.append((doc_id, leaf, row.subroot, root, proof, folded, folded == root, *([_as_structs(path)] if keep_path else [])))
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    schema = AUDIT + (f", path {PATH}" if keep_path else "")
    columns = [c.split()[0] for c in schema.split(", ")]
    return _lowest_segments(tiers, sources).mapInPandas(audit, schema)
