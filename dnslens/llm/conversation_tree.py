"""Which conversations begin alike, and what a cache of their common beginnings saves.

A turn's id has a fixed width: the start of the digest of its role and text, then the text's length. A conversation is the string of
its turns' ids. Distinct strings are sorted into ranges, so that a very common first turn is spread over many tasks, and
each task builds a radix tree of its range. Depths at whole turns are the nodes of the result.

Nodes on the border of two ranges exist in both trees. All figures are sums or minima, and each task leaves out what the range before
has counted already, so the parts only have to be added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnslens.llm.radix_tree import Node, common_length, insert
from dnslens.operators.joins import join_small
from dnslens.session import materialize

DIGEST, LENGTH = 12, 4
WIDTH = DIGEST + LENGTH
# Conversations with the same turns are listed in blocks of this many consecutive ids, as a power of two.
BLOCK_BITS = 16
# Turns in one task's tree.
TASK_TURNS = 500_000
NO_ENDS = sha256(b"").hexdigest()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and key, the ids of the conversation's turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id = F.unhex(F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0")))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.hex(t["id"]))
    return rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


def distinct_keys(keys: DataFrame) -> DataFrame:
    """key, conv_id (the smallest), n and ends of each distinct sequence of turns.

    ends is the digest of all its conv_ids. Blocks of ids are joined where they are found, and one task reads them in turn.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    blocks = keys.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))

    def join_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        for batch in batches:
            done = []
            for row in batch.itertuples():
                if row.key != key:
                    if key is not None:
                        done.append((key, first, n, ends.hexdigest()))
                    key, first, n, ends = row.key, row.conv_id, row.n, sha256(row.ids.encode())
                else:
                    n += row.n
                    ends.update(b"," + row.ids.encode())
            yield pd.DataFrame(done, columns=["key", "conv_id", "n", "ends"])
        if key is not None:
            yield pd.DataFrame([(key, first, n, ends.hexdigest())], columns=["key", "conv_id", "n", "ends"])

    return (blocks.repartition("key").sortWithinPartitions("key", "block")
            .mapInPandas(join_blocks, "key binary, conv_id bigint, n bigint, ends string"))


@dataclass(frozen=True)
class Borders:
    """How a range of keys meets its neighbours, in whole turns."""

    # Turns that the first key shares with the last key of the range before, and the last one with the first of the next; -1: no neighbour.
    before: int
    after: int
    # Whether the next range goes on where the last key ends.
    extended: bool


def range_borders(ranges: DataFrame) -> dict[int, Borders]:
    """The borders of each partition of ranges that has rows."""
    ends = ranges.groupBy(F.spark_partition_id().alias("task")).agg(F.min("key").alias("low"), F.max("key").alias("high"))

    def meet(tasks: pd.DataFrame) -> pd.DataFrame:
        tasks = tasks.sort_values("task")
        shared = [common_length(a, b) // WIDTH for a, b in zip(tasks["high"][:-1], tasks["low"][1:], strict=True)]
        extended = [len(a) == n * WIDTH for a, n in zip(tasks["high"][:-1], shared, strict=True)]
        return pd.DataFrame({"task": tasks["task"], "before": [-1, *shared], "after": [*shared, -1], "extended": [*extended, False]})

    # One small row for each partition.
    met = ends.groupBy().applyInPandas(meet, "task int, before int, after int, extended boolean").collect()
    return {r["task"]: Borders(r["before"], r["after"], r["extended"]) for r in met}


NODES = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
NODE_COLUMNS = [c.split()[0] for c in NODES.split(", ")]
NODE, PARENT, PARENT_CONV = (NODE_COLUMNS.index(c) for c in ("node", "parent", "parent_conv_id"))


@dataclass
class Below:
    """What a tree holds below some place, summed up to the next whole turn above."""

    n: int = 0
    conv_id: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    childless: bool = True
    # Rows of the nodes that still lack their parent.
    rows: list[list] = field(default_factory=list)

    def add(self, other: Below) -> None:
        self.n, self.children, self.leaves = self.n + other.n, self.children + other.children, self.leaves + other.leaves
        self.saved, self.childless = self.saved + other.saved, self.childless and other.childless
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.rows += other.rows


def tree_nodes(root: Node, low: bytes, high: bytes, borders: Borders) -> Iterator[list]:
    """A row for each whole turn in the tree of the keys from low to high. Values are (conv_id, n, ends) of their key."""
    def emit(below: Below, key: bytes, depth: int, ends: str | None) -> list:
        path = key[:depth * WIDTH]
        counted = depth <= borders.before and low.startswith(path)
        on_border = counted or (depth <= borders.after and high.startswith(path))
        length = int.from_bytes(path[-LENGTH:], "big")
        below.saved += (below.n - (not counted)) * length
        if below.childless:
            below.leaves = int(not (borders.extended and path == high))
        node = sha256(path).digest() if on_border else None
        row = [node, None, below.conv_id, depth, None, below.n, below.children, below.leaves, below.saved, ends]
        for child in below.rows:
            child[PARENT], child[PARENT_CONV] = node, None if on_border else below.conv_id
        below.children, below.childless, below.rows = int(not counted), False, [row]
        return row

    stack = [(root, 0, iter(root), Below())]
    while stack:
        node, end, children, below = stack[-1]
        child = next(children, None)
        if child is not None:
            stack.append((child, end + len(child.prefix), iter(child), Below()))
            continue
        stack.pop()
        if node.value is not None:
            conv_id, n, _ = node.value
            below.add(Below(n, conv_id))
        start = end - len(node.prefix) if stack else -1
        for depth in range(end // WIDTH, start // WIDTH, -1):
            yield emit(below, node.key, depth, node.value[2] if node.value is not None and depth * WIDTH == end else None)
        if stack:
            stack[-1][3].add(below)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    turns has conv_id, turn, role and text; null roles and texts count as empty, null turns come first, and turns with the same number
    stand in the order of their digests. Rows without conv_id take no part. conversations lists further conv_ids,
    which may have no turns. A node is named by conv_id, the smallest of the conversations that begin so, and depth, its number of turns:
    its last turn is that conversation's turn at this depth. No conversation, no node.

    A conversation's ids are one value of 16 bytes a turn.
    """
    keys = materialize(distinct_keys(conversation_keys(turns, conversations)))
    size = (keys.agg(F.sum(F.length("key"))).first()[0] or 0) // WIDTH
    parts = max(turns.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_TURNS))
    ranges = materialize(keys.repartitionByRange(parts, "key"))
    borders = range_borders(ranges)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root, low, high = Node(b"", b""), None, b""
        for batch in batches:
            for r in batch.itertuples():
                insert(root, r.key, (r.conv_id, r.n, r.ends))
                low, high = r.key if low is None else min(low, r.key), max(high, r.key)
        if low is not None:
            rows = list(tree_nodes(root, low, high, borders[TaskContext.get().partitionId()]))
            for start in range(0, len(rows), 10_000):
                yield pd.DataFrame(rows[start:start + 10_000], columns=NODE_COLUMNS).astype({"parent_conv_id": "Int64"})

    found = materialize(ranges.mapInPandas(grow, NODES))
    border = materialize(found.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256")))
    nodes = found.filter(F.col("node").isNull()).unionByName(border).drop("node")
    parents = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("border_conv_id"))
    return join_small(nodes, parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "border_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
