"""Packing documents into token sequences that all hold the sources in the same proportions.

Each task keeps a queue per source. For every window of a full sequence, each source is credited with its share of
tokens; the sources with the most credit send documents, or parts of them, until the window is full. What a source
could not send or sent too much stays on its account for the next windows. A task's last tokens, too few for a window,
go on to a next round with the accounts of all tasks that meet there. The end of the last round is cut into sequences
whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnslens.llm.word_ids import shared_word_ids
from dnslens.session import materialize

WINDOW = 4096
LEAST_PIECE = 512
FAN_IN = 64
TASK_BYTES = 32 << 20
# Packed rows leave a task in batches of about this many rows or tokens.
BATCH_ROWS, BATCH_TOKENS = 10_000, 2 << 20
END = 2
# kind says what a row is: a packed piece, tokens for the next round, or a source's account.
PIECE, REST, ACCOUNT = 0, 1, 2
ROWS = ("kind int, source string, doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, credit double")
COLUMNS = [c.split()[0] for c in ROWS.split(", ")]
_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}
ARROW_ROWS = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, ROWS.split(", "))])
# Texts that a task has out of their Arrow batch at the same time.
TEXTS_AT_ONCE = 256


@dataclass
class Queue:
    """Tokens of one source that wait: (doc_id, start, ids, doc_tokens), the first from `at` on."""

    items: list[tuple] = field(default_factory=list)
    first: int = 0
    at: int = 0
    left: int = 0

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        self.items.append((doc_id, start, ids, doc_tokens))
        self.left += len(ids) // 4

    def take(self, n: int) -> Iterator[tuple]:
        """Pieces with n tokens together."""
        self.left -= n
        while n:
            doc_id, start, ids, total = self.items[self.first]
            m = min(n, len(ids) // 4 - self.at)
            yield doc_id, start + self.at, ids[4 * self.at:4 * (self.at + m)], total
            n, self.at = n - m, self.at + m
            if 4 * self.at == len(ids):
                self.items[self.first] = None
                self.first, self.at = self.first + 1, 0


class Packer:
    def __init__(self, shares: dict[str | None, float], first_id: int):
        self.shares, self.next_id = shares, first_id
        self.queues: dict[str | None, Queue] = defaultdict(Queue)
        self.credit: dict[str | None, float] = defaultdict(float)

    def sequence(self, size: int) -> Iterator[tuple]:
        """The pieces of one sequence; at least `size` tokens must wait."""
        for source, share in self.shares.items():
            self.credit[source] += share * size
        offset = 0
        while offset < size:
            source = max((s for s, q in self.queues.items() if q.left), key=lambda s: (self.credit[s], s or ""))
            queue = self.queues[source]
            n = min(size - offset, queue.left, max(int(self.credit[source]), LEAST_PIECE))
            self.credit[source] -= n
            for doc_id, start, ids, total in queue.take(n):
                yield (PIECE, source, doc_id, start, len(ids) // 4, ids, zlib.crc32(ids), total, self.next_id, offset, None)
                offset += len(ids) // 4
        self.next_id += 1

    def run(self, last: bool, keep_ids: bool) -> Iterator[list[tuple]]:
        """Packs all full windows; then the rest, if this is the last round, or hands it on."""
        rows, tokens, left = [], 0, sum(q.left for q in self.queues.values())
        sizes = [WINDOW] * (left // WINDOW)
        if last:
            sizes += [1 << b for b in range(WINDOW.bit_length(), -1, -1) if left % WINDOW >> b & 1]
        for size in sizes:
            rows += [r if keep_ids else (*r[:5], None, *r[6:]) for r in self.sequence(size)]
            tokens += size
            if len(rows) > BATCH_ROWS or tokens > BATCH_TOKENS:
                yield rows
                rows, tokens = [], 0
        if not last:
            for source, queue in self.queues.items():
                rows += [(REST, source, d, s, len(i) // 4, i, None, t, None, None, None) for d, s, i, t in queue.take(queue.left)]
            rows += [(ACCOUNT, s, None, None, None, None, None, None, None, None, c) for s, c in self.credit.items()]
        yield rows


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """doc_id, source and text of each row. The texts of a batch are never all copied out of it, and no batch is held after its last."""
    for batch in batches:
        for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(low, TEXTS_AT_ONCE)
            yield from zip(*(part[c].to_pylist() for c in ("doc_id", "source", "text")), strict=True)


def source_bytes(docs: DataFrame) -> dict[str | None, int]:
    """Bytes of text of each source; a document counts one more, for its end."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).collect()
    return {r["source"]: r["n"] for r in sorted(sizes, key=lambda r: (r[0] is None, r[0] or ""))}


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, shares: dict[str | None, float] | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece: source, doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document's tokens are those of its whole text, none for null, and an end token. A piece has `length` of them from `start` on and
    stands at `offset` of its sequence; ids_crc32 is the checksum of its ids as little-endian 32-bit numbers, which
    keep_ids adds as the column ids. Sequences have 4096 tokens, but for at most twelve at the end, whose lengths are smaller
    powers of two. shares are the wanted proportions of sources, by default those of the corpus' bytes. A sequence departs
    from them where too few tokens of a source are left.

    tokenizer_path names a .json file, by default word_bpe_49k.json in the folder TOKENIZER_DIR. A task holds the tokens of its
    whole partition, so documents are dealt to as many tasks as leave about TASK_BYTES of text to each.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    sizes = source_bytes(docs)
    total = sum(sizes.values())
    wanted = {source: n / total for source, n in sizes.items()} if shares is None else shares

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_word_ids(shared.value)
        packer = Packer(wanted, TaskContext.get().partitionId() << 32)
        end = np.array([END], "<u4").tobytes()
        for doc_id, source, text in _texts(batches):
            ids = words.encode(text or "") + end
            packer.queues[source].add(None if doc_id is None else int(doc_id), 0, ids, len(ids) // 4)
        for rows in packer.run(False, keep_ids):
            columns = zip(*rows) if rows else [()] * len(COLUMNS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_ROWS, strict=True)], schema=ARROW_ROWS)

    # Dealt out by hash, every task has its part of each source.
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    dealt = docs.select("doc_id", "source", "text").repartition(parts, F.xxhash64("doc_id", "text"))
    rounds = [materialize(dealt.mapInArrow(first_round, ROWS).withColumn("task", F.spark_partition_id()))]
    tasks, level = (rounds[0].agg(F.max("task")).first()[0] or 0) + 1, 0
    while True:
        lanes, level = -(-tasks // FAN_IN), level + 1
        rounds.append(materialize(_next_round(rounds[-1], wanted, lanes, level, keep_ids)))
        tasks = lanes
        if lanes == 1:
            break
    packed = rounds[0]
    for r in rounds[1:]:
        packed = packed.union(r)
    return packed.filter(F.col("kind") == PIECE).select(
        "source", "doc_id", "start", "length", *(["ids"] if keep_ids else []), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _next_round(before: DataFrame, shares: dict[str | None, float], lanes: int, level: int, keep_ids: bool) -> DataFrame:
    """Packs what up to FAN_IN tasks of the round before have left over."""
    def pack(key: tuple, rest: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(shares, (level << 56) + (int(key[0]) << 32))
        for r in rest.sort_values(["task", "doc_id", "start", "ids_crc32"], kind="stable").itertuples():
            source = None if pd.isna(r.source) else r.source
            if r.kind == ACCOUNT:
                packer.credit[source] += r.credit
            else:
                packer.queues[source].add(None if pd.isna(r.doc_id) else int(r.doc_id), int(r.start), r.ids, int(r.doc_tokens))
        out = pd.concat([pd.DataFrame(rows, columns=COLUMNS) for rows in packer.run(lanes == 1, keep_ids)])
        return out.assign(task=int(key[0]))

    return (before.filter(F.col("kind") != PIECE).withColumn("lane", F.expr(f"task div {FAN_IN}").cast("int"))
            .groupBy("lane").applyInPandas(pack, ROWS + ", task int"))


def packing_report(docs: DataFrame) -> DataFrame:
    """The pieces of all documents, without their source."""
    return pack_documents(docs).drop("source")
