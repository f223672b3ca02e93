"""Mixing sources to target weights, without moving a text before its place is known.

Every source is cut into blocks of documents by hash, so each block is a random part of it. A source's target then
means: so many whole copies of the source, so many of its blocks once more, and one last block in part. A tree splits
these block quotas among the output shards: every node divides its quotas between its two halves by a multivariate
hypergeometric draw, so each shard gets a random mix and no block is given twice. Each shard shuffles its own documents.

What the driver handles is one row per source and per block, at most BLOCKS of them plus one per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnslens.session import materialize

WEIGHTS = (3, 1, 2)
BLOCKS, BLOCK_WORDS = 32_768, 20_000
SHARD_WORDS = 5_000_000


def word_count(text: Column) -> Column:
    r"""The number of runs of characters other than space and \t to \r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Shares of the total by weight, none above `most` times its size; what is cut off goes to the others by weight."""
    out, left = [0.0] * len(sizes), total
    open_ = {i for i, s in enumerate(sizes) if s > 0}
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def split_quotas(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source every shard gets: a row per shard, with equal sums up to one."""
    quotas = np.asarray(quotas, "int64")
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


@dataclass(frozen=True)
class MixPlan:
    """One row per source and one per block; together they place every document."""

    sources: DataFrame
    blocks: DataFrame
    seed: int
    n_shards: int

    def place(self, docs: DataFrame) -> DataFrame:
        """All columns of docs, which has doc_id, source, place and size, with source_size, target, taken and shards.

        taken is how many of the document's words the mix takes, repeats counted; shards has the output shard of each
        copy, the last of which may be a beginning only.
        """
        part = (F.when(F.col("place") < F.col("last"), F.col("size"))
                .when(F.col("place") == F.col("last"), F.floor(F.col("size") * F.col("open_words") / F.col("tied")))
                .otherwise(0))
        taken = (F.col("copies") * F.col("size") + part).cast("long")
        shards = F.slice("shards", F.lit(1), F.col("copies") + F.when(part > 0, 1).otherwise(0))
        return (_in_blocks(docs, self.sources).join(F.broadcast(self.blocks), ["number", "block"])
                .select(*docs.columns, "source_size", "target", taken.alias("taken"), shards.alias("shards")))


def measured(docs: DataFrame, seed: int, *columns: str | Column) -> DataFrame:
    """The columns with place, a hash that orders documents, and size in words."""
    return docs.select(*columns, F.xxhash64("doc_id", "text", F.lit(seed)).alias("place"), word_count(F.col("text")).alias("size"))


def _in_blocks(docs: DataFrame, sources: DataFrame) -> DataFrame:
    named = F.broadcast(sources.withColumnRenamed("source", "named"))
    return (docs.join(named, F.expr("source <=> named")).drop("named")
            .withColumn("block", F.pmod(F.xxhash64("place"), "blocks").cast("int")))


def plan_mix(sized: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, seed: int = 1,
             shard_words: int = SHARD_WORDS) -> MixPlan:
    """Plans the mix of documents given as source, place and size; see measured().

    Sources, by code point and null last, weigh as `weights` says, repeating; together they get `share` times all words,
    but none more than twice its own. The same input and seed give the same plan.
    """
    spark = sized.sparkSession
    sources = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in sources]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))
    unit = max(BLOCK_WORDS, sum(sizes) // BLOCKS + 1)
    counts = [max(1, s // unit) for s in sizes]
    head = spark.createDataFrame(
        [(i, r[0], r[1], aims[i], counts[i]) for i, r in enumerate(sources)],
        "number int, source string, source_size long, target double, blocks int")
    placed = _in_blocks(sized, head)

    words: dict[int, dict[int, int]] = {i: {} for i in range(len(sources))}
    for r in placed.groupBy("number", "block").agg(F.sum("size").alias("words")).collect():
        words[r["number"]][r["block"]] = r["words"]
    whole, rest, cut = [], [], []
    for i, size in enumerate(sizes):
        copies, left = divmod(round(aims[i]), size) if size else (1, 0)
        block = 0
        while left and left >= words[i].get(block, 0):
            left -= words[i].get(block, 0)
            block += 1
        whole.append(copies)
        rest.append(left)
        cut.append(block)
    # The one block of each source that is taken in part ends at a document.
    ends = _last_documents(placed, spark.createDataFrame(list(zip(range(len(sizes)), cut, rest, strict=True)),
                                                         "number int, block int, words long"))
    quotas = [whole[i] * counts[i] + cut[i] + (rest[i] > 0) for i in range(len(sizes))]
    rng = np.random.default_rng(seed)
    by_shard = split_quotas(quotas, max(1, round(sum(aims) / shard_words)), rng)
    rows = []
    for i, n in enumerate(counts):
        shard = rng.permutation(np.repeat(np.arange(len(by_shard)), by_shard[:, i])).tolist()
        place, tied, open_words = ends.get(i, (None, 1, 0))
        for b in range(n):
            last = place if b == cut[i] and rest[i] else None
            rows.append((i, b, whole[i] + (b < cut[i]), last, open_words, tied, shard[b::n]))
    blocks = spark.createDataFrame(
        rows, "number int, block int, copies int, last long, open_words long, tied long, shards array<int>")
    return MixPlan(head, blocks, seed, len(by_shard))


def _last_documents(placed: DataFrame, cuts: DataFrame) -> dict[int, tuple[int, int, int]]:
    """Where the wanted words of each source's cut block end, in order of place: that place, the words of the documents
    there, and how many of these are wanted."""
    order = Window.partitionBy("number").orderBy("place")
    found = (placed.join(F.broadcast(cuts.filter("words > 0")), ["number", "block"])
             .groupBy("number", "words", "place").agg(F.sum("size").alias("tied"))
             .withColumn("until", F.sum("tied").over(order))
             .filter("until >= words AND until - tied < words").collect())
    return {r["number"]: (r["place"], r["tied"], r["words"] - r["until"] + r["tied"]) for r in found}


def mix_documents(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The mixed documents, with their own columns: a row for each copy, in shards of similar size, shuffled within each.

    A source's last document may be cut to its first words; n_chars, where present, follows. See plan_mix for the options.
    """
    plan = plan_mix(materialize(measured(docs, seed, "source")), seed=seed, **options)
    # A document's own columns stay together in one, whatever their names.
    copies = (plan.place(measured(docs, seed, "source", F.struct(*docs.columns).alias("row")))
              .select("row", "place", "size", "taken", F.posexplode("shards").alias("copy", "shard"))
              .withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))))
    beginning = F.expr(r"regexp_extract(row.text, concat('^(?:[ \\t-\\r]*+[^ \\t-\\r]++){', words, '}'), 0)")
    changes = {"text": beginning}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.length(beginning).cast(docs.schema["n_chars"].dataType)
    cut = F.col("words") < F.col("size")
    out = [F.when(cut, changes[c]).otherwise(F.col("row")[c]).alias(c) if c in changes else F.col("row")[c].alias(c) for c in docs.columns]
    return copies.repartitionById(plan.n_shards, "shard").sortWithinPartitions("shard", F.xxhash64("place", "copy")).select(*out)


def mix_report(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, size, source_size, target, taken and shards of every document."""
    sized = materialize(measured(docs, seed, "doc_id", "source"))
    return plan_mix(sized, seed=seed).place(sized).select("doc_id", "size", "source_size", "target", "taken", "shards")
