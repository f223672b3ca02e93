"""Documents whose word n-grams overlap, found by MinHash bands and verified on the full n-gram sets.

1. Every text gets MinHash values, cut into bands. Texts that agree on a whole band are candidates.
2. Each band's texts are linked to the smallest one among them, and the connected groups of this graph are formed. Groups, not pairs,
   are then brought together, so a text travels once, or once per block of a large group.
3. Within a group, a matrix product of n-gram indicators gives the exact overlap of all pairs at once. Only counts
   per text and a spanning set of links leave the task.

Exact copies are one text throughout, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnslens.llm.components import connected_components
from dnslens.session import materialize

WORDS = 5
BLOCK = 1024
LANE = 2048
_ODD = np.random.default_rng(20).integers(0, 1 << 63, 1024, dtype="uint64") * np.uint64(2) + np.uint64(1)


def bands_for(threshold: float, recall: float = 0.999, hashes: int = 320) -> tuple[int, int]:
    """Bands and rows per band: the most rows, so the fewest wrong candidates, with which a pair right at the
    threshold still shares a band with the wanted probability."""
    best = (hashes, 1)
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows))) if threshold < 1 else 1
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


class WordHashes(dict):
    """A 64-bit hash of each word; forgets all words when it holds too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngrams(text: str, hashes: WordHashes, n: int = WORDS) -> np.ndarray:
    """Hashes of the text's distinct word n-grams, in order; a shorter text is one n-gram, a text without words none."""
    words = text.split()
    if not words:
        return np.empty(0, "uint64")
    h = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    size = min(n, len(h))
    total = np.zeros(len(h) - size + 1, "uint64")
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * _ODD[i] + h[i:len(h) - size + 1 + i]
    total = (total ^ (total >> np.uint64(32))) * _ODD[n]
    return np.unique(total ^ (total >> np.uint64(29)))


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    odd = _ODD[:bands * rows, None]
    least = np.full(bands * rows, np.iinfo("uint64").max, "uint64")
    for i in range(0, len(grams), 1024):
        np.minimum(least, (odd * grams[i:i + 1024]).min(axis=1), out=least)
    mixed = np.arange(1, bands + 1, dtype="uint64") * _ODD[-1]
    for column in least.reshape(bands, rows).T:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD[-2] + column
    return (mixed ^ (mixed >> np.uint64(31))).view("int64")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each pair of sets shares."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), "float32")
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), "float32")
        has[row[part], column[part] - low] = 1
        total += has @ has.T
    return total


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs have a Jaccard similarity of at least the threshold; no set counts as similar to itself."""
    size = np.array([len(s) for s in sets], "float64")
    both = overlaps(sets).astype("float64")
    out = both >= threshold * (size[:, None] + size - both) - 1e-9
    np.fill_diagonal(out, False)
    return out


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row, the smallest row connected to it."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label, len(links)).min(axis=1, initial=len(links)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text_key, class_key, class_id and links for every document.

    A link joins two documents whose sets of five-word n-grams have at least the given Jaccard similarity; links
    counts a document's links, exact copies included. class_id is the smallest doc_id among the documents that links
    connect. text_key and class_key are hashes of the text and of one text of the class. A text shorter than five
    words is one n-gram. Null and blank texts link to nothing: their class_id is the doc_id, both keys are null.
    """
    bands, rows = bands_for(threshold)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _text_key(F.col(text)).alias("text_key"))
    worded = source.filter("text_key IS NOT NULL")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            # One text's n-grams at a time: those of a whole batch take as much memory as its texts.
            grams = (ngrams(t, hashes) for t in batch["text"])
            yield pd.DataFrame({"text_key": batch["text_key"],
                                "bands": [band_hashes(g, bands, rows) if len(g) else [] for g in grams]})

    sketches = (materialize(worded.select("text_key", "text").mapInPandas(sketch, "text_key bigint, bands array<bigint>"))
                .select("text_key", F.explode("bands").alias("band")))
    buckets = (sketches.groupBy("band").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
               .filter("first <> last").select("band", "first"))
    groups = connected_components(sketches.join(buckets, "band").select(F.col("text_key").alias("a"), F.col("first").alias("b")))

    texts = worded.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = materialize(groups.withColumnRenamed("node", "text_key").join(sizes, "component").join(texts, "text_key"))
    linked = materialize(_verify(source, members, threshold))

    # Blocks of one large group may each have a part of a class.
    joined = (connected_components(linked.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
              .toDF("text_key", "class_key"))
    first = (joined.join(members.select("text_key", "doc_id"), "text_key")
             .groupBy("class_key").agg(F.min("doc_id").alias("class_id")))
    similar_texts = (linked.groupBy("text_key").agg(F.sum("links").alias("links"))
                     .join(joined, "text_key").join(first, "class_key"))
    # As a table of its own, so that Spark may split a text with very many copies in the join below.
    classes = materialize(texts.join(similar_texts, "text_key", "left")
               .select("text_key", F.coalesce("class_key", "text_key").alias("class_key"),
                       F.coalesce("class_id", "doc_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (source.select("doc_id", "text_key").join(classes, "text_key", "left")
            .select("doc_id", "text_key", "class_key", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def _text_key(text: Column) -> Column:
    """A hash of the text, null where it is null or blank."""
    return F.when(text.rlike(r"\S"), F.xxhash64(text))


def _verify(source: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """text_key, links and first: the documents that a text links to within one pair of blocks, and the smallest text_key
    connected to it there.

    Groups of up to BLOCK texts share a task with others; larger ones are cut into blocks, one task per pair of blocks.
    """
    lanes = max(1, members.count() // LANE)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    parts = (members.withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
             .withColumn("other", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                           "lane": F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(lanes)))
                           .otherwise(F.col("component"))}))
    # One copy of each text travels: that of the smallest doc_id.
    chosen = members.select(F.col("text_key").alias("chosen_key"), F.col("doc_id").alias("chosen_id"))
    texts = (source.join(chosen, F.expr("text_key = chosen_key AND doc_id <=> chosen_id"), "left_semi")
             .groupBy("text_key").agg(F.first("text").alias("text")))

    def check(part: pd.DataFrame) -> pd.DataFrame:
        hashes, out = WordHashes(), []
        for _, group in part.drop_duplicates(["component", "text_key"]).groupby("component", sort=False):
            group = group.sort_values("text_key")
            links = similar([ngrams(t, hashes) for t in group["text"]], threshold)
            block = group["block"].to_numpy()
            if group["low"].iloc[0] != group["high"].iloc[0]:
                links &= block[:, None] != block
            keys = group["text_key"].to_numpy()
            out.append(pd.DataFrame({"text_key": keys, "links": links @ group["copies"].to_numpy(),
                                     "first": keys[_smallest_linked(links)]}))
        return pd.concat(out)

    return (parts.select("text_key", "component", "copies", "block", "low", "high", "lane").join(texts, "text_key")
            .groupBy("lane", "low", "high").applyInPandas(check, "text_key bigint, links bigint, first bigint"))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each class, one row with the smallest doc_id stays. Rows whose text
    is null or blank all stay."""
    kept = (duplicate_classes(docs, threshold).filter("class_key IS NOT NULL")
            .groupBy("class_key").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("best"))
            .select(F.col("best.doc_id").alias("kept_id"), F.col("best.text_key").alias("kept_key")))
    # A document's own columns stay together in one, whatever their names.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _text_key(F.col("text")).alias("this_key"))
    chosen = (keyed.join(kept, F.expr("this_key = kept_key AND doc_id <=> kept_id"), "left_semi")
              .dropDuplicates(["this_key", "doc_id"]))
    return chosen.union(keyed.filter("this_key IS NULL")).select("row.*")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and links of every document."""
    return duplicate_classes(docs.select("doc_id", "text")).select("doc_id", "class_id", "links")
