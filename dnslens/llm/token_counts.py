"""Token counts of whole texts, looked up word by word.

No piece of a SentencePiece BPE vocabulary with word starts crosses from a word into the following space, so a text's
token count is the sum over its words, each with the spaces before it. One pass counts words in every task and merges
bounded summaries; the most frequent words go, with their token counts, into a table that every worker gets. All
other words are encoded where they occur and remembered there. Words are never shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

FREQUENT = 65_536
REMEMBERED = 500_000
FAN_IN = 64
_WORD = re.compile(" *[^ ]+| +")


def words_of(text: str) -> list[str]:
    """The text's words with all but one of the spaces before each; trailing spaces form a last word."""
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ")
    return [w[1:] if w.strip(" ") else w for w in _WORD.findall(" " + text)]


class WordLengths(dict):
    """Tokens of each word: the frequent ones are given, others are encoded once and remembered up to a limit."""

    def __init__(self, model: SentencePieceProcessor, frequent: dict[str, int], remembered: int = REMEMBERED):
        super().__init__(frequent)
        self.model, self.frequent, self.most = model, frequent, len(frequent) + remembered

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(self.frequent)
        # A word of spaces only stands at the end of a text, after another word.
        n = (len(self.model.encode("a" + word, num_threads=1)) - len(self.model.encode("a", num_threads=1))
             if word and not word.strip(" ") else len(self.model.encode(word, num_threads=1)))
        self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if "▁" in text or not text.strip(" "):  # the sign that stands for a space in pieces
            return len(self.model.encode(text, num_threads=1))
        return sum(map(self.__getitem__, words_of(text)))


def check_pieces(model: SentencePieceProcessor) -> None:
    """Raises unless counting by words is exact for this vocabulary."""
    if any("▁" in p.lstrip("▁") for p in map(model.id_to_piece, range(model.get_piece_size()))):
        raise ValueError("pieces of this model cross word boundaries")


def _thin(counts: Counter, most: int) -> Counter:
    return counts if len(counts) <= 2 * most else Counter(dict(counts.most_common(most)))


def frequent_words(docs: DataFrame, text: str, most: int = FREQUENT) -> list[str]:
    """About the most frequent words of all texts. A task's summary holds at most `most` words, and summaries merge in
    a tree, so no task sees more than FAN_IN of them. Which words are chosen affects speed only.
    """
    def summary(counts: Counter) -> pd.DataFrame:
        top = [x for x in counts.most_common(most) if x[1] > 1]
        return pd.DataFrame({"words": [[w for w, _ in top]], "counts": [[n for _, n in top]]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for t in batch["text"]:
                counts.update(words_of(t))
                counts = _thin(counts, 4 * most)
        yield summary(counts)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        counts: Counter = Counter()
        for words, n in zip(parts["words"], parts["counts"], strict=True):
            for w, k in zip(words, n, strict=True):
                counts[w] += int(k)
            counts = _thin(counts, 4 * most)
        return summary(counts)

    schema = "words array<string>, counts array<bigint>"
    source = docs.select(F.col(text).alias("text")).filter("text IS NOT NULL")
    parts, summaries = source.rdd.getNumPartitions(), source.mapInPandas(count, schema)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        lane = F.pmod(F.spark_partition_id(), F.lit(parts))
        summaries = (summaries.withColumn("lane", lane).groupBy("lane")
                     .applyInPandas(lambda pdf: merge(pdf), schema))
    return [w for row in summaries.collect() for w in row["words"]]


def count_tokens(docs: DataFrame, model_path: str | None = None, text: str = "text", into: str = "n_tokens",
                 frequent: int = FREQUENT) -> DataFrame:
    """All columns of the documents and the token count of each text, without added special tokens; 0 for null.

    model_path names a .model file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR. It is read once, on
    the driver, and sent to the workers.
    """
    spark = docs.sparkSession
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        proto = f.read()
    model = SentencePieceProcessor(model_proto=proto)
    check_pieces(model)
    lengths = WordLengths(model, {})
    table = {w: lengths[w] for w in frequent_words(docs, text, frequent)}
    shared = spark.sparkContext.broadcast((proto, table))

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held, known = shared.value
        words = WordLengths(SentencePieceProcessor(model_proto=held), known)
        for batch in batches:
            yield pd.Series([words.count(t or "") for t in batch], dtype="int64")

    return docs.withColumn(into, tokens(F.col(text)))


def token_report(docs: DataFrame, limit: int = 4096) -> DataFrame:
    """doc_id, UTF-8 bytes and tokens of every document, and whether it has more tokens than the limit."""
    counted = count_tokens(docs.select("doc_id", "text"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
