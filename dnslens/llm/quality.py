"""A quality score for documents, learned from trusted good ones and unlabelled text.

Positive-unlabelled learning: bad examples are never named. The risk of taking bad text for good is estimated from
web text whose labels are hidden, less the share of good text that it must hold (the class prior), and is kept from turning negative,
which would be overfitting. Features are the shapes of words and of neighbouring words, so nothing depends on the
language or the vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnslens.llm.columns import put_back, set_aside

SHAPES = 256
# Most labelled documents that the fit looks at: trusted good ones, and ones whose labels it does not see.
GOOD_ROWS, UNLABELLED_ROWS = 4_000, 8_000


class _Kinds(dict):
    """The kind of each character, as str.translate looks it up."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = ("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit()
                             else "b" if c.isalpha() else c)
        return kind


_KINDS, _RUN = _Kinds(), re.compile(r"(.)\1+", re.DOTALL)


def word_shape(word: str) -> str:
    """Each run of small letters, capitals, digits or one other character becomes one character: Abc12!! is Aa0!."""
    return _RUN.sub(r"\1", word.translate(_KINDS))


class ShapeNumbers(dict):
    """A number below SHAPES for the shape of each word; forgets all words when it holds too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word_shape(word)) % SHAPES
        return value


def features(text: str | None, shapes: ShapeNumbers) -> np.ndarray:
    """Shares of word shapes and of pairs of neighbouring shapes, the share of repeated words, and the length."""
    words = (text or "").split()
    out = np.zeros(2 * SHAPES + 3, "float32")
    out[-1] = 1
    if not words:
        return out
    s = np.fromiter(map(shapes.__getitem__, words), "int64", len(words))
    out[:SHAPES] = np.sqrt(np.bincount(s, minlength=SHAPES) / len(s))
    if len(s) > 1:
        pair = (s[:-1] * 31 + s[1:] * 17) % SHAPES
        out[SHAPES:2 * SHAPES] = np.sqrt(np.bincount(pair, minlength=SHAPES) / len(pair))
        out[-3] = sum(map(str.__eq__, words, words[1:])) / len(pair) * 4
    out[-2] = np.log1p(len(words)) / 10
    return out


def fit_unbiased(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
                 decay: float = 4e-4) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative unbiased risk, by Adam on all rows."""
    good, unlabelled = good.astype("float64"), unlabelled.astype("float64")
    w = np.zeros(good.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        pg, pu = 1 / (1 + np.exp(-good @ w)), 1 / (1 + np.exp(-unlabelled @ w))
        as_good = prior * (good.T @ (pg - 1)) / len(good)
        as_bad = unlabelled.T @ pu / len(unlabelled) - prior * (good.T @ pg) / len(good)
        bad_risk = -np.log1p(-np.minimum(pu, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(pg, 1 - 1e-12)).mean()
        # A negative risk is taken back instead of lowered further.
        g = (as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return w


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def scores(self, texts: pd.Series, shapes: ShapeNumbers) -> np.ndarray:
        x = np.stack([features(t, shapes) for t in texts]) if len(texts) else np.empty((0, len(self.weights)))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -500, 500)))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, good_rows: int = GOOD_ROWS,
                unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """Learns from labelled documents outside the held-out fifth: at most good_rows with quality 1, and unlabelled_rows of
    any quality, whose labels are hidden.

    Both samples are picked by hash. The class prior is the share of quality 1 among the rows that the second one is drawn from.
    Without labelled texts every score is 0.5.
    """
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    prior = known.agg(F.avg("quality")).first()[0]
    order = F.xxhash64("doc_id", F.lit(7))
    good = known.filter("quality = 1").orderBy(order).limit(good_rows)
    hidden = known.orderBy(order).limit(unlabelled_rows)
    picked = good.select("doc_id", F.lit(True).alias("good")).union(hidden.select("doc_id", F.lit(False)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes = ShapeNumbers()
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "x": [features(t, shapes).tobytes() for t in batch["text"]]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bool, list[bytes]] = {True: [], False: []}
        for batch in batches:
            for good, x in zip(batch["good"], batch["x"], strict=True):
                found[good].append(x)
        good_x, all_x = (np.frombuffer(b"".join(sorted(found.pop(g))), "float32").reshape(-1, width) for g in (True, False))
        if len(good_x) and len(all_x):
            yield pd.DataFrame({"weights": [fit_unbiased(good_x, all_x, prior).tobytes()]})

    width = 2 * SHAPES + 3
    described = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").filter("text IS NOT NULL")
                 .select("good", "text").mapInPandas(describe, "good boolean, x binary"))
    # The samples are bounded, so one task fits the model, and only its weights reach the driver.
    fitted = described.repartition(1).mapInPandas(fit, "weights binary").first()
    return QualityModel(np.frombuffer(fitted["weights"], "float64") if fitted else np.zeros(width))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "score", text: str = "text") -> DataFrame:
    """All columns of the documents and a score from 0 to 1, higher for better text. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = ShapeNumbers()
        for batch in batches:
            yield pd.Series(shared.value.scores(batch, shapes), dtype="float64")

    return docs.withColumn(into, score(F.col(text)))


def quality_report(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the score `least` on) of every document."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least `least`; a null text scores as an empty one."""
    scored = score_quality(set_aside(docs, "text"), fit_quality(docs, labels))
    return put_back(scored.filter(F.col("score") >= least), docs.columns, "text")
