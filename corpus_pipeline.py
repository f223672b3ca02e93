"""From crawled documents to packed training sequences.

Documents of low quality go, one of each group of near duplicates stays, personal data is replaced by its kind, the
sources are mixed to their weights, and the result is packed into sequences. Each stage is written as Parquet and
read by the next, so a failed run can go on from the last stage that ended.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dnslens.llm import mixing, near_duplicates, packing, pii, quality
from dnslens.session import scratch_path
from dnslens.sources.store import fs_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_per_class(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.redact(docs, pii.fit_proposals(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def _finished(spark: SparkSession, folder: str, number: int) -> str | None:
    """Where a stage's whole result lies, if an earlier run got that far."""
    fs, pattern = fs_path(spark, f"{folder}/{number}-*/_SUCCESS")
    found = sorted(str(status.getPath().getParent().toString()) for status in fs.globStatus(pattern) or [])
    return found[0] if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents; each one's result is written to `folder`, by default a new one in the shared
    checkpoint folder. A run with the folder of a failed one goes on after the last stage that ended there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = folder or scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = _finished(spark, folder, number)
        if path is None:
            path = f"{folder}/{number}-{uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
