import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.dtypes == docs.dtypes, name


def test_run_packs_only_what_the_stages_keep(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_a_stopped_run_goes_on(spark, sf_small, tmp_path, monkeypatch):
    calls = []

    def stage(name, fails=False):
        def run(spark, docs, sf_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped for the test")
            return docs.limit(5)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True), stage("c")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf_small, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    assert corpus_pipeline.run(spark, sf_small, str(tmp_path)).count() == 5
    assert calls == ["a", "b", "b", "c"]


def test_columns_may_have_any_name(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    names = ["pii", "pii_text", "pii_rules", "pii_proposed", "quality_score", "score", "row", "kept_id", "kept_key", "this_key", "n"]
    more = docs.select("*", *(F.lit(f"own {n}").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found, plain = stage(spark, more, sf_small), stage(spark, docs, sf_small)
        assert found.columns == more.columns, name
        assert all(r[n] == f"own {n}" for r in found.collect() for n in names), name
        assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, plain.collect())), name
