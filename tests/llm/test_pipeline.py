"""The corpus pipeline on made-up documents."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for name, step in corpus_pipeline.STAGES:
        made = step(spark, docs, small_dir)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert made.schema.names == docs.schema.names
        docs = corpus_pipeline.stage(made, "test-corpus")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] >= counts[4] == counts[5] > counts[0] / 2
    assert docs.where("not restored").count() == 0


def test_empty_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, small_dir), "empty-corpus")
    assert docs.count() == 0
