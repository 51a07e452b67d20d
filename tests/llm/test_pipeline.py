"""The corpus pipeline over a small corpus: what each stage keeps, and the packed result."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tierline.llm.tables import load


def test_stages_keep_the_right_documents(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = load(spark, sf0001, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf0001).checkpoint()
        assert kept.columns == docs.columns
        assert kept.join(before, "doc_id", "left_anti").isEmpty() and not kept.isEmpty()
    texts = [r.text for r in kept.select("text").collect()]
    assert len(texts) == len(set(texts)) and None not in texts
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
