"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tierline.llm import counts

# Made-up fragments: contractions, letters of many scripts, marks and special strings.
PARTS = ["'s", "'re", "'", "l", "LL", "é", "é", "ΑΣ", "<|endoftext|>", "<|startoftext|>", " ", "\n", "\x1c", "\xa0", "9", "½", "!!", "the", "ing", "😀", "中", "ß", "İ", "\0", "aaaa", "zq"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_counts_equal_those_of_the_library(spark, sf0001, tokenizer_file, monkeypatch):
    monkeypatch.setattr(counts, "TRANSITIONS", 1 << 12)  # so that states are dropped on the way
    rng = random.Random(7)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(500)]
    texts += ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(1, 40))) for _ in range(500)]
    texts += [None, "", "a" * 3000, "ab" * 500, "".join(rng.choices("etaoinshr", k=30_000)), "word " * 50_000]
    texts += texts[:3]
    rows = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.count_tokens(rows, tokenizer_file).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for k, text in enumerate(texts):
        text = text or ""
        assert got[k] == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), (k, text[:60])
    assert counts.count_tokens(rows.limit(0), tokenizer_file).count() == 0


def test_chunks_of_any_length_agree(monkeypatch):
    rng = random.Random(2)
    import numpy as np

    kinds = np.array(rng.choices(range(6), k=1000), np.uint8)
    found = []
    for chunk in (1, 7, 64, 2000):
        monkeypatch.setattr(counts, "CHUNK", chunk)
        found.append(counts.pretoken_starts(kinds).tolist())
    assert found[0] == found[1] == found[2] == found[3]
