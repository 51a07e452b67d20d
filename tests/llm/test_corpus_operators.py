"""Deduplication, similarity and search, checked by brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import exact, fuse, lines, near, topk


def test_filters_never_miss_a_key():
    for n in (0, 1, 5, 3000):
        keys = np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n)
        table = fuse.build(np.concatenate([keys, keys]))
        assert fuse.contains(table, keys).all() and fuse.contains(table, np.arange(20_000)).mean() < 0.01


def test_equal_texts(spark):
    texts = ["a b", "a \t\nb", None, "", "a b ", "A b", "a b", "z" * 100_000]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, digest int")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.duplicate_report(rows).collect()}
    assert got == {0: (0, 3, True), 1: (0, 3, False), 6: (0, 3, False), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 1, True), 5: (5, 1, True), 7: (7, 1, True)}
    assert exact.duplicate_report(rows.limit(0)).count() == 0
    assert sorted(r.doc_id for r in exact.without_duplicates(rows).collect()) == [0, 2, 4, 5, 7]


def test_equal_texts_in_repeated_rows_and_rows_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(exact, "FILTER_KEYS", 2)  # several filters, each asked by several tasks
    texts = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "a"), (None, "c"), (None, "c")] + [(k, f"text {k // 2}") for k in range(10, 50)]
    rows = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(texts)], "doc_id long, text string, kept long")
    report = exact.duplicate_report(rows).collect()
    assert len(report) == len(texts) and {(r.keep_id, r.group_size) for r in report if r.doc_id is None} == {(1, 3), (None, 2)}
    left = exact.without_duplicates(rows)
    assert left.columns == rows.columns
    expected = {(1, "a"), (1, "b"), (None, "c")} | {(k, f"text {k // 2}") for k in range(10, 50, 2)}
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.fixture(scope="module")
def near_texts():
    """Families of altered copies, texts that share a long passage, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = [None, "", " ", "one two", "one two", "ONE two"]
    for size in (2, 5, 150):
        base = [word() for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(200)] = word()
            texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(60))
    return texts + [passage + " " + " ".join(word() for _ in range(60)) for _ in range(150)]


def test_near_duplicate_classes_match_brute_force(spark, near_texts):
    rows = spark.createDataFrame(list(enumerate(near_texts)), "doc_id long, text string")
    sets = []
    for text in near_texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    owner = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((owner[i], owner[j]))
                owner = [low if o == high else o for o in owner]
    got = {r.doc_id: r.class_id for r in near.near_duplicates(rows).collect()}
    assert len(got) == len(sets) and sum(got[i] == owner[i] for i in got) >= 0.99 * len(got)
    assert near.near_duplicates(rows.limit(0)).count() == 0


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    # Made-up texts: all share a passage and are just below the threshold, but for pairs that
    # share a little more.
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    passage, texts = fresh(204), []
    for _ in range(30):
        more = fresh(8)
        texts += [f"{passage} {more} {fresh(20)}" for _ in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near.near_duplicates(rows).collect()}
    assert got == {i: i - i % 2 for i in range(60)}


def test_many_near_duplicates_of_one_text_that_differ_from_each_other(spark, monkeypatch):
    monkeypatch.setattr(near, "PART", 8)  # so that this many texts make many parts
    # Made-up texts: each copy has other words changed, so it is close to the original only.
    rng = random.Random(6)
    original = [f"w{rng.randrange(10**9)}" for _ in range(800)]
    texts = []
    for _ in range(500):
        copy = list(original)
        for i in rng.sample(range(800), 12):
            copy[i] = f"w{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    texts[300] = " ".join(original)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The join aims at a recall of 99%.
    assert near.near_duplicates(rows).where("class_id != 0").count() <= (1 - near.RECALL) * len(texts)


def test_every_similar_text_counts_as_a_link(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 16)  # so that the largest class has several blocks
    # Made-up texts: copies with a few other words, one of them repeated and once in capitals.
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts = []
    for size in (1, 2, 6, 80):
        original = fresh(200)
        for _ in range(size):
            copy = list(original)
            for i in rng.sample(range(200), rng.randrange(5)):
                copy[i] = fresh(1)[0]
            texts.append(" ".join(copy))
    texts += [texts[5], texts[5].upper(), "one two", None, ""]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    expected = {i: len({t for t, b in zip(texts, sets) if a and b and t != texts[i] and similar(a, b)}) for i, a in enumerate(sets)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.links for r in near.near_duplicates(rows).collect()} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 100L, 101L"))
    got = {r.set_id: r.class_id for r in near.components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "k\nk\nk\nk\nk", "\n\n\n\n", "c\na\nb"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, removed_lines int")
    got = {r.doc_id: (r.text, [tuple(x) for x in r.removed_lines]) for r in lines.remove_repeated_lines(rows).collect()}
    assert got == {0: (texts[0], []), 1: ("x\ny", [(1, 4)]), 2: (texts[2], []), 3: (None, []), 4: ("k", [(1, 4)]), 5: (texts[5], []), 6: (texts[6], [])}
    assert lines.remove_repeated_lines(rows.limit(0)).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SAMPLE", 20)  # most vectors are then found by the trees
    monkeypatch.setattr(topk, "BLOCK", 150)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (600, 6))
    vectors[200:400] = vectors[7]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(50, vectors[50].tolist()), (1000, None), (1001, []), (1002, [1, None, 2, 3, 4, 5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in topk.top_k(df, F.col("vec_id") % 50 == 0, 5).collect())
    expected = []
    for q in range(0, 600, 50):
        scores = vectors @ vectors[q]
        found = [(-int(s), i) for i, s in enumerate(scores) if i != q]
        best = sorted(found + [x for x in found if x[1] == 50])[:5]  # the repeated row
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == expected
    assert topk.top_k(df.limit(0), F.col("vec_id") % 50 == 0, 5).count() == 0
