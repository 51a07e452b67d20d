"""Rows that share a doc_id, vectors of mixed lengths and unusual column names.  All texts,
credentials and dates here are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tierline.llm import exact, lines, near, pii, topk

NAMES = "doc_id long, text string, `a.b` int, row_key long, gone int"


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    rng = random.Random(1)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    rows, expected = [], set()
    for k in range(20):
        text, other = fresh(200), fresh(50)
        rows += [(k, text, k, k, 0), (100 + k, text + " " + fresh(3), k, k, 0), (100 + k, other, k, k, 0)]
        expected |= {(k, text), (100 + k, other)}
    rows += [(7, None, 0, 0, 0), (None, rows[0][1] + " more", 0, 0, 0), (None, "alone here", 0, 0, 0)]
    expected |= {(7, None), (None, "alone here")}
    left = near.without_near_duplicates(spark.createDataFrame(rows, NAMES))
    assert left.columns == ["doc_id", "text", "a.b", "row_key", "gone"]
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_unusual_column_names_stay(spark):
    rows = spark.createDataFrame([(1, "a\nb\nc\nd", 5, 6, 7), (2, "a\nb\nc\nx 1.2.3.4", 5, 6, 7)], NAMES)
    for out in (exact.without_duplicates(rows), pii.pseudonymize(rows, b"k").drop("pii"), lines.remove_repeated_lines(rows).drop("removed_lines")):
        assert out.columns == rows.columns and {(r[2], r[3], r[4]) for r in out.collect()} == {(5, 6, 7)}


def brute_force_lines(texts: list[tuple]) -> dict:
    """The lines left of each (doc_id, text), found by comparing all windows."""
    seen, left = set(), {}
    for doc_id, text in sorted({t for t in texts if t[1] is not None}, key=lambda t: (t[0], t[1])):
        own = text.split("\n")
        gone = set()
        for i in range(len(own) - 2):
            window = tuple(own[i : i + 3])
            if "".join(window).strip():
                gone |= {i, i + 1, i + 2} if window in seen else set()
                seen.add(window)
        left[doc_id, text] = "\n".join(line for i, line in enumerate(own) if i not in gone) if gone else text
    return left


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    texts = [(k, "\n".join(rng.choices(["a", "b", "c", "", "\r", " \t"], k=rng.randint(1, 12)))) for k in range(80)]
    rows = spark.createDataFrame([*texts, *texts[:5], (500, None), (500, "z\ny\nx\nw"), (500, "q")], "doc_id long, text string")
    expected = brute_force_lines(texts)
    got = [(r.doc_id, r.text) for r in lines.remove_repeated_lines(rows).collect()]
    assert len(got) == 88 and {(500, None), (500, "z\ny\nx\nw"), (500, "q")} <= set(got)
    assert sorted(t for t in got if t[0] < 500) == sorted([(k, expected[k, t]) for k, t in [*texts, *texts[:5]]])


def test_one_vector_of_another_length_changes_nothing(spark):
    rows = [(k, [k % 7, 1]) for k in range(40)]
    search = lambda rows: sorted(tuple(r) for r in topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0, 3).collect())
    plain = search(rows)
    assert len(plain) == 12 and all(search([*rows, (k, [1, 2, 3])]) == plain for k in (-1, 50, 61, 70))


@pytest.mark.parametrize(
    "text, value",
    [("on 12/31/1999.", "12/31/1999"), ("at 1998-03-04T10:00:00Z", "1998-03-04"), ("Password=hunter22!", "hunter22"), ("API_KEY=ab12cd34ef", "ab12cd34ef"), ("password: swordfish9", "swordfish9"), ('"secret": "zx81qw99"', "zx81qw99")],
)
def test_common_forms_of_private_data_are_hidden(text, value):
    new, found = pii.Pseudonyms(b"test key").replace(text)
    assert value not in new and len(new) == len(text) and len(found) == 1


@pytest.mark.parametrize("text", ["The token: a sign of thanks.", "The secret: patience", "password and token", "ratio 3:4", "it is 10:30 now"])
def test_plain_prose_stays(text):
    assert pii.Pseudonyms(b"test key").replace(text) == (text, [])


def test_equal_texts_match_brute_force(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    groups: dict[str, list[int]] = {}
    for r in docs.select("doc_id", "text").collect():
        text = r.text or ""
        for space in "\t\n\x0b\x0c\r":
            text = text.replace(space, " ")
        while "  " in text:
            text = text.replace("  ", " ")
        groups.setdefault(text, []).append(r.doc_id)
    expected = sorted((doc_id, min(ids), len(ids), doc_id == min(ids)) for ids in groups.values() for doc_id in ids)
    assert sorted(tuple(r)[:4] for r in exact.duplicate_report(docs).collect()) == expected
