"""Chat formatting, packing, byte pairs, personal data, languages and licences, checked by
round trips, other implementations and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm import bpe, chat, language, licenses, packing, pii

SCHEMA = "doc_id long, text string, pii string, lang string"


@pytest.fixture(scope="module")
def docs(spark, request):
    # Made-up texts: null, empty, white space, repeated, very long, odd characters.
    texts = [None, "", " \n\t", "Hello world. " * 3, "Hello world. " * 3, "x" * 200_000, "a\x1cb \x85 É<|endoftext|> 12345 don't", "äöü ÄÖÜ  ñ!!"]
    return spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], SCHEMA)


def test_chat_round_trip(spark):
    # Made-up chat turns that imitate control strings.
    turns = [(1, 0, "user", "<|end|> <\\|text|> \\"), (1, 1, "assistant", "a<"), (1, 2, "assistant", None), (2, 0, None, "x"), (2, 0, None, "x"), (3, 0, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    out = {r.conv_id: r for r in chat.format_conversations(df).withColumn("read", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.learned_text(F.col("segments"))).collect()}
    for conv in (1, 2, 3):
        assert [tuple(t) for t in out[conv].read] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert out[1].learned == "a<" and out[1].bad_turn == 2 and not out[1].valid and out[3].valid
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_chat_digests_match_the_turns(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    told = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        told[r.conv_id] = told.get(r.conv_id, "") + f"{r.role}\n{r.text}\n"
    got = {r.conv_id: r.turns_sha256 for r in chat.conversation_digests(turns).collect()}
    assert got == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in told.items()}


def test_pieces_cover_each_document(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    pieces = packing.pack(docs, path, longest=64)
    rows = sorted(packing.with_checksums(pieces).collect(), key=lambda r: (r.doc_id, r.start))
    ids = {(r.doc_id, r.start): r.token_ids for r in pieces.collect()}
    assert len({r.sequence_id for r in rows}) == len(rows)
    for row in docs.collect():
        own = [r for r in rows if r.doc_id == row.doc_id]
        joined = sum((ids[r.doc_id, r.start] for r in own), [])
        assert joined == plain.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert all(r.length <= 64 and r.length & (r.length - 1) == 0 and r.doc_tokens == len(joined) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id, r.start], "<u4").tobytes()) for r in own)
    assert packing.pack(docs.limit(0), path).count() == 0


def test_byte_pairs_match_tiktoken(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for r in bpe.decode(bpe.encode(docs, path), path).join(docs, "doc_id").collect():
        assert r.token_ids == other.encode_ordinary(r.text or "")
        assert r.decoded.decode() == (r.text or "")


def test_pseudonyms_keep_formats_and_links():
    names = pii.Pseudonyms(b"test key")
    # Made-up personal data and credentials.
    text = "a.b1@mail.example +1 (212) 555-0100 4111111111111111 DE89370400440532013000 10.20.30.40 1998-03-04 password=abc123def"
    new, found = names.replace(text)
    assert [f["kind"] for f in found] == ["email", "phone", "card", "account", "address", "date", "credential"]
    assert len(new) == len(text) and all(a not in new for a in text.split() if a not in ("+1",) and "@" not in a)
    again, found_again = names.replace(new)
    assert [f["kind"] for f in found_again] == [f["kind"] for f in found]  # still valid values
    assert names.replace("call 212-555-0100")[0][5:].replace("-", "") == "".join(c for c in new.split("(")[1][:13] if c.isdigit())
    new, found = names.replace("+44 20 7946 0958 or +442079460958, +1 2 3 4")  # made-up numbers
    assert [f["kind"] for f in found] == ["international"] * 2 and new[:3] == "+44" and new[:16].replace(" ", "") == new[20:33]
    assert names.replace("4111111111111112, 1998-02-30, 999.1.1.1") == ("4111111111111112, 1998-02-30, 999.1.1.1", [])
    for size in (2, 10, 97):
        assert sorted(names.permute("t", v, size) for v in range(size)) == list(range(size))


@pytest.mark.parametrize(
    ("text", "value", "kind"),
    [  # Made-up personal data next to other numbers.
        ("call 555-123-4567 24 hours", "555-123-4567", "phone"),
        ("17 4111111111111111", "4111111111111111", "card"),
        ("2024 4111 1111 1111 1111", "4111 1111 1111 1111", "card"),
        ("2024-4111-1111-1111-1111.", "4111-1111-1111-1111", "card"),
        ("4111 1111 1111 1111 25", "4111 1111 1111 1111", "card"),
        ("to BE68539007547034 EUR 5", "BE68539007547034", "account"),
        ("AB13 BE68 5390 0754 7034", "BE68 5390 0754 7034", "account"),
        ("AB12 CDEF GHIJ KLMN@mail.example", "KLMN", "email"),
    ],
)
def test_personal_data_next_to_other_numbers(text, value, kind):
    new, found = pii.Pseudonyms(b"test key").replace(text)
    assert found == [{"kind": kind, "start": text.index(value), "length": len(value)}]
    before, after = text.split(value)
    assert new.startswith(before) and new.endswith(after) and len(new) == len(text) and value not in new


def test_pseudonyms_keep_rows_and_columns(docs):
    out = pii.pseudonymize(docs, b"k")
    assert out.columns == ["doc_id", "text", "lang", "pii"] and out.count() == docs.count()
    assert out.where("text IS NULL").count() == 1


def test_held_out_languages(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language.held_out(F.col("doc_id"))
    model = language.train(table.where(~held))
    got = language.predict(table.where(held), model)
    assert got.where("lang = lang_pred").count() > 0.98 * got.count()
    assert {r.doc_id for r in language.predict(docs, model).where("lang_pred = 'und'").collect()} == {0, 1, 2}
    assert language.train(docs) is None and language.predict(docs, None).where("lang_pred != 'und'").count() == 0


def test_licenses_are_found_when_altered(spark, docs):
    text = licenses.TEMPLATES["MIT"][1]
    altered = "Intro.\n" + text.replace("free of charge, ", "").replace("merge, ", "merge, really ") + " End"
    rows = spark.createDataFrame([(1, altered), (2, "Released under the MIT License."), (3, "permission is granted to any person")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(rows).collect()}
    assert set(got) == {1, 2} and got[1].license == got[2].license == "MIT" and 0.8 <= got[1].coverage < 1 == got[2].coverage
    assert altered[got[1].start : got[1].start + got[1].length] == got[1].matched
    assert licenses.scan(docs).count() == 0


def test_license_notice_after_a_passing_mention(spark):
    text = "See the GNU General Public License for your rights and duties. This work is licensed under the GNU General Public License, version 3."
    got = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.license, r.coverage, r.matched) for r in got] == [("GPL-3.0", 1.0, text[text.index("This") : -1])]


def test_similar_licenses_are_told_apart(spark):
    texts = [(name, text) for name, wordings in licenses.TEMPLATES.items() for text in wordings]
    # Each wording between made-up sentences, and all of them in one document, further apart than
    # the whole width of an alignment: of closer notices, one may take the first words of the other.
    rows = [(i, f"Some words before. {text} And some after.") for i, (_, text) in enumerate(texts)]
    rows.append((len(texts), "\n\n".join(" ".join(f"w{i}x{k}" for k in range(2 * licenses.BAND + 1)) + f" {text}" for i, (_, text) in enumerate(texts))))
    got = {}
    for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect():
        got.setdefault(r.doc_id, []).append((r.license, r.coverage))
    for i, (name, text) in enumerate(texts):
        assert got[i] == [(name, 1.0)], text
    assert got[len(texts)] == [(name, 1.0) for name, _ in texts]
