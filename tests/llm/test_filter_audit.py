"""The filter audit equals plain SQL, also on odd and made-up rows."""

from __future__ import annotations

import os

from tests.compare import assert_same_rows
from tierline.llm import audit


def test_audit_of_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(audit.document_filter_audit(spark, folder), folder, audit.FILTER_INTERACTIONS_SQL)


def test_audit_of_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "HOT_SHARE", 0.2)  # so that one text is hot
    long = " ".join(f"w{k}" for k in range(60))
    texts = [long] * 40 + [None, "", "  ", long.upper(), long + " #", "a " * 60, "a\x1cb", "x\x0by", "É" * 30 + "EE", long + " " * 9, "z" * 200_000]
    docs = [(k, text, None if k % 3 == 0 else "web", 1) for k, text in enumerate(texts)] + [(5, long, "web", 1), (5, long, "web", 1), (0, "", "web", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, failed int").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 60, 3)] + [(1000, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    sql = audit.FILTER_INTERACTIONS_SQL
    for table in ("documents", "labels"):
        sql = sql.replace(f" {table} ", f" '{tmp_path / table}.parquet/*.parquet' ").replace(f"FROM {table}\n", f"FROM '{tmp_path / table}.parquet/*.parquet'\n")
    assert assert_same_rows(audit.document_filter_audit(spark, str(tmp_path)), os.devnull, sql.replace("USING (doc_id)", "l ON l.doc_id = marked.doc_id")) == 2 * 120 * 5


def test_audit_of_no_documents(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    assert audit.filter_interactions(docs.limit(0), labels).count() == 0
    assert audit.filter_interactions(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
