"""Jobs on standing tables: schema drift, erasure, date runs, database copies and text export."""

from __future__ import annotations

import itertools
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tierline import catalog
from tierline.plans import drift, erasure, export, rewrites, standing
from tierline.plans.workspace import Workspace
from tierline.sinks.lines import from_lines, to_lines

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_text_lines_round_trip(spark):
    # Made-up texts: every escape, runs of backslashes, NULL beside its mark, padding and odd line ends.
    texts = ["", " a ", None, "\\N", "\\", "\\\\n", "a\\\tb\\\\\n\r\\r\\", "\t\t", "Zoë 雪\x85\x0b", "\\t\\\\t"]
    rows = spark.createDataFrame([(i if i % 3 else None, t, texts[-i - 1]) for i, t in enumerate(texts)], "n bigint, `a.b` string, c string")
    lines = to_lines(rows)
    assert all(r.line.count("\t") == 2 and not set("\n\r") & set(r.line) for r in lines.collect())
    assert found(from_lines(lines, rows.schema)) == found(rows)


def test_every_short_run_of_escapes_round_trips(spark):
    # Made-up texts of the characters that escapes are built from.
    texts = ["".join(t) for n in range(6) for t in itertools.product("\\tb\t\n", repeat=n)]
    rows = spark.createDataFrame([(t, t[::-1]) for t in texts], "a string, b string")
    assert found(from_lines(to_lines(rows), rows.schema)) == found(rows)


def test_exported_files_hold_the_tables(spark, odd):
    assert_same_rows(export.export_tables_as_text(spark, odd), odd, export.EXPORT_TABLES_AS_TEXT_SQL)


def test_fingerprint_tells_swapped_nulls_and_repeats(spark):
    frames = [[("a", None)], [(None, "a")], [("a", None)] * 2, [("a", None)] * 3, []]
    assert len({export.fingerprint(spark.createDataFrame(f, "a string, b string")) for f in frames}) == len(frames)


def test_export_reads_the_table_once_and_still_compares(spark, tmp_path, monkeypatch):
    # Made-up rows, one of them repeated.
    spark.createDataFrame([(1, "a\tb"), (2, None), (2, None), (None, "")], "n int, t string").write.parquet(f"{tmp_path}/table")
    rows, files, fingerprint = spark.read.parquet(f"{tmp_path}/table"), [], export.fingerprint

    def recorded(compared):
        files.extend(compared.inputFiles())
        return fingerprint(compared)

    monkeypatch.setattr(export, "fingerprint", recorded)
    assert export.export_table(rows, f"{tmp_path}/text").count() == 4
    assert export.export_table(rows.where("n > 2"), f"{tmp_path}/none").isEmpty()
    assert files and not set(files) & set(rows.inputFiles())
    read = export.read_line_files
    monkeypatch.setattr(export, "read_line_files", lambda *place: read(*place).distinct())
    with pytest.raises(RuntimeError):
        export.export_table(rows, f"{tmp_path}/changed")


def drifting(spark):
    ws = Workspace.create(spark, "drift")
    rows = spark.createDataFrame([(1, Decimal("1.50"), "x", "20240101"), (2, None, "y", None)], "id int, amount decimal(6,2), old string, day string")
    catalog.create_table(spark, ws.table("t"), rows.schema, ["day"], options={"path": ws.path("lake/t")})
    rows.write.insertInto(ws.table("t"))
    return ws


def test_changed_source_lands_by_name(spark, monkeypatch):
    ws = drifting(spark)
    source = spark.createDataFrame([("n", Decimal("12345678.25"), 2**40)], "NOTE string, Amount decimal(12,2), ID bigint")
    finish = drift.finish_widening
    monkeypatch.setattr(drift, "finish_widening", lambda *_: None)  # the run stops between the two definitions
    with pytest.raises(Exception):
        drift.load_changed_source(spark, ws, "t", source, "day", "20240102")
    monkeypatch.setattr(drift, "finish_widening", finish)
    for _ in range(2):
        drift.load_changed_source(spark, ws, "t", source, "day", "20240102")
        table = spark.table(ws.table("t"))
        assert table.columns == ["id", "amount", "old", "note", "day"]
        assert found(table) == [(1, Decimal("1.50"), "x", None, "20240101"), (2**40, Decimal("12345678.25"), None, "n", "20240102"), (2, None, "y", None, None)]
    changes = found(spark.table(ws.table("schema_changes")).select("column_name", "change"))
    assert changes == [("amount", "widened"), ("id", "widened"), ("note", "gained"), ("old", "lost")]


def test_a_type_that_does_not_fit_stops_the_load(spark):
    ws = drifting(spark)
    before = found(spark.table(ws.table("t")))
    for ddl in ("id string, more int", "id int, ID int"):
        with pytest.raises(Exception):
            drift.load_changed_source(spark, ws, "t", spark.createDataFrame([], ddl), "day", "20240101")
        assert found(spark.table(ws.table("t"))) == before and len(spark.table(ws.table("t")).columns) == 4


def test_deleted_customers_are_forgotten(spark, sf0001):
    ws = Workspace.create(spark, "forget")
    raw, fact = ws.table("orders"), ws.table("fact_orders")
    assert_same_rows(erasure.forget_deleted_customers(spark, sf0001, ws=ws), sf0001, erasure.FORGET_DELETED_CUSTOMERS_SQL)
    keys = lambda table, key: found(spark.table(table).select("dealdate", F.col(key).try_cast("bigint"), "comment"))
    assert keys(raw, "custkey") == keys(fact, "cust_key")


def test_runs_of_two_dates(spark):
    ws = Workspace.create(spark, "days")
    orders = lambda *rows: spark.createDataFrame([(k, c, "O", Decimal(10), d, "1", "c", 0, "") for k, c, d in rows],
        "orderkey bigint, custkey bigint, orderstatus string, totalprice decimal(18,2), orderdate string, orderpriority string, clerk string, shippriority int, comment string")
    dims = {
        "customer": spark.createDataFrame([(1, "one", "", 5, "", Decimal(0), "", "")], "custkey bigint, name string, address string, nationkey int, phone string, acctbal decimal(18,2), mktsegment string, comment string"),
        "nation": spark.createDataFrame([(5, "N", 7, "")], "nationkey int, name string, regionkey int, comment string"),
        "region": spark.createDataFrame([(7, "R", "")], "regionkey int, name string, comment string"),
    }
    first = [(k, 1, f"1998-01-0{k}") for k in range(1, 6)]
    catalog.create_raw_table(spark, ws.table("orders"), orders().schema, "dealdate", all_strings=True)
    for run, rows in (("20240306", first), ("20240307", [*first, (6, 1, "1998-02-01"), (7, 9, "1998-01-01")]), ("20240306", first)):
        standing.load_date(spark, ws, run, orders(*rows), dims)
    assert found(standing.nation_report(spark, ws).select("nation_name", "year", "month", "totalorder")) == [("N", "1998", "01", 5), ("N", "1998", "02", 1), (None, "1998", "01", 1)]
    assert catalog.list_partition_values(spark, ws.table("orders"), "dealdate") == ["19980104", "19980105", "19980201"]
    assert catalog.list_partition_values(spark, ws.table("dim_customer"), "etldate") == ["20240306", "20240307"]
