"""Jobs that run again on a standing warehouse lose nothing and double nothing, with
expected rows written by hand."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tierline.functions.dates import normalize_timestamp_text, partition_key
from tierline.plans import analysis, departments, profiles
from tierline.plans.workspace import Workspace
from tierline.sources.delimited import parse_delimited_lines
from tierline.streaming import sinks


def _same(spark, job, folder, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_odd_lines_in_the_supplier_totals(spark, tmp_path):
    # Made-up lines: a repeated one, missing keys and prices, and texts that are no valid dates.
    lines = [
        (1, 1, 7, "10.00", "0.10", "R", "1998-03-04", "1998-03-01", "1998-03-02"),
        (1, 1, 7, "10.00", "0.10", "R", "1998-03-04", "1998-03-01", "1998-03-02"),
        (1, 2, 7, None, "0.10", None, "1998-03-31 23:59:59", "1998-03-01", "1998-03-01 10:00:00"),
        (2, 1, 7, None, "0.00", "r", "1998-02-30", None, "1998-03-02"),
        (2, 2, None, "5.00", "0.00", "R", None, "1998-03-01", "soon"),
        (3, 1, None, "5.00", None, "", "", "1998-03-01", "1998-04-01"),
    ]
    names = "orderkey long, linenumber int, suppkey long, price string, off string, returnflag string, shipdate string, commitdate string, receiptdate string"
    rows = spark.createDataFrame(lines, names).selectExpr("*", "cast(price AS decimal(18,2)) AS extendedprice", "cast(off AS decimal(18,2)) AS discount")
    for name, some in {"all": rows, "none": rows.limit(0)}.items():
        some.write.parquet(f"{tmp_path}/{name}/src_lineitem.parquet")
    got = {tuple(r) for r in analysis.supplier_monthly_performance(spark, f"{tmp_path}/all").collect()}
    assert got == {(7, 199803, 2, Decimal("9.0000"), 1, 1), (7, None, 1, None, 0, 0), (None, None, 2, Decimal("5.0000"), 1, 1)}
    assert analysis.supplier_monthly_performance(spark, f"{tmp_path}/none").isEmpty()


def test_a_quote_in_a_parameter_is_a_value(spark, sf0001):
    assert analysis.region_load(spark, sf0001, region="O'Hara").count() == 0


def test_line_breaks_at_the_end_make_text_invalid(spark):
    # Deliberately corrupted values, made up for the test.
    rows = spark.createDataFrame([("1998-03-04",), ("1998-03-04\n",), ("1998-03-04\r",), ("1998-03-04\r\r",)], "d string")
    assert [r[0] for r in rows.select(partition_key("d")).collect()] == ["19980304", None, None, None]
    assert [r[0] for r in rows.select(normalize_timestamp_text("d")).collect()] == ["1998-03-04 00:00:00", None, None, None]
    lines = spark.createDataFrame([("1\tX\tY\r",), ("2\tX\tY\r\r",), ("3\r\tX\tY",)], "line string")
    good, bad = parse_delimited_lines(lines, ["deptno", "dname", "loc"], int_fields=("deptno",))
    assert {(r.deptno, r["loc"]) for r in good.collect()} == {(1, "Y"), (2, "Y\r")} and bad.count() == 1


def test_second_merge_and_second_department_load(spark, sf0001, tmp_path):
    ws = Workspace.create(spark, "test")
    before = profiles.upsert_changes(spark, sf0001, ws).count()
    for name in ("src_changes", "ods_changes"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.where("id % 2 = 0").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert profiles.upsert_changes(spark, str(tmp_path), ws).count() == before
    once = departments.department_files(spark, sf0001, ws).count()
    assert departments.department_files(spark, sf0001, ws).count() == once


def test_replay_after_a_stop_rebuilds_the_snapshot(spark):
    ws = Workspace.create(spark, "test")
    path = ws.path("report")
    rows = spark.createDataFrame([(1, 5), (2, 7)], "k long, v long")
    write = sinks.latest_by_key_sink(spark, path, rows.schema, ["k"], compact_every=2)
    write(rows.where("k = 1"), 0)
    write(rows.where("k = 2"), 1)
    snapshot = os.path.join(sinks._snapshots(path), f"{sinks.SNAPSHOT_COLUMN}=1")
    rows.where(F.lit(False)).write.mode("overwrite").parquet(snapshot)  # as a stop while rewriting leaves it
    write(rows.where("k = 2"), 1)
    assert {tuple(r) for r in sinks.read_latest(spark, path, rows.schema, ["k"]).collect()} == {(1, 5), (2, 7)}
