"""Jobs that write tables: results against expected-result SQL, rerun safety, and hand-built
partition cases."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tierline import catalog
from tierline.plans import  maintenance, streams
from tierline.plans.workspace import Workspace
from tierline.sinks.partitions import write_dynamic, write_partition
from tierline.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
     maintenance.overwrite_one_partition, maintenance.overwrite_touched,
     ],
)
def test_rerun_gives_the_same_table(spark, sf0001, job):
    once = sorted(map(str, job(spark, sf0001, runs=1).collect()))
    twice = sorted(map(str, job(spark, sf0001, runs=2).collect()))
    assert once == twice


def _table(spark, ws, rows, name="t"):
    df = spark.createDataFrame(rows, "k string, p string")
    catalog.create_table(spark, ws.table(name), df.schema, ["p"])
    write_dynamic(df, ws.table(name), "append")
    return ws.table(name)


def test_static_overwrite_with_empty_input_empties_only_that_partition(spark):
    ws = Workspace.create(spark, "test")
    t = _table(spark, ws, [("a", "1"), ("b", "2")])
    write_partition(spark.createDataFrame([], "k string"), t, {"p": "1"}, "overwrite")
    assert [tuple(r) for r in spark.table(t).collect()] == [("b", "2")]


def test_dynamic_overwrite_replaces_only_touched_partitions(spark):
    ws = Workspace.create(spark, "test")
    t = _table(spark, ws, [("a", "A"), ("b", "B")])
    write_dynamic(spark.createDataFrame([("b2", "B"), ("c", "C")], "k string, p string"), t, "overwrite")
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [("a", "A"), ("b2", "B"), ("c", "C")]


@pytest.mark.parametrize("dated,dropped", [(0, 0), (3, 0), (4, 1)])
def test_retention_counts_only_digit_partitions(spark, dated, dropped):
    ws = Workspace.create(spark, "test")
    rows = [("x", f"2024010{i}") for i in range(1, dated + 1)] + [("n", None), ("j", "N/A")]
    t = _table(spark, ws, rows)
    gone = catalog.retain_latest(spark, t, "p", 3)
    assert len(gone) == dropped
    assert (dropped == 0) or gone == ["20240101"]
    left = {r.p for r in spark.table(t).collect()}
    assert None in left and "N/A" in left


def test_partition_values_round_trip_escaping(spark):
    ws = Workspace.create(spark, "test")
    values = ["a/b", "with space", "50%", "x+y", "q'uote", None, ""]
    t = _table(spark, ws, [("r", v) for v in values])
    got = [r.p for r in catalog.partitions_frame(spark, t, "p").collect()]
    assert sorted(got, key=str) == sorted(["a/b", "with space", "50%", "x+y", "q'uote", None], key=str)
    assert catalog.list_partition_values(spark, t, "p") == sorted(
        ["a/b", "with space", "50%", "x+y", "q'uote"]) + [None]


def test_streams_survive_batches_and_restarts(spark, sf001):
    """Split the source into many files, load them over two runs in one-file batches,
    and compare with the batch result."""
    landing = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(sf001, "src_orders.parquet"))
    step = table.num_rows // 6 + 1
    parts = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    ws = Workspace.create(spark, "test")
    schema = spark.read.parquet(os.path.join(sf001, "src_orders.parquet")).schema
    raw, months, nations = ws.path("raw"), ws.path("months"), ws.path("nations")
    dims = [spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("src_customer", "src_nation", "src_region")]
    for phase in (parts[:3], parts[3:]):
        for i, part in enumerate(phase):
            pq.write_table(part, os.path.join(landing, f"orders-{id(part)}-{i}.parquet"))
        stream_jobs.stream_orders_to_raw(spark, landing, schema, raw, ws.path("cp1"), max_files=1)
        stream_jobs.stream_customer_monthly_sales(spark, landing, schema, months, ws.path("cp2"), max_files=1, compact_every=2)
        stream_jobs.stream_nation_monthly_sales(spark, landing, schema, *dims, nations, ws.path("cp3"), max_files=1, compact_every=2)
    got = spark.read.schema(stream_jobs.raw_order_schema(schema)).parquet(raw)
    assert_same_rows(got, sf001, streams.STREAM_ORDERS_TO_RAW_SQL)
    assert_same_rows(stream_jobs.customer_monthly_result(spark, months), sf001, streams.STREAM_CUSTOMER_MONTHLY_SALES_SQL)
    assert_same_rows(stream_jobs.nation_monthly_result(spark, nations), sf001, streams.STREAM_NATION_MONTHLY_SALES_SQL)
    shutil.rmtree(landing)


def test_derived_tables_describe_source_columns(spark, sf0001):
    raw = {(r.table_name, r.position): r for r in maintenance.create_raw_tables(spark, sf0001).collect()}
    src = spark.read.parquet(os.path.join(sf0001, "src_orders.parquet"))
    orders = sorted((p, r.column_name, r.data_type, r.is_partition) for (t, p), r in raw.items() if t == "orders")
    expected = [(i + 1, f.name, f.dataType.simpleString(), False) for i, f in enumerate(src.schema.fields)]
    assert orders == expected + [(len(expected) + 1, "dealdate", "string", True)]
    detail = [r for r in maintenance.create_detail_tables(spark, sf0001).collect() if r.table_name == "fact_lineitem"]
    names = [r.column_name for r in sorted(detail, key=lambda r: r.position)]
    items = spark.read.parquet(os.path.join(sf0001, "src_lineitem.parquet")).columns
    assert names == items + ["dwd_insert_user", "dwd_insert_time", "dwd_modify_user", "dwd_modify_time", "etldate"]


def test_derived_tables_are_never_replaced(spark, sf0001):
    ws = Workspace.create(spark, "test")
    src = spark.read.parquet(os.path.join(sf0001, "src_region.parquet"))
    catalog.create_raw_table(spark, ws.table("region"), src.schema, "etldate")
    write_partition(src, ws.table("region"), {"etldate": "20240101"}, "overwrite")
    catalog.create_raw_table(spark, ws.table("region"), src.schema, "etldate", all_strings=True)
    assert spark.table(ws.table("region")).count() == src.count()
    assert dict(spark.table(ws.table("region")).dtypes)["regionkey"] == "int"


def test_layer_reset_keeps_only_unlisted_tables(spark, sf0001):
    left = [r.table_name for r in maintenance.reset_layer(spark, sf0001).collect()]
    assert left == ["keep_me"]


def test_storing_the_raw_layer_twice_changes_nothing(spark, sf0001):
    from tierline.plans.layers import raw_orders

    ws = Workspace.create(spark, "test")
    once = sorted(map(str, spark.table(raw_orders(spark, ws, sf0001)).collect()))
    twice = sorted(map(str, spark.table(raw_orders(spark, ws, sf0001)).collect()))
    assert once == twice and len(once) == spark.read.parquet(os.path.join(sf0001, "ods_orders.parquet")).count()


def test_dynamic_overwrite_of_a_table_without_the_option_leaves_the_session_alone(spark):
    ws = Workspace.create(spark, "test")
    spark.sql(f"CREATE TABLE {ws.table('plain')} (k string, p string) USING parquet PARTITIONED BY (p)")
    spark.createDataFrame([("a", "A"), ("b", "B")], "k string, p string").write.insertInto(ws.table("plain"))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    write_dynamic(spark.createDataFrame([("b2", "B")], "k string, p string"), ws.table("plain"), "overwrite")
    assert sorted(tuple(r) for r in spark.table(ws.table("plain")).collect()) == [("a", "A"), ("b2", "B")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_compacted_report_reads_like_the_full_history(spark):
    from tierline.streaming.sinks import latest_by_key_sink, read_latest

    ws = Workspace.create(spark, "test")
    schema = spark.createDataFrame([], "k string, v long").schema
    sink = latest_by_key_sink(spark, ws.path("report"), schema, ["k"], compact_every=2)
    batches = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [("c", 4), (None, 4)], [("b", 5)]]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, schema), i)
        if i == 3:
            sink(spark.createDataFrame(rows, schema), i)  # a replayed batch compacts again
    got = sorted((tuple(r) for r in read_latest(spark, ws.path("report"), schema, ["k"]).collect()), key=str)
    assert got == sorted([("a", 3), ("b", 5), ("c", 4), (None, 4)], key=str)
    as_of_2 = sorted((tuple(r) for r in read_latest(spark, ws.path("report"), schema, ["k"], until=2).collect()), key=str)
    assert as_of_2 == sorted([("a", 3), ("b", 2), (None, 1)], key=str)
