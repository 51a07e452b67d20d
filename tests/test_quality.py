"""Quality, profile, department and merge jobs against expected-result SQL."""

import pytest
from pyspark.sql import functions as F

from tierline.operators import approx
from tierline.plans import departments as d
from tierline.plans import profiles as p
from tierline.plans import quality as q
from tierline.catalog import create_table
from tierline.plans.workspace import Workspace
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (q.unparseable_order_dates, q.QUARANTINE_UNPARSEABLE_DATES_SQL),
    (q.orphan_orders, q.ORPHAN_ORDERS_CHECK_SQL),
    (q.raw_order_duplicates, q.RAW_DUPLICATE_ROWS_SQL),
    (q.raw_change_partition_counts, q.PARTITION_ROW_COUNTS_SQL),
    (q.reconcile_orders, q.RECONCILE_SOURCE_TO_RAW_SQL),
    (p.student_profiles, p.WIDE_COLUMN_PROFILES_SQL),
    (p.upsert_changes, p.UPSERT_CURRENT_CHANGES_SQL),
    (d.department_files, d.LOAD_DEPARTMENT_FILES_SQL),
    (d.latest_departments, d.LATEST_DEPARTMENT_SNAPSHOT_SQL),
    (d.department_audit_table, d.LOAD_DEPARTMENT_AUDIT_TABLE_SQL),
    (d.department_changes, d.DEPARTMENT_CHANGES_SQL),
    (q.stale_raw_orders, q.STALE_RAW_ORDERS_SQL),
    (q.customer_field_anomalies, q.CUSTOMER_FIELD_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_upsert_rerun_changes_nothing(spark, sf0001):
    once = p.upsert_changes(spark, sf0001, runs=1).collect()
    twice = p.upsert_changes(spark, sf0001, runs=2).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_new_empty_partition_reads_empty(spark, sf001):
    counts = {r.etl_date: r.rows for r in d.department_partitions_with_new_day(spark, sf001).collect()}
    assert counts["20230411"] == 0
    assert len(counts) == 11 and all(v > 0 for k, v in counts.items() if k != "20230411")


def test_tab_delimited_round_trip(spark):
    ws = Workspace.create(spark, "test")
    # Made-up department rows exercising empty, padded, quoted and control-character text.
    df = spark.createDataFrame(
        [(1, "", " pad ", "d1"), (2, None, 'q"uote', "d1"), (3, "x\r", "tab\there", "d2"), (4, "back\\slash", "line\nbreak", "d2")],
        "deptno int, dname string, loc string, etl_date string",
    )
    create_table(spark, ws.table("t"), df.schema, ["etl_date"], fmt="csv", options=d.TAB_DELIMITED)
    df.write.insertInto(ws.table("t"))
    assert sorted(spark.table(ws.table("t")).collect()) == sorted(df.collect())


def test_bad_lines_are_quarantined(spark):
    # Made-up file lines: header, blank, short, long, signed, oversized and non-integer keys.
    lines = ["deptno\tdname\tloc", "", "1\tA\tX\r", "2\tB", "3\tC\tY\tZ", "-4\t\\N\tW", "99999999999\tD\tV", "8x\tE\tU"]
    df = spark.createDataFrame([("dept/etl_date=20230401/p.txt", i + 1, l) for i, l in enumerate(lines)], "path string, line_no long, line string")
    good, bad = d.parse_department_lines(df)
    assert sorted(tuple(r) for r in good.collect()) == [(-4, None, "W", "20230401"), (1, "A", "X", "20230401")]
    assert sorted(r.line_no for r in bad.collect()) == [1, 2, 4, 5, 7, 8]


def test_distinct_estimate_within_five_percent(spark, sf001):
    est = q.distinct_customers_estimate(spark, sf001)
    _, exact = duckdb_rows(sf001, q.APPROX_DISTINCT_EXACT_SQL)
    truth = {(r[0], r[1], r[2]): (r[3], r[4]) for r in exact}
    rows = est.collect()
    assert len(rows) == len(truth)
    good = 0
    for r in rows:
        orders, customers = truth[(r.nation_key, r.year, r.month)]
        assert r.orders == orders
        good += abs(r.customers_estimate - customers) <= 0.05 * customers
    assert good >= 0.95 * len(rows)


def test_quantiles_are_values_within_rank_error(spark, sf001):
    from tierline.sources.tables import load_extract

    orders = load_extract(spark, sf001, "src_orders")
    customer = load_extract(spark, sf001, "src_customer")
    got = {r.nation_key: r for r in approx.order_value_quantiles_by_nation(orders, customer).collect()}
    joined = orders.join(customer.select("custkey", F.col("nationkey").alias("nation_key")), "custkey", "left")
    for key, grp in joined.groupBy("nation_key").agg(F.collect_list("totalprice").alias("v")).collect():
        values = sorted(v for v in grp if v is not None)
        n = len(values)
        r = got[key]
        for p_, est in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-int(p_ * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - max(target, 1)) for k in ranks) <= 0.01 * n + 1


def test_snapshot_changes_classify_each_kind(spark):
    # Made-up snapshots: dept 1 renamed, 2 relocated, 3 removed, 4 added, 5 unchanged.
    state = spark.createDataFrame(
        [("d1", 1, "A", "X"), ("d1", 2, "B", "Y"), ("d1", 3, "C", "Z"), ("d1", 5, "E", None),
         ("d2", 1, "A2", "X"), ("d2", 2, "B", "Y2"), ("d2", 4, "D", "W"), ("d2", 5, "E", None)],
        "etl_date string, deptno int, dname string, loc string",
    )
    days = spark.createDataFrame([("d1", None), ("d2", "d1")], "etl_date string, prev_date string")
    c = d.snapshot_changes(state, days, "deptno", ["dname", "loc"]).collect()
    kinds = {}
    for r in c:
        if r._b is None:
            kinds[r.deptno] = "added"
        elif r._a is None:
            kinds[r.deptno] = "removed"
        elif r._c_dname or r._c_loc:
            kinds[r.deptno] = "renamed" if r._c_dname else "relocated"
    assert kinds == {1: "renamed", 2: "relocated", 3: "removed", 4: "added"}
