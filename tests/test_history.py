"""Change history and rankings, against SQL and on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from tests.compare import assert_same_rows
from tierline.plans import history
from tierline.plans.workspace import Workspace


def test_history_and_ranking_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(history.build_change_history(spark, folder), folder, history.BUILD_CHANGE_HISTORY_SQL)
        assert_same_rows(history.monthly_customer_ranking(spark, folder), folder, history.MONTHLY_CUSTOMER_RANKING_SQL)


def test_later_sources_describe_a_version(spark):
    old = spark.createDataFrame([(1, 10, "a", "x"), (1, 10, "b", None), (1, 20, "c", "x"), (2, None, "d", "x"), (3, 5, None, "y")], "id int, at int, status string, day string")
    new = spark.createDataFrame([(1, 20, "C"), (1, 30, "C")], "id int, at int, status string")
    got = sorted(tuple(r) for r in history.change_history([old, new], "id", "at", ["status"], ["day"]).collect())
    assert got == [(1, "C", 20, 30, False), (1, "C", 30, None, True), (1, "a", 10, 20, False), (3, None, 5, None, True)]


def test_ranks_across_ranges(spark):
    values = [5, 5, 4, 3, 3, 3, 1]
    rows = spark.createDataFrame([(k, g, Decimal(v)) for g in (1, 2) for k, v in enumerate(values)], "k int, g int, v decimal(28,2)")
    for parts in (1, 3, 20):
        got = {(r.g, r.k): (r.rank, int(r.total_above), int(r.group_total)) for r in history.ranking(rows, "g", "v", Workspace.create(spark, "ranks"), parts).collect()}
        assert got == {(g, k): (1 + sum(x > v for x in values), sum(x for x in values if x > v), 24) for g in (1, 2) for k, v in enumerate(values)}
