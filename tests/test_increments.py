"""Incremental selection against expected-result SQL, and the edge cases of marks."""

import datetime as dt

import pytest

from tierline.operators import increments as inc
from tierline.operators import marks
from tierline.plans import increments as jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.raw_order_key_mark, jobs.HIGH_WATER_MARK_SQL),
    (jobs.raw_change_time_mark, jobs.HIGH_WATER_MARK_MULTI_SQL),
    (jobs.orders_after_key, jobs.INCREMENT_BY_KEY_SQL),
    (jobs.orders_after_key_since, jobs.INCREMENT_BY_KEY_SINCE_SQL),
    (jobs.changes_after_time, jobs.INCREMENT_BY_TIME_SQL),
    (jobs.changes_after_any_time, jobs.INCREMENT_BY_ANY_TIME_SQL),
    (jobs.changes_with_unseen_time, jobs.INCREMENT_UNSEEN_TIME_SQL),
    (jobs.orders_with_unseen_key, jobs.INCREMENT_UNSEEN_KEY_SQL),
    (jobs.changes_if_time1_leads, jobs.MAX_COMPARISON_GATE_SQL),
    (jobs.changes_missed_by_mark, jobs.MISSED_BY_MARK_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_increment_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_empty_target_selects_everything(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    empty = spark.createDataFrame([], "k string")
    assert inc.after_key(src, empty, "k").count() == 2
    assert marks.high_water_mark(empty, "k", as_type="bigint", default=-1).first()["mark"] == -1


def test_text_keys_compare_as_numbers(spark):
    src = spark.createDataFrame([(9,), (10,), (11,), (3000000000,)], "k long")
    tgt = spark.createDataFrame([("9",), ("10",), ("junk",)], "k string")
    assert sorted(r.k for r in inc.after_key(src, tgt, "k").collect()) == [11, 3000000000]


def test_time_marks_are_strict_and_null_sides_fail(spark):
    t0 = dt.datetime(2024, 1, 20)
    tgt = spark.createDataFrame([(t0, None)], "time1 timestamp_ntz, time2 timestamp_ntz")
    src = spark.createDataFrame(
        [(1, t0, None), (2, None, t0 + dt.timedelta(hours=1)), (3, None, None), (4, t0 - dt.timedelta(days=1), t0)],
        "id long, time1 timestamp_ntz, time2 timestamp_ntz",
    )
    assert [r.id for r in inc.after_time(src, tgt, ["time1", "time2"]).collect()] == [2]


def test_unseen_time_reselects_null_times(spark):
    src = spark.createDataFrame([(1, None), (2, 5)], "id long, t long")
    tgt = spark.createDataFrame([(9, None), (8, 5)], "id long, t long")
    assert [r.id for r in inc.unseen(src, tgt, "t").collect()] == [1]
    assert inc.unseen(src, tgt, ["t"], null_safe=True).count() == 0


def test_gate_in_both_directions(spark, sf001):
    from tierline.sources.tables import load_extract

    changes = load_extract(spark, sf001, "src_changes")
    a = inc.where_max_exceeds(changes, "time1", "time2").count()
    b = inc.where_max_exceeds(changes, "time2", "time1").count()
    assert {a, b} <= {0, changes.count()}
    assert a == 0 or b == 0


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.changes_after_time, jobs.INCREMENT_BY_TIME_SQL), (jobs.changes_after_any_time, jobs.INCREMENT_BY_ANY_TIME_SQL),
     (jobs.changes_missed_by_mark, jobs.MISSED_BY_MARK_AUDIT_SQL), (jobs.changes_if_time1_leads, jobs.MAX_COMPARISON_GATE_SQL)],
    ids=["after_time", "after_any_time", "missed_by_mark", "gate"],
)
def test_time_marks_do_not_depend_on_the_session_zone(spark, odd, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same_rows(job(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
