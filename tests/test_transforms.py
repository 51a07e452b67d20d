"""Column-level jobs against expected-result SQL, plus hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from tierline.functions import dates
from tierline.functions.columns import date_like_columns
from tierline.plans import transforms as t
from tests.compare import assert_same_rows

CASES = [
    (t.normalized_order_dates, t.NORMALIZE_DATES_SQL),
    (t.order_partition_keys, t.PARTITION_KEY_SQL),
    (t.order_calendar_parts, t.CALENDAR_PARTS_SQL),
    (t.orders_since, t.DATE_FLOOR_FILTER_SQL),
    (t.change_times_as_text, t.EPOCH_TO_TEXT_SQL),
    (t.change_times_as_epoch, t.TEXT_TO_EPOCH_SQL),
    (t.conformed_raw_orders, t.CONFORM_SCHEMA_SQL),
    (t.audited_nations, t.AUDIT_COLUMNS_SQL),
    (t.normalized_change_dates, t.NORMALIZE_DATE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transform_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_date_text_edge_cases(spark):
    rows = [("2022-02-01",), ("2022-02-01 10:00:00",), ("2022-02-30",), (None,), ("",), (" 2022-02-01",),
            ("2022-2-1",), ("2022-02-01 24:00:00",), ("2024-02-29",), ("2023-02-29",), ("2022-02-01T10:00:00",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(dates.normalize_timestamp_text("s")).collect()]
    assert got == ["2022-02-01 00:00:00", "2022-02-01 10:00:00", None, None, None, None, None, None,
                   "2024-02-29 00:00:00", None, None]
    keys = [r[0] for r in df.select(dates.partition_key("s")).collect()]
    assert keys[:3] == ["20220201", "20220201", None]


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (-1,), (None,), (1710036000000,)], "ms long")
        got = [r[0] for r in df.select(dates.epoch_millis_to_text("ms")).collect()]
        assert got == ["1970-01-01 00:00:00", "1969-12-31 23:59:59", None, "2024-03-10 02:00:00"]
        # 02:30 on this day does not exist in New York; as UTC text it must still parse.
        txt = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-02-30 10:00:00",), ("2024-03-10",)], "s string")
        ms = [r[0] for r in txt.select(dates.text_to_epoch_millis("s")).collect()]
        assert ms == [1710037800000, None, None]
        back = txt.select(dates.epoch_millis_to_text(dates.text_to_epoch_millis("s"))).first()[0]
        assert back == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_like_columns_by_type_and_name(spark):
    df = spark.createDataFrame([("a", "b", "c", "d")], "ORDERDATE string, update_user string, note string, etl_date string")
    df = df.withColumn("ts", F.current_timestamp())
    assert date_like_columns(df, exclude=("etl_date",)) == ["ORDERDATE", "ts"]
