"""Incremental-selection jobs: marks of the raw layer and the source rows that are new
relative to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import increments as inc
from tierline.operators import marks
from tierline.plans.sqltext import dealdate_sql, valid_date_sql
from tierline.sources.tables import load_extract

# Orders before this date are never extracted incrementally.
ORDER_FLOOR = "1997-12-01"

_KEY_MARK = "(SELECT max(TRY_CAST(orderkey AS BIGINT)) FROM ods_orders)"
_TIME_MARK = "(SELECT max(modified_time) FROM ods_changes)"
_ANY_TIME_MARK = "(SELECT max(greatest(time1, time2)) FROM ods_changes)"

HIGH_WATER_MARK_SQL = f"SELECT coalesce({_KEY_MARK}, -1) AS mark"
HIGH_WATER_MARK_MULTI_SQL = f"SELECT {_ANY_TIME_MARK} AS mark"
INCREMENT_BY_KEY_SQL = f"SELECT * FROM src_orders WHERE {_KEY_MARK} IS NULL OR orderkey > {_KEY_MARK}"
INCREMENT_BY_KEY_SINCE_SQL = f"""
SELECT *, {dealdate_sql('orderdate')} AS dealdate FROM src_orders
WHERE ({_KEY_MARK} IS NULL OR orderkey > {_KEY_MARK}) AND {valid_date_sql('orderdate')} >= DATE '{ORDER_FLOOR}'
"""
INCREMENT_BY_TIME_SQL = f"SELECT * FROM src_changes WHERE {_TIME_MARK} IS NULL OR modified_time > {_TIME_MARK}"
INCREMENT_BY_ANY_TIME_SQL = f"""
SELECT * FROM src_changes
WHERE {_ANY_TIME_MARK} IS NULL OR coalesce(time1 > {_ANY_TIME_MARK}, false) OR coalesce(time2 > {_ANY_TIME_MARK}, false)
"""
INCREMENT_UNSEEN_TIME_SQL = """
SELECT * FROM src_changes s
WHERE NOT EXISTS (SELECT 1 FROM ods_changes t WHERE t.modified_time = s.modified_time)
"""
INCREMENT_UNSEEN_KEY_SQL = f"""
SELECT *, {dealdate_sql('orderdate')} AS dealdate FROM src_orders s
WHERE {valid_date_sql('orderdate')} >= DATE '{ORDER_FLOOR}'
  AND NOT EXISTS (SELECT 1 FROM ods_orders t WHERE TRY_CAST(t.orderkey AS BIGINT) = s.orderkey)
"""
MAX_COMPARISON_GATE_SQL = """
SELECT * FROM src_changes
WHERE (SELECT max(time1) FROM src_changes) > (SELECT max(time2) FROM src_changes)
"""
MISSED_BY_MARK_AUDIT_SQL = f"""
SELECT * FROM src_changes s
WHERE s.modified_time <= {_TIME_MARK}
  AND NOT EXISTS (SELECT 1 FROM ods_changes t WHERE t.id = s.id AND t.modified_time = s.modified_time)
"""


def raw_order_key_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order layer's largest key as a number, -1 when it holds none."""
    return marks.high_water_mark(load_extract(spark, folder, "ods_orders"), "orderkey", as_type="bigint", default=-1)


def raw_change_time_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The raw change layer's latest time1 or time2."""
    return marks.high_water_mark(load_extract(spark, folder, "ods_changes"), ["time1", "time2"])


def orders_after_key(spark: SparkSession, folder: str) -> DataFrame:
    """Source orders above the raw layer's key mark."""
    return inc.after_key(load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "ods_orders"), "orderkey")


def orders_after_key_since(spark: SparkSession, folder: str, floor: str = ORDER_FLOOR) -> DataFrame:
    """Source orders above the key mark, dated from ``floor``, with their business date."""
    return inc.after_key_since(
        load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "ods_orders"), "orderkey", "orderdate", floor
    )


def changes_after_time(spark: SparkSession, folder: str) -> DataFrame:
    """Source changes modified strictly after the raw layer's latest modified_time."""
    return inc.after_time(load_extract(spark, folder, "src_changes"), load_extract(spark, folder, "ods_changes"), "modified_time")


def changes_after_any_time(spark: SparkSession, folder: str) -> DataFrame:
    """Source changes whose time1 or time2 is later than the raw layer's latest of either."""
    return inc.after_time(load_extract(spark, folder, "src_changes"), load_extract(spark, folder, "ods_changes"), ["time1", "time2"])


def changes_with_unseen_time(spark: SparkSession, folder: str) -> DataFrame:
    """Source changes whose modified_time occurs nowhere in the raw layer."""
    return inc.unseen(load_extract(spark, folder, "src_changes"), load_extract(spark, folder, "ods_changes"), "modified_time")


def orders_with_unseen_key(spark: SparkSession, folder: str, floor: str = ORDER_FLOOR) -> DataFrame:
    """Source orders dated from ``floor`` whose key the raw layer lacks, gaps included."""
    return inc.unseen_key_since(
        load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "ods_orders"), "orderkey", "orderdate", floor
    )


def changes_if_time1_leads(spark: SparkSession, folder: str) -> DataFrame:
    """All source changes if their latest time1 is later than their latest time2."""
    return inc.where_max_exceeds(load_extract(spark, folder, "src_changes"), "time1", "time2")


def changes_missed_by_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Source changes at or before the raw layer's time mark that it does not hold."""
    return inc.missed_by_mark(
        load_extract(spark, folder, "src_changes"), load_extract(spark, folder, "ods_changes"), "modified_time", ["id"]
    )
