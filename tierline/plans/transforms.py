"""Column-level jobs: date text normalisation, partition keys, calendar parts, date
floors, epoch conversion, schema conformance and audit columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tierline.functions import columns as cols
from tierline.functions import dates
from tierline.plans.sqltext import timestamp_text_sql, valid_date_sql
from tierline.sources.tables import load_extract

# The run instant stamped into the audit columns of one run.
RUN_TIME = "2024-03-06 01:00:00"

# Typed detail schema of the order fact, in table order (partition last).
DETAIL_ORDER_SCHEMA = StructType(
    [
        StructField("orderkey", LongType()),
        StructField("cust_key", LongType()),
        StructField("orderstatus", StringType()),
        StructField("total_price", DecimalType(18, 2)),
        StructField("order_date", StringType()),
        StructField("orderpriority", StringType()),
        StructField("clerk", StringType()),
        StructField("shippriority", IntegerType()),
        StructField("comment", StringType()),
        StructField("dealdate", StringType()),
    ]
)
# Raw-to-detail renames of the order columns.
ORDER_RENAMES = {"custkey": "cust_key", "totalprice": "total_price", "orderdate": "order_date"}

NORMALIZE_DATES_SQL = f"SELECT orderkey, orderdate, {timestamp_text_sql('orderdate')} AS order_date FROM src_orders"
PARTITION_KEY_SQL = f"SELECT orderkey, strftime({valid_date_sql('orderdate')}, '%Y%m%d') AS dealdate FROM src_orders"
CALENDAR_PARTS_SQL = f"""
SELECT orderkey, strftime({valid_date_sql('orderdate')}, '%Y') AS year, strftime({valid_date_sql('orderdate')}, '%m') AS month,
       CAST(strftime({valid_date_sql('orderdate')}, '%Y%m') AS INTEGER) AS period
FROM src_orders
"""
DATE_FLOOR_FILTER_SQL = f"SELECT * FROM src_orders WHERE {valid_date_sql('orderdate')} >= DATE '1998-01-01'"
EPOCH_TO_TEXT_SQL = "SELECT id, created_ms, strftime(epoch_ms(created_ms), '%Y-%m-%d %H:%M:%S') AS created_at FROM src_changes"
TEXT_TO_EPOCH_SQL = """
SELECT id, created_text,
       CASE WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN epoch_ms(try_strptime(created_text, '%Y-%m-%d %H:%M:%S')) END AS created_epoch_ms
FROM src_changes
"""
CONFORM_SCHEMA_SQL = """
SELECT TRY_CAST(orderkey AS BIGINT) AS orderkey, TRY_CAST(custkey AS BIGINT) AS cust_key, orderstatus,
       TRY_CAST(totalprice AS DECIMAL(18,2)) AS total_price, orderdate AS order_date, orderpriority, clerk,
       TRY_CAST(shippriority AS INTEGER) AS shippriority, comment, dealdate
FROM ods_orders
"""
AUDIT_COLUMNS_SQL = f"""
SELECT *, 'user1' AS dwd_insert_user, '{RUN_TIME}' AS dwd_insert_time, 'user1' AS dwd_modify_user, '{RUN_TIME}' AS dwd_modify_time
FROM src_nation
"""
NORMALIZE_DATE_COLUMNS_SQL = """
SELECT id, name, category, status, amount,
       strftime(modified_time, '%Y-%m-%d %H:%M:%S') AS modified_time,
       strftime(time1, '%Y-%m-%d %H:%M:%S') AS time1,
       strftime(time2, '%Y-%m-%d %H:%M:%S') AS time2,
       created_ms, created_text, note, etl_date
FROM ods_changes
"""


def normalized_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates rewritten as full timestamp text beside the original text."""
    orders = load_extract(spark, folder, "src_orders")
    return orders.select("orderkey", "orderdate", dates.normalize_timestamp_text("orderdate").alias("order_date"))


def order_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ``yyyyMMdd`` business-date key of each order."""
    orders = load_extract(spark, folder, "src_orders")
    return orders.select("orderkey", dates.partition_key("orderdate").alias("dealdate"))


def order_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year text, month text and ``yyyyMM`` period of each order date."""
    orders = load_extract(spark, folder, "src_orders")
    return dates.with_calendar_parts(orders.select("orderkey", "orderdate"), "orderdate").drop("orderdate")


def orders_since(spark: SparkSession, folder: str, floor: str = "1998-01-01") -> DataFrame:
    """Orders with a valid date on or after ``floor``."""
    return dates.date_floor(load_extract(spark, folder, "src_orders"), "orderdate", floor)


def change_times_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-millisecond creation times as UTC timestamp text."""
    changes = load_extract(spark, folder, "src_changes")
    return changes.select("id", "created_ms", dates.epoch_millis_to_text("created_ms").alias("created_at"))


def change_times_as_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Creation timestamp text as epoch milliseconds (UTC)."""
    changes = load_extract(spark, folder, "src_changes")
    return changes.select("id", "created_text", dates.text_to_epoch_millis("created_text").alias("created_epoch_ms"))


def conformed_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order text cast and renamed to the typed detail order schema."""
    raw = load_extract(spark, folder, "ods_orders")
    return cols.conform(raw, DETAIL_ORDER_SCHEMA, rename=ORDER_RENAMES)


def audited_nations(spark: SparkSession, folder: str, at: str | _dt.datetime = RUN_TIME) -> DataFrame:
    """Nation rows with the four audit columns of one run."""
    return cols.with_audit(load_extract(spark, folder, "src_nation"), at=at)


def normalized_change_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every date-like column of the raw change layer as timestamp text."""
    raw = load_extract(spark, folder, "ods_changes")
    return cols.normalize_date_columns(raw, exclude=("etl_date",))
