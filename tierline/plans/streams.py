"""Streaming jobs over the extract folder: each stream reads one extract file as its
landing source, runs until caught up, and is then restarted from its checkpoint to show
that a restart neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tierline.plans.reports import CUSTOMER_MONTHLY_SALES_SQL, NATION_MONTHLY_SALES_SQL
from tierline.plans.sqltext import dealdate_sql, raw_text_sql, valid_date_sql
from tierline.plans.workspace import Workspace
from tierline.sources.tables import extract_pattern, load_extract
from tierline.streaming import jobs

RUN_DATE = "20240306"
STARTS = 2

STREAM_ORDERS_TO_RAW_SQL = f"""
SELECT {raw_text_sql()}, {dealdate_sql('orderdate')} AS dealdate FROM src_orders
WHERE {valid_date_sql('orderdate')} >= DATE '1997-12-01'
"""
STREAM_CHANGES_TO_RAW_SQL = f"""
SELECT * FROM ods_changes
UNION ALL
SELECT *, '{RUN_DATE}' FROM src_changes s
WHERE NOT EXISTS (SELECT 1 FROM ods_changes t WHERE t.id = s.id AND t.modified_time IS NOT DISTINCT FROM s.modified_time)
"""
STREAM_LINEITEM_DEDUP_SQL = f"SELECT DISTINCT *, '{RUN_DATE}' AS etldate FROM src_lineitem"
STREAM_CUSTOMER_MONTHLY_SALES_SQL = CUSTOMER_MONTHLY_SALES_SQL
STREAM_NATION_MONTHLY_SALES_SQL = NATION_MONTHLY_SALES_SQL


def _schema(spark: SparkSession, folder: str, name: str) -> StructType:
    return load_extract(spark, folder, name).schema


def stream_orders(spark: SparkSession, folder: str, starts: int = STARTS) -> DataFrame:
    """The raw order layer built by streaming source orders."""
    ws = Workspace.create(spark, "stream")
    schema = _schema(spark, folder, "src_orders")
    target, cp = ws.path("orders_raw"), ws.path("checkpoints/orders_raw")
    for _ in range(starts):
        jobs.stream_orders_to_raw(spark, extract_pattern(folder, "src_orders"), schema, target, cp)
    return spark.read.schema(jobs.raw_order_schema(schema)).parquet(target)


def stream_changes(spark: SparkSession, folder: str, run: str = RUN_DATE, starts: int = STARTS) -> DataFrame:
    """The raw change layer after streaming source changes into it."""
    ws = Workspace.create(spark, "stream")
    schema = _schema(spark, folder, "src_changes")
    target, cp = ws.path("changes_raw"), ws.path("checkpoints/changes_raw")
    start = load_extract(spark, folder, "ods_changes")
    start.hint("rebalance", "etl_date").write.partitionBy("etl_date").parquet(target)
    for _ in range(starts):
        jobs.stream_changes_to_raw(spark, extract_pattern(folder, "src_changes"), schema, target, cp, run)
    return spark.read.schema(start.schema).parquet(target)


def stream_lineitems(spark: SparkSession, folder: str, run: str = RUN_DATE, starts: int = STARTS) -> DataFrame:
    """The raw line layer after streaming line items with repeats dropped."""
    ws = Workspace.create(spark, "stream")
    schema = _schema(spark, folder, "src_lineitem")
    target, cp = ws.path("lineitem_raw"), ws.path("checkpoints/lineitem_raw")
    for _ in range(starts):
        jobs.stream_lineitem_dedup(spark, extract_pattern(folder, "src_lineitem"), schema, target, cp, run)
    return spark.read.schema(StructType(schema.fields + [StructField("etldate", StringType())])).parquet(target)


def stream_customer_months(spark: SparkSession, folder: str, starts: int = STARTS) -> DataFrame:
    """Customer monthly totals maintained by a stream of orders."""
    ws = Workspace.create(spark, "stream")
    target, cp = ws.path("customer_months"), ws.path("checkpoints/customer_months")
    for _ in range(starts):
        jobs.stream_customer_monthly_sales(spark, extract_pattern(folder, "src_orders"), _schema(spark, folder, "src_orders"), target, cp)
    return jobs.customer_monthly_result(spark, target)


def stream_nation_months(spark: SparkSession, folder: str, starts: int = STARTS) -> DataFrame:
    """The nation monthly report maintained by a stream of orders."""
    ws = Workspace.create(spark, "stream")
    target, cp = ws.path("nation_months"), ws.path("checkpoints/nation_months")
    dims = [load_extract(spark, folder, n) for n in ("src_customer", "src_nation", "src_region")]
    for _ in range(starts):
        jobs.stream_nation_monthly_sales(
            spark, extract_pattern(folder, "src_orders"), _schema(spark, folder, "src_orders"), *dims, target, cp
        )
    return jobs.nation_monthly_result(spark, target)
