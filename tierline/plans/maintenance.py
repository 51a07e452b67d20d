"""Table and partition maintenance jobs: derived raw and detail tables, partition
listing, retention, partition writes, dataset copies and layer resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import catalog
from tierline.functions.columns import as_raw_text
from tierline.functions.dates import partition_key, valid_date
from tierline.plans.layers import raw_changes, raw_orders
from tierline.plans.sqltext import dealdate_sql, raw_text_sql, valid_date_sql
from tierline.plans.workspace import Workspace
from tierline.sinks.files import copy_dataset, materialize
from tierline.sinks.partitions import write_dynamic, write_partition
from tierline.sources.tables import load_extract

# Raw tables derived from the sources: raw name -> (source extract, partition column).
RAW_TABLES = {
    "customer": ("src_customer", "etldate"),
    "nation": ("src_nation", "etldate"),
    "region": ("src_region", "etldate"),
    "orders": ("src_orders", "dealdate"),
    "lineitem": ("src_lineitem", "etldate"),
}
# Detail tables derived from the sources: detail name -> (source extract, partition column).
DETAIL_TABLES = {
    "dim_customer": ("src_customer", "etldate"),
    "fact_orders": ("src_orders", "dealdate"),
    "fact_lineitem": ("src_lineitem", "etldate"),
}
# Partition written by the single-partition overwrite, and the month of the dynamic one.
OVERWRITE_DAY = "1998-01-15"
OVERWRITE_MONTH = "1998-01"
APPEND_SINCE = "2024-03-05 00:00:00"
RETAIN = 3

LIST_PARTITIONS_SQL = "SELECT DISTINCT nullif(dealdate, '') AS dealdate FROM ods_orders"
RETAIN_LATEST_PARTITIONS_SQL = f"""
WITH p AS (SELECT nullif(dealdate, '') AS d, count(*) AS n FROM ods_orders GROUP BY 1),
ranked AS (
  SELECT d, n, regexp_full_match(coalesce(d, ''), '[0-9]+') AS digits,
         row_number() OVER (ORDER BY CASE WHEN regexp_full_match(coalesce(d, ''), '[0-9]+') THEN CAST(d AS HUGEINT) END DESC NULLS LAST) AS r
  FROM p
)
SELECT d AS dealdate, n AS rows FROM ranked WHERE NOT digits OR r <= {RETAIN}
"""
OVERWRITE_PARTITION_SQL = f"""
SELECT * FROM ods_orders WHERE dealdate IS DISTINCT FROM '19980115'
UNION ALL
SELECT {raw_text_sql()}, {dealdate_sql('orderdate')} FROM src_orders WHERE {valid_date_sql('orderdate')} = DATE '{OVERWRITE_DAY}'
"""
OVERWRITE_TOUCHED_PARTITIONS_SQL = f"""
WITH input AS (
  SELECT {raw_text_sql()}, {dealdate_sql('orderdate')} AS dealdate FROM src_orders
  WHERE strftime({valid_date_sql('orderdate')}, '%Y-%m') = '{OVERWRITE_MONTH}'
)
SELECT * FROM ods_orders WHERE dealdate IS NULL OR dealdate NOT IN (SELECT dealdate FROM input)
UNION ALL SELECT * FROM input
"""
APPEND_BY_PARTITION_COLUMN_SQL = f"""
SELECT * FROM ods_changes
UNION ALL
SELECT *, strftime(modified_time, '%Y%m%d') FROM src_changes WHERE modified_time >= TIMESTAMP '{APPEND_SINCE}'
"""
COPY_WAREHOUSE_DATASET_SQL = "SELECT * FROM ods_changes"


def _describe(spark: SparkSession, tables: dict[str, tuple[str, str]], folder: str, create) -> DataFrame:
    ws = Workspace.create(spark, "tables")
    names = {}
    for label, (extract, partition) in tables.items():
        schema = load_extract(spark, folder, extract).schema
        create(spark, ws.table(label), schema, partition)
        names[label] = ws.table(label)
    return catalog.describe_columns(spark, names)


def create_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw tables derived from the sources and describe their columns."""
    return _describe(spark, RAW_TABLES, folder, catalog.create_raw_table)


def create_detail_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the detail tables derived from the sources and describe their columns."""
    return _describe(spark, DETAIL_TABLES, folder, catalog.create_detail_table)


def raw_order_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition values of the raw order table, unescaped, NULL for the default one."""
    ws = Workspace.create(spark, "parts")
    return catalog.partitions_frame(spark, raw_orders(spark, ws, folder), "dealdate")


def retained_raw_order_partitions(spark: SparkSession, folder: str, keep: int = RETAIN) -> DataFrame:
    """Apply retention to the raw order table and count the rows of what remains."""
    ws = Workspace.create(spark, "parts")
    table = raw_orders(spark, ws, folder)
    catalog.retain_latest(spark, table, "dealdate", keep)
    return catalog.partition_counts(spark, table, "dealdate")


def _orders_as_raw(orders: DataFrame, keep) -> DataFrame:
    chosen = orders.where(keep(valid_date("orderdate")))
    return as_raw_text(chosen).withColumn("dealdate", partition_key("orderdate"))


def overwrite_one_partition(spark: SparkSession, folder: str, day: str = OVERWRITE_DAY, runs: int = 1) -> DataFrame:
    """Replace the raw order partition of ``day`` with that day's source orders."""
    ws = Workspace.create(spark, "parts")
    table = raw_orders(spark, ws, folder)
    rows = _orders_as_raw(load_extract(spark, folder, "src_orders"), lambda d: d == F.lit(day).cast("date")).drop("dealdate")
    for _ in range(runs):
        write_partition(rows, table, {"dealdate": day.replace("-", "")}, "overwrite")
    return spark.table(table)


def overwrite_touched(spark: SparkSession, folder: str, month: str = OVERWRITE_MONTH, runs: int = 1) -> DataFrame:
    """Replace the raw order partitions touched by one month of source orders."""
    ws = Workspace.create(spark, "parts")
    table = raw_orders(spark, ws, folder)
    rows = _orders_as_raw(load_extract(spark, folder, "src_orders"), lambda d: F.date_format(d, "yyyy-MM") == F.lit(month))
    for _ in range(runs):
        write_dynamic(rows, table, "overwrite")
    return spark.table(table)


def append_changes_by_day(spark: SparkSession, folder: str, since: str = APPEND_SINCE) -> DataFrame:
    """Append recent source changes to the raw change layer under the day each was
    modified."""
    ws = Workspace.create(spark, "parts")
    table = raw_changes(spark, ws, folder)
    src = load_extract(spark, folder, "src_changes").where(F.col("modified_time") >= F.lit(since).cast("timestamp_ntz"))
    day = F.date_format(F.col("modified_time").cast("date"), "yyyyMMdd")
    write_dynamic(src.withColumn("etl_date", day), table, "append")
    return spark.table(table)


def copy_raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw change layer's files to a second location and read the copy back."""
    ws = Workspace.create(spark, "copy")
    rows = load_extract(spark, folder, "ods_changes")
    source = ws.path("changes")
    rows.hint("rebalance", "etl_date").write.partitionBy("etl_date").parquet(source)
    return copy_dataset(spark, source, ws.path("changes_copy"), rows.schema, ["etl_date"])


def reset_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Drop an explicit list of tables (one of them absent) from a scratch layer and
    list the tables that remain."""
    ws = Workspace.create(spark, "reset")
    materialize(load_extract(spark, folder, "src_region"), ws.table("region_a"))
    materialize(load_extract(spark, folder, "src_nation"), ws.table("nation_a"))
    materialize(load_extract(spark, folder, "src_region"), ws.table("keep_me"))
    catalog.drop_tables(spark, ws.database, ["region_a", "nation_a", "missing_x"])
    listed = spark.sql(f"SHOW TABLES IN `{ws.database}`")
    return listed.where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))
