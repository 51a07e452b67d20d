"""Carry customer deletions into the warehouse.

Orders of a deleted customer stay, so that counts and totals do not change, but lose what
points to the person: the customer key and the free text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.clean import build_order_facts
from tierline.plans.layers import raw_orders
from tierline.plans.ledger import LoadLedger
from tierline.plans.rewrites import finish_rewrites, replace_partitions
from tierline.plans.workspace import Workspace
from tierline.sources.tables import load_extract

FORGET_DELETED_CUSTOMERS_SQL = """
WITH orders AS (
  SELECT *, regexp_full_match(trim(custkey), '[-+]?[0-9]+') AND TRY_CAST(custkey AS BIGINT) IS NOT NULL
            AND TRY_CAST(custkey AS BIGINT) NOT IN (SELECT custkey FROM src_customer) AS gone
  FROM ods_orders
)
SELECT * EXCLUDE (gone) REPLACE (
  CASE WHEN gone THEN NULL ELSE custkey END AS custkey, CASE WHEN gone THEN NULL ELSE comment END AS comment, nullif(dealdate, '') AS dealdate
) FROM orders
"""


def forget_customers(ledger: LoadLedger, name: str, table: str, customers: DataFrame, key: str, erased: list[str], column: str) -> None:
    """Set the columns ``erased`` to NULL in all rows whose ``key`` names no customer.

    Rows without a key, or with one that is no whole number, stay as they are.  Only
    partitions (of ``column``) with such rows are rewritten, and no stored file, checkpoints
    included, keeps the erased values.  A run that stopped is finished by the next one.
    """
    spark = ledger.spark
    finish_rewrites(ledger, name, table, column)
    held, number = spark.table(table), F.col(key).try_cast("bigint")
    known = customers.select(F.col("custkey").alias("known_key")).where("known_key IS NOT NULL").distinct()
    named = held.select(number.alias("named_key"), F.col(column).alias("name")).where("named_key IS NOT NULL").distinct()
    touched = ledger.ws.checkpoint(named.join(known, F.col("named_key") == F.col("known_key"), "left_anti").select("name").distinct())
    if touched.isEmpty():
        return
    gone = number.isNotNull() & F.col("known_key").isNull()
    rows = held.join(touched, F.col(column).eqNullSafe(F.col("name")), "left_semi").join(known, number == F.col("known_key"), "left")
    rows = rows.select(*(F.when(~gone, F.col(c)).alias(c) if c in erased else F.col(c) for c in held.columns))
    replace_partitions(ledger, name, table, column, rows, touched)


def forget_deleted_customers(spark: SparkSession, folder: str, runs: int = 1, ws: Workspace | None = None) -> DataFrame:
    """The raw order table after deleted customers were erased from it and from the cleaned
    order fact."""
    ws = ws or Workspace.create(spark, "forget")
    raw, fact, customers = raw_orders(spark, ws, folder), ws.table("fact_orders"), load_extract(spark, folder, "src_customer")
    build_order_facts(spark, raw, fact)
    for _ in range(runs):
        ledger = LoadLedger(spark, ws)
        forget_customers(ledger, "orders", raw, customers, "custkey", ["custkey", "comment"], "dealdate")
        forget_customers(ledger, "fact_orders", fact, customers, "cust_key", ["cust_key", "comment"], "dealdate")
    return spark.table(raw)
