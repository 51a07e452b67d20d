"""Analyses straight over the extracts: suppliers, customer retention, load coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.dates import valid_date
from tierline.plans.sqltext import valid_date_sql
from tierline.sources.sql import run_sql
from tierline.sources.tables import load_extract

SUPPLIER_MONTHLY_PERFORMANCE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (orderkey, linenumber) *, {valid_date_sql("shipdate")} AS d FROM src_lineitem)
SELECT suppkey, CAST(year(d) * 100 + month(d) AS INTEGER) AS month, count(*) AS lines,
       CAST(sum(extendedprice * (1 - discount)) AS DECIMAL(38, 4)) AS revenue,
       count(*) FILTER (returnflag = 'R') AS returned_lines,
       count(*) FILTER ({valid_date_sql("receiptdate")} > {valid_date_sql("commitdate")}) AS late_lines
FROM l GROUP BY ALL
"""
CUSTOMER_ORDER_COHORTS_SQL = f"""
WITH o AS (SELECT custkey, totalprice, {valid_date_sql("orderdate")} AS d FROM src_orders WHERE custkey IS NOT NULL),
m AS (SELECT custkey, totalprice, year(d) * 12 + month(d) - 1 AS m, min(year(d) * 12 + month(d) - 1) OVER (PARTITION BY custkey) AS c
      FROM o WHERE d IS NOT NULL),
n AS (SELECT c, count(DISTINCT custkey) AS cohort_customers FROM m GROUP BY c)
SELECT CAST(c // 12 * 100 + c % 12 + 1 AS INTEGER) AS cohort, CAST(m - c AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT custkey) AS customers, count(*) AS orders, CAST(sum(totalprice) AS DECIMAL(28, 2)) AS order_value
FROM m JOIN n USING (c) GROUP BY c, m
"""
#: What share of a region's orders the raw layer holds, as a user would ask it.
REGION_LOAD_STATEMENT = """
WITH dated AS (
  SELECT orderkey, custkey FROM {orders}
  WHERE orderdate RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$'
    AND length(orderdate) IN (10, 19) AND try_to_date(substr(orderdate, 1, 10), 'yyyy-MM-dd') >= :since
),
loaded AS (SELECT DISTINCT try_cast(orderkey AS BIGINT) AS orderkey, true AS held FROM {raw}),
sold AS (
  SELECT c.nationkey, count(*) AS source_orders, count(l.held) AS loaded_orders
  FROM dated o JOIN {customers} c ON c.custkey = o.custkey LEFT JOIN loaded l ON l.orderkey = o.orderkey
  GROUP BY c.nationkey
)
SELECT n.nationkey, n.name, coalesce(source_orders, 0) AS source_orders, coalesce(loaded_orders, 0) AS loaded_orders
FROM {nations} n JOIN (SELECT DISTINCT regionkey FROM {regions} WHERE name = :region) r ON r.regionkey = n.regionkey
LEFT JOIN sold s ON s.nationkey = n.nationkey
"""
REGION_LOAD_SQL = f"""
SELECT n.nationkey, n.name, count(o.orderkey) AS source_orders,
       count(o.orderkey) FILTER (o.orderkey IN (SELECT TRY_CAST(orderkey AS BIGINT) FROM ods_orders)) AS loaded_orders
FROM src_nation n LEFT JOIN src_customer c ON c.nationkey = n.nationkey
LEFT JOIN src_orders o ON o.custkey = c.custkey AND {valid_date_sql("o.orderdate")} >= DATE '1998-01-01'
WHERE n.regionkey IN (SELECT regionkey FROM src_region WHERE name = 'EASTMARCH')
GROUP BY n.nationkey, n.name
"""


def _month(date: Column) -> Column:
    return (F.year(date) * 100 + F.month(date)).cast("int")


def supplier_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, returned lines and late lines by supplier and ship month.  Repeated line
    items count once; a supplier with a large share of the lines is totalled map-side."""
    # The texts are read before the shuffle that finds repeats, which then carries numbers only.
    lines = load_extract(spark, folder, "src_lineitem").select(
        "orderkey", "linenumber", "suppkey", "extendedprice", "discount", valid_date("shipdate").alias("shipped"),
        (F.col("returnflag") == "R").alias("returned"), (valid_date("receiptdate") > valid_date("commitdate")).alias("late"),
    )
    lines = lines.withColumn("month", _month(F.col("shipped"))).drop("shipped").dropDuplicates(["orderkey", "linenumber"])
    return lines.groupBy("suppkey", "month").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("extendedprice") * (1 - F.col("discount"))).cast("decimal(38,4)").alias("revenue"),
        F.count_if("returned").alias("returned_lines"),
        F.count_if("late").alias("late_lines"),
    )


def customer_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later
    month, and for how much.  Orders are totalled by customer and month first."""
    date = valid_date("orderdate")
    orders = load_extract(spark, folder, "src_orders").where(F.col("custkey").isNotNull() & date.isNotNull())
    months = orders.groupBy("custkey", (F.year(date) * 12 + F.month(date) - 1).alias("m")).agg(
        F.count("*").alias("orders"), F.sum("totalprice").alias("order_value")
    )
    first = months.groupBy("custkey").agg(F.min("m").alias("c"))
    size = first.groupBy("c").agg(F.count("*").alias("cohort_customers"))
    later = months.join(first, "custkey").groupBy("c", "m").agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("order_value").cast("decimal(28,2)").alias("order_value")
    )
    cohort = (F.floor(F.col("c") / 12) * 100 + F.col("c") % 12 + 1).cast("int")
    return later.join(size, "c").select(
        cohort.alias("cohort"), (F.col("m") - F.col("c")).cast("int").alias("months_since"), "cohort_customers", "customers", "orders", "order_value"
    )


def region_load(spark: SparkSession, folder: str, region: str = "EASTMARCH", since: str = "1998-01-01") -> DataFrame:
    """Orders of each nation of a region since a date, and how many the raw layer holds."""
    tables = {"orders": "src_orders", "raw": "ods_orders", "customers": "src_customer", "nations": "src_nation", "regions": "src_region"}
    frames = {name: load_extract(spark, folder, table) for name, table in tables.items()}
    return run_sql(spark, REGION_LOAD_STATEMENT, frames, {"region": region, "since": since})
