"""Quality and estimate jobs: quarantine of bad dates, order reference checks, repeated rows,
partition statistics, source-to-raw reconciliation and sketch estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import approx
from tierline.operators import quality as q
from tierline.functions.columns import as_raw_text
from tierline.plans.sqltext import dealdate_sql, raw_text_sql, valid_date_sql
from tierline.sources.tables import load_extract

RECONCILE_FLOOR = "1997-12-01"

QUARANTINE_UNPARSEABLE_DATES_SQL = f"""
SELECT 'orders' AS table_name, orderkey, CAST(NULL AS INTEGER) AS linenumber, 'orderdate' AS column_name, orderdate AS raw_value
FROM src_orders WHERE orderdate IS NOT NULL AND {valid_date_sql('orderdate')} IS NULL
UNION ALL
SELECT 'lineitem', orderkey, linenumber, u.column_name, u.raw_value
FROM src_lineitem,
     (VALUES ('shipdate', shipdate), ('commitdate', commitdate), ('receiptdate', receiptdate)) u(column_name, raw_value)
WHERE u.raw_value IS NOT NULL AND {valid_date_sql('u.raw_value')} IS NULL
"""

ORPHAN_ORDERS_CHECK_SQL = """
SELECT o.orderkey, o.custkey,
       CASE WHEN o.custkey IS NULL THEN 'no_customer_key'
            WHEN c.custkey IS NULL THEN 'unknown_customer'
            WHEN c.nationkey IS NULL THEN 'no_nation_key'
            WHEN n.nationkey IS NULL THEN 'unknown_nation' END AS reason
FROM src_orders o
LEFT JOIN src_customer c ON o.custkey = c.custkey
LEFT JOIN src_nation n ON c.nationkey = n.nationkey
WHERE o.custkey IS NULL OR c.custkey IS NULL OR c.nationkey IS NULL OR n.nationkey IS NULL
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT orderkey, custkey, orderstatus, totalprice, orderdate, orderpriority, clerk, shippriority, comment, dealdate,
       count(*) AS copies
FROM ods_orders GROUP BY ALL HAVING count(*) >= 2
"""

PARTITION_ROW_COUNTS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM ods_changes GROUP BY ALL)
SELECT etl_date, sum(n)::BIGINT AS rows, count(DISTINCT id) AS ids, (sum(n) - count(*))::BIGINT AS repeats
FROM d GROUP BY etl_date
"""

RECONCILE_SOURCE_TO_RAW_SQL = f"""
WITH src AS (
  SELECT orderkey AS k, {dealdate_sql('orderdate')} AS d FROM src_orders
  WHERE {valid_date_sql('orderdate')} >= DATE '{RECONCILE_FLOOR}'
), raw AS (
  SELECT DISTINCT TRY_CAST(orderkey AS BIGINT) AS k, dealdate AS d FROM ods_orders WHERE TRY_CAST(orderkey AS BIGINT) IS NOT NULL
), dates AS (SELECT d FROM src UNION SELECT d FROM raw)
SELECT dates.d AS dealdate,
  (SELECT count(*) FROM src WHERE src.d IS NOT DISTINCT FROM dates.d) AS source_orders,
  (SELECT count(*) FROM raw WHERE raw.d IS NOT DISTINCT FROM dates.d) AS raw_keys,
  (SELECT count(*) FROM src WHERE src.d IS NOT DISTINCT FROM dates.d AND src.k NOT IN (SELECT k FROM raw)) AS missing_keys,
  (SELECT count(*) FROM raw WHERE raw.d IS NOT DISTINCT FROM dates.d
       AND NOT EXISTS (SELECT 1 FROM src_orders s WHERE s.orderkey = raw.k)) AS extra_keys
FROM dates
"""

STALE_RAW_ORDERS_SQL = f"""
WITH r AS (SELECT *, count(*) AS copies FROM ods_orders GROUP BY ALL),
s AS (SELECT {raw_text_sql()} FROM src_orders)
SELECT r.*, CASE WHEN TRY_CAST(r.orderkey AS BIGINT) IS NULL THEN 'bad_key'
                 WHEN s.orderkey IS NULL THEN 'deleted'
                 WHEN r.custkey IS NOT DISTINCT FROM s.custkey AND r.orderstatus IS NOT DISTINCT FROM s.orderstatus
                  AND r.totalprice IS NOT DISTINCT FROM s.totalprice AND r.orderdate IS NOT DISTINCT FROM s.orderdate
                  AND r.orderpriority IS NOT DISTINCT FROM s.orderpriority AND r.clerk IS NOT DISTINCT FROM s.clerk
                  AND r.shippriority IS NOT DISTINCT FROM s.shippriority AND r.comment IS NOT DISTINCT FROM s.comment
                  AND r.orderkey = s.orderkey THEN 'current'
                 ELSE 'stale' END AS state
FROM r LEFT JOIN s ON TRY_CAST(r.orderkey AS BIGINT) = TRY_CAST(s.orderkey AS BIGINT)
"""

CUSTOMER_FIELD_ANOMALIES_SQL = """
WITH c AS (
  SELECT c.*, n.nationkey AS known_nation FROM src_customer c LEFT JOIN src_nation n ON c.nationkey = n.nationkey
), flags AS (
  SELECT custkey, u.check_name, coalesce(u.failed, false) AS failed FROM c,
  (VALUES ('name_missing', c.name IS NULL),
          ('name_padded', c.name <> trim(c.name)),
          ('name_not_ascii', NOT regexp_full_match(c.name, '[\x00-\x7F]*')),
          ('segment_not_canonical', c.mktsegment <> upper(trim(c.mktsegment))),
          ('segment_missing', c.mktsegment IS NULL),
          ('nation_missing', c.nationkey IS NULL),
          ('nation_unknown', c.nationkey IS NOT NULL AND c.known_nation IS NULL),
          ('address_missing', c.address IS NULL),
          ('phone_missing', c.phone IS NULL),
          ('balance_missing', c.acctbal IS NULL)) u(check_name, failed)
)
SELECT check_name, sum(CAST(failed AS BIGINT)) AS rows, min(CASE WHEN failed THEN custkey END) AS first_custkey
FROM flags GROUP BY check_name
"""

_GEO_DATE = valid_date_sql("o.orderdate")
APPROX_DISTINCT_EXACT_SQL = f"""
SELECT c.nationkey AS nation_key, strftime({_GEO_DATE}, '%Y') AS year, strftime({_GEO_DATE}, '%m') AS month,
       count(*) AS orders, count(DISTINCT o.custkey) AS customers
FROM src_orders o LEFT JOIN src_customer c ON o.custkey = c.custkey
GROUP BY 1, 2, 3
"""


def unparseable_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order and line-item date text that is present but not a valid date."""
    return q.quarantine_order_dates(load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "src_lineitem"))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer or customer's nation is missing, with the first reason."""
    return q.orphan_orders(
        load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "src_customer"), load_extract(spark, folder, "src_nation")
    )


def raw_order_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows loaded more than once, with their number of copies."""
    return q.repeated_rows(load_extract(spark, folder, "ods_orders"))


def raw_change_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and repeated rows per load date of the raw change layer."""
    return q.partition_statistics(load_extract(spark, folder, "ods_changes"), "etl_date", "id")


def reconcile_orders(spark: SparkSession, folder: str, floor: str = RECONCILE_FLOOR) -> DataFrame:
    """Per business date: source orders, raw keys, keys missing from raw, extra raw keys."""
    return q.reconcile_by_date(load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "ods_orders"), floor)


def distinct_customers_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and estimated distinct customers per nation and month."""
    return approx.distinct_customers_by_nation_month(load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "src_customer"))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and approximate median and 90th-percentile order value per nation."""
    return approx.order_value_quantiles_by_nation(load_extract(spark, folder, "src_orders"), load_extract(spark, folder, "src_customer"))


def stale_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw order row, its number of copies, and whether it is the current
    source version, an older one, or of a key the source no longer has."""
    raw = load_extract(spark, folder, "ods_orders")
    src = as_raw_text(load_extract(spark, folder, "src_orders"))
    return q.raw_versus_source(raw, src, "orderkey", "dealdate")


def customer_field_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty-field profile of the customer snapshot before it is cleaned: per check,
    the number of customers failing it and the smallest such customer key."""
    customer = load_extract(spark, folder, "src_customer")
    nations = load_extract(spark, folder, "src_nation").select(F.col("nationkey").alias("known_nation"))
    c = customer.join(nations, customer["nationkey"] == nations["known_nation"], "left")
    checks = {
        "name_missing": F.col("name").isNull(),
        "name_padded": F.col("name") != F.trim("name"),
        "name_not_ascii": ~F.col("name").rlike("^[\\x00-\\x7F]*$"),
        "segment_not_canonical": F.col("mktsegment") != F.upper(F.trim("mktsegment")),
        "segment_missing": F.col("mktsegment").isNull(),
        "nation_missing": F.col("nationkey").isNull(),
        "nation_unknown": F.col("nationkey").isNotNull() & F.col("known_nation").isNull(),
        "address_missing": F.col("address").isNull(),
        "phone_missing": F.col("phone").isNull(),
        "balance_missing": F.col("acctbal").isNull(),
    }
    return q.field_anomalies(c, checks, "custkey")
