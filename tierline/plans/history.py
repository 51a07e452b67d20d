"""Versions over time: the change history of a tracked table, and customers ranked by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.dates import calendar_parts
from tierline.plans.sqltext import valid_date_sql
from tierline.plans.workspace import Workspace
from tierline.sinks.files import materialize
from tierline.sources.tables import load_extract

BUILD_CHANGE_HISTORY_SQL = """
WITH versions AS (
  SELECT id, status, amount, modified_time, 2 AS source, '' AS etl_date FROM src_changes_later
  UNION ALL SELECT id, status, amount, modified_time, 1, '' FROM src_changes
  UNION ALL SELECT id, status, amount, modified_time, 0, etl_date FROM ods_changes
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY id, modified_time ORDER BY source DESC, etl_date DESC NULLS LAST, amount DESC NULLS LAST,
                               status DESC NULLS LAST) AS place
  FROM versions WHERE modified_time IS NOT NULL
)
SELECT id, status, amount, modified_time AS valid_from, lead(modified_time) OVER w AS valid_to, lead(modified_time) OVER w IS NULL AS is_current
FROM chosen WHERE place = 1 WINDOW w AS (PARTITION BY id ORDER BY modified_time)
"""

MONTHLY_CUSTOMER_RANKING_SQL = f"""
WITH months AS (
  SELECT custkey, CAST(strftime({valid_date_sql('orderdate')}, '%Y%m') AS INTEGER) AS month, sum(totalprice) AS total_price
  FROM src_orders WHERE custkey IS NOT NULL AND totalprice IS NOT NULL AND {valid_date_sql('orderdate')} IS NOT NULL GROUP BY ALL
)
SELECT custkey, month, CAST(total_price AS DECIMAL(28,2)) AS total_price, rank() OVER w AS rank,
       CAST(coalesce(sum(total_price) OVER (w RANGE UNBOUNDED PRECEDING), 0) - total_price * count(*) OVER (PARTITION BY month, total_price) AS DECIMAL(38,2)) AS total_above,
       CAST(sum(total_price) OVER (PARTITION BY month) AS DECIMAL(38,2)) AS month_total
FROM months WINDOW w AS (PARTITION BY month ORDER BY total_price DESC)
"""


def change_history(sources: list[DataFrame], key: str, version: str, columns: list[str], order: list[str]) -> DataFrame:
    """One row for each version of a key with the span in which it was valid.

    ``sources`` come by rising precedence: rows of a later one describe a version before those
    of an earlier one.  Within a source, the row with the greatest ``order`` values does (NULL
    lowest; a source may lack some of these columns).  Rows without a ``version`` are left out.
    Equal neighbouring versions stay separate, and the last version of a key is current.
    """

    def ranked(rank: int, df: DataFrame) -> DataFrame:
        types = {c: t for s in sources for c, t in s.dtypes}
        has = lambda c: F.col(c) if c in df.columns else F.lit(None).cast(types[c])
        # A flag before each value puts NULL lowest.
        keys = [x for c in order for x in (has(c).isNotNull().alias(f"has_{c}"), has(c).alias(c))]
        return df.where(F.col(version).isNotNull()).select(key, version, F.struct(F.lit(rank).alias("source"), *keys).alias("place"), F.struct(*columns).alias("row"))

    rows = reduce(DataFrame.unionByName, (ranked(rank, df) for rank, df in enumerate(sources)))
    # Each version is one row before the window sorts the versions of a key.
    versions = rows.groupBy(key, version).agg(F.max_by("row", "place").alias("row"))
    until = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    return versions.select(key, "row.*", F.col(version).alias("valid_from"), until.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def build_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of the change-tracked table from the raw layer and two source reads,
    stored as a table."""
    sources = [load_extract(spark, folder, name) for name in ("ods_changes", "src_changes", "src_changes_later")]
    history = change_history(sources, "id", "modified_time", ["status", "amount"], ["etl_date", "amount", "status"])
    return materialize(history, Workspace.create(spark, "history").table("change_history"))


def ranking(totals: DataFrame, group: str, value: str, ws: Workspace, parts: int | None = None) -> DataFrame:
    """``totals`` with ``rank`` within each group by falling value, ``total_above`` (the sum of
    all greater values) and ``group_total``.

    A group may hold most rows, so none is sorted in one task.  Rows are dealt out by ranges of
    group and value, which keeps equal values together; the counts and sums of the ranges tell
    where each range starts, and only ranks within a range need a window.
    """
    spark = totals.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = totals.repartitionByRange(parts, F.col(group), F.col(value).desc()).withColumn("range", F.spark_partition_id())
    ranged = ws.checkpoint(ranged)
    ranges = ranged.groupBy(group, "range").agg(F.count("*").alias("n"), F.sum(value).cast("decimal(38,2)").alias("own"))  # a row for each range of a group
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    starts = ranges.select(
        group, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("above"), F.sum("own").over(whole).alias("group_total")
    )
    within = Window.partitionBy(group, "range").orderBy(F.col(value).desc())
    equal = Window.partitionBy(group, "range", value)
    placed = ranged.withColumns({"place": F.rank().over(within), "upto": F.sum(value).over(within), "same": F.sum(value).over(equal)})
    return placed.join(starts, [group, "range"]).select(
        *totals.columns,
        (F.col("before") + F.col("place")).cast("bigint").alias("rank"),
        (F.col("above") + F.col("upto") - F.col("same")).cast("decimal(38,2)").alias("total_above"),
        F.col("group_total").cast("decimal(38,2)").alias("group_total"),
    )


def monthly_customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by their spending in each month, with the sales of those above them."""
    orders = load_extract(spark, folder, "src_orders").where("custkey IS NOT NULL AND totalprice IS NOT NULL")
    dated = orders.select("custkey", calendar_parts("orderdate")["period"].alias("month"), "totalprice").where("month IS NOT NULL")
    totals = dated.groupBy("custkey", "month").agg(F.sum("totalprice").cast("decimal(28,2)").alias("total_price"))
    return ranking(totals, "month", "total_price", Workspace.create(spark, "ranking")).withColumnRenamed("group_total", "month_total")
