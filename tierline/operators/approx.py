"""Sketch-based estimates for large groups: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles, both mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.dates import calendar_parts


def distinct_customers_by_nation_month(orders: DataFrame, customer: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact order count and estimated distinct customers per nation, year and month.

    Orders are counted per customer and month first (map-side combined), so a customer
    with many orders is one row before the join with its nation.  The estimate is a
    HyperLogLog++ sketch with relative standard deviation ``rsd``.
    """
    parts = calendar_parts("orderdate")
    per_customer = orders.select("custkey", parts["year"].alias("year"), parts["month"].alias("month")).groupBy(
        "custkey", "year", "month"
    ).agg(F.count(F.lit(1)).alias("n"))
    c = customer.select("custkey", F.col("nationkey").alias("nation_key"))
    joined = per_customer.join(c, "custkey", "left")
    return joined.groupBy("nation_key", "year", "month").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.approx_count_distinct("custkey", rsd).cast("double").alias("customers_estimate"),
    )


def order_value_quantiles_by_nation(orders: DataFrame, customer: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of order value per
    customer nation.  ``percentile_approx`` returns values that occur in the group, with
    rank error at most ``1 / accuracy`` of the group size."""
    c = customer.select("custkey", F.col("nationkey").alias("nation_key"))
    joined = orders.select("custkey", "totalprice").join(c, "custkey", "left")
    q = F.percentile_approx("totalprice", [0.5, 0.9], accuracy)
    return joined.groupBy("nation_key").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "nation_key", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
