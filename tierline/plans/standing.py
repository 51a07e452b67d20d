"""A standing order warehouse, extended by one run for each load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline import catalog
from tierline.plans.clean import build_dimensions, clean_orders
from tierline.plans.daily import RunLog, fact_reports, refresh_order_facts
from tierline.plans.extract import load_snapshots
from tierline.plans.workspace import Workspace


def load_date(spark: SparkSession, ws: Workspace, run: str, orders: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Load one date: snapshots of ``dimensions`` (customer, nation, region), then new
    ``orders`` into the raw table and the cleaned fact, then raw retention.

    Steps that the run log has as finished are skipped.  So a stopped run goes on where it
    was, and a date that is run again, even after later ones, changes nothing.
    """
    log, raw, fact = RunLog(spark, ws, run), ws.table("orders"), ws.table("fact_orders")

    def snapshots() -> None:
        load_snapshots(spark, ws, "", run, sources=dimensions)
        build_dimensions(spark, ws, run)

    def facts() -> None:
        catalog.create_table(spark, fact, clean_orders(spark.table(raw)).schema, ["dealdate"])
        refresh_order_facts(spark, raw, fact, orders)

    for step, work in (("snapshots", snapshots), ("orders", facts)):
        if not log.done(step):
            work()
            log.finish(step)


def nation_report(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Monthly sales by nation over all cleaned orders, with the latest dimension snapshot."""
    latest = max(v for v in catalog.list_partition_values(spark, ws.table("dim_customer"), "etldate") if v is not None)
    return fact_reports(spark, ws, latest)["nation_monthly"]
