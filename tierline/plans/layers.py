"""The raw layer as earlier loads left it, set up inside a run's workspace.

Jobs that extend or maintain the raw layer start from the raw tables stored in the
extract folder (``ods_orders``, ``ods_changes``) and write them into partitioned
catalog tables of the workspace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tierline.catalog import create_raw_table
from tierline.plans.workspace import Workspace
from tierline.sinks.partitions import write_dynamic
from tierline.sources.tables import load_extract


def stored_raw_table(spark: SparkSession, ws: Workspace, folder: str, extract: str, table: str, partition: str) -> str:
    """Store a raw extract (which carries its own partition column) as a table
    partitioned by that column, and return the table name.  The partitions present in
    the extract are replaced, so storing it again leaves the same table."""
    rows = load_extract(spark, folder, extract)
    name = ws.table(table)
    create_raw_table(spark, name, rows.schema, partition)
    write_dynamic(rows, name, "overwrite")
    return name


def standing_table(spark: SparkSession, ws: Workspace, folder: str, table: str, store: Callable[[SparkSession, Workspace, str], str]) -> str:
    """The raw table as it stands in the workspace; ``store`` sets it up if there is none."""
    name = ws.table(table)
    return name if spark.catalog.tableExists(name) else store(spark, ws, folder)


def raw_orders(spark: SparkSession, ws: Workspace, folder: str) -> str:
    """The raw order layer, all text, partitioned by business date ``dealdate``."""
    return stored_raw_table(spark, ws, folder, "ods_orders", "orders", "dealdate")


def raw_changes(spark: SparkSession, ws: Workspace, folder: str) -> str:
    """The raw change layer, partitioned by load date ``etl_date``."""
    return stored_raw_table(spark, ws, folder, "ods_changes", "changes", "etl_date")
