"""Warehouse table and extract readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.catalog import list_partition_values


def load_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extracted table, stored as ``<folder>/<name>.parquet``, with its declared
    Parquet schema.  Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a warehouse table, partition columns included."""
    return spark.table(table)


def read_partitions(
    spark: SparkSession,
    table: str,
    column: str,
    equals: str | None = None,
    since: str | None = None,
    latest: bool = False,
) -> DataFrame:
    """Read one partition (``equals``), a range (``since``, inclusive, compared as text of
    equal width) or the ``latest`` partition of a table.

    Each form is a filter on the partition column, so only the chosen partitions' files
    are listed and read.  ``latest`` asks the catalog for the partition names and reads
    only the greatest one, instead of scanning the table to find it.
    """
    df = spark.table(table)
    if equals is not None:
        return df.where(F.col(column) == F.lit(equals))
    if since is not None:
        return df.where(F.col(column) >= F.lit(since))
    if latest:
        values = [v for v in list_partition_values(spark, table, column) if v is not None]
        if not values:
            return df.where(F.lit(False))
        return df.where(F.col(column) == F.lit(max(values)))
    return df


def extract_pattern(folder: str, name: str) -> str:
    """A path pattern matching exactly one extract file, usable as a file stream source
    (stream sources take directories or patterns, not single files)."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
