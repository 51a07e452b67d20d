"""Partition-aware writes into catalog tables.

Inserts bind by name: the frame is re-ordered to the table's columns before writing, so
a frame built in another column order can never land values in the wrong column.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.catalog import partition_columns, quote_literal


@contextmanager
def _session_conf(spark, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _overwrites_dynamically(spark, table: str) -> bool:
    """Whether the table itself carries ``partitionOverwriteMode=dynamic``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return any(
        (r[0] or "").strip() == "Storage Properties" and "partitionoverwritemode=dynamic" in (r[1] or "").lower()
        for r in rows
    )


def _ordered(df: DataFrame, table: str) -> DataFrame:
    columns = df.sparkSession.table(table).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks columns {missing} of {table}")
    return df.select(*columns)


def write_partition(df: DataFrame, table: str, spec: dict[str, str], mode: str = "overwrite") -> None:
    """Write ``df`` into one named partition.

    ``overwrite`` replaces exactly that partition, emptying it when ``df`` is empty;
    every other partition is untouched.  ``append`` adds the rows to it.
    """
    spark = df.sparkSession
    data = df.withColumns({k: F.lit(v) for k, v in spec.items()})
    data = _ordered(data, table)
    if mode == "append":
        data.write.insertInto(table)
        return
    if mode != "overwrite":
        raise ValueError("mode must be 'overwrite' or 'append'")
    parts = set(spec)
    data_cols = ", ".join(f"`{c}`" for c in data.columns if c not in parts)
    spec_sql = ", ".join(f"`{k}` = {quote_literal(v)}" for k, v in spec.items())
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({spec_sql}) SELECT {data_cols} FROM {{src}}",
        src=data,
    )


def write_dynamic(df: DataFrame, table: str, mode: str = "append") -> None:
    """Write rows into the partitions named by their own partition columns.

    ``overwrite`` replaces only the partitions that occur in ``df``; ``append`` adds to
    them, creating partitions as needed.  Rows are rebalanced on the partition columns
    first, so each partition is written by few tasks (few files) while adaptive
    execution still splits a hot partition across tasks.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, table)
    data = _ordered(df, table)
    if parts:
        data = data.hint("rebalance", *parts)
    if mode == "append":
        data.write.insertInto(table)
    elif mode == "overwrite":
        if _overwrites_dynamically(spark, table):
            data.write.insertInto(table, overwrite=True)
        else:
            # Without the table option the session setting decides; it is set only for
            # this insert, never left changed.
            with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                data.write.insertInto(table, overwrite=True)
    else:
        raise ValueError("mode must be 'overwrite' or 'append'")
