"""Jobs that rewrite partitions of a standing table: repair by key, and file compaction.

New contents are stored beside the table first and entered in the load ledger.  Only then do
they replace the old partitions.  A run that stops half-way through leaves that copy, which the
next run puts in place before it does anything else, so no row is ever lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import catalog
from tierline.functions.columns import as_raw_text
from tierline.functions.dates import partition_key
from tierline.plans.layers import raw_orders
from tierline.plans.ledger import LoadLedger
from tierline.plans.sqltext import dealdate_sql, raw_text_sql
from tierline.plans.workspace import Workspace
from tierline.sinks.partitions import write_dynamic
from tierline.sources.tables import load_extract

FILE_BYTES = 128 << 20

REPAIR_RAW_ORDERS_SQL = f"""
SELECT {raw_text_sql()}, {dealdate_sql('orderdate')} AS dealdate FROM src_orders
WHERE orderkey IN (SELECT TRY_CAST(orderkey AS BIGINT) FROM ods_orders WHERE regexp_full_match(trim(orderkey), '[-+]?[0-9]+'))
"""
COMPACT_RAW_PARTITIONS_SQL = "SELECT nullif(dealdate, '') AS dealdate, count(*) AS rows, 1 AS files FROM ods_orders GROUP BY ALL"


def file_sizes(rows: DataFrame, column: str) -> DataFrame:
    """The data files and bytes of each partition of a table or folder."""
    files = rows.select(column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy(column).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def _put_in_place(spark: SparkSession, table: str, column: str, path: str) -> None:
    """Replace the partitions named in ``path`` by the rows stored there.  A partition gets one
    file for each full 128 MB, and one at least."""
    stored = spark.read.schema(spark.table(table).schema).parquet(f"{path}/rows")
    sizes = file_sizes(stored, column).select(F.col(column).alias("own"), F.greatest(F.lit(1), F.floor(F.col("bytes") / FILE_BYTES)).cast("int").alias("wanted"))
    wanted = sizes.agg(F.sum("wanted")).first()[0]
    if wanted:
        share = F.pmod(F.xxhash64(*stored.columns), F.col("wanted"))
        dealt = stored.join(sizes, F.col(column).eqNullSafe(F.col("own"))).repartition(min(wanted, 10_000), F.col(column), share)
        dealt.select(*stored.columns).write.insertInto(table, overwrite=True)
    names = spark.read.parquet(f"{path}/partitions").join(sizes, F.col("name").eqNullSafe(F.col("own")), "left_anti")
    emptied = [catalog.DEFAULT_PARTITION if r.name is None else r.name for r in names.collect()]
    catalog.drop_partitions(spark, table, [{column: name} for name in emptied])


def finish_rewrites(ledger: LoadLedger, name: str, table: str, column: str) -> None:
    """Put stored contents in place that a stopped run has left."""
    for own, path, step in list(ledger.entries):
        if own == name and step == "stored" and not ledger.has(name, path, "replaced"):
            _put_in_place(ledger.spark, table, column, path)
            ledger.enter(name, path, "replaced")


def replace_partitions(ledger: LoadLedger, name: str, table: str, column: str, rows: DataFrame, touched: DataFrame) -> None:
    """Give the ``touched`` partitions (one column) the contents ``rows``; those without rows
    are dropped.  ``rows`` may be read from the table itself.  The copy is emptied once its
    rows are in place."""
    path = ledger.ws.path(f"rewrites/{uuid.uuid4().hex}")
    touched.toDF("name").write.parquet(f"{path}/partitions")
    rows.hint("rebalance", column).write.partitionBy(column).parquet(f"{path}/rows")
    old, new = ledger.spark.read.schema(rows.schema).parquet(f"{path}/rows").count(), rows.count()
    if old != new:
        raise RuntimeError(f"{old} of {new} rows were stored; {table} is left as it was")
    ledger.enter(name, path, "stored", new)
    finish_rewrites(ledger, name, table, column)
    rows.limit(0).write.mode("overwrite").parquet(f"{path}/rows")


def repair_by_key(ledger: LoadLedger, name: str, table: str, source: DataFrame, key: str, date_column: str, column: str) -> None:
    """Bring the rows of an all-text raw table up to date with the source.

    Afterwards the table holds the source's current row for each key that it held before, in
    the partition of that row's date.  Rows with a key that the source lacks, or that is no
    whole number, go to ``<name>_quarantine``.  Partitions that are right already are neither
    read twice nor written, so a second repair changes nothing.
    """
    spark, ws = ledger.spark, ledger.ws
    finish_rewrites(ledger, name, table, column)
    held = spark.table(table)
    number = F.col(key).try_cast("bigint")
    keys = held.select(number.alias("held_key")).where("held_key IS NOT NULL").distinct()
    current = source.join(keys, source[key] == keys["held_key"], "left_semi").withColumn(column, partition_key(date_column))
    current = as_raw_text(current, keep=(column,)).select(*held.columns)
    touched = ws.checkpoint(held.exceptAll(current).select(column).union(current.exceptAll(held).select(column)).distinct())
    if touched.isEmpty():
        return
    lost = held.join(source.select(F.col(key).alias("source_key")), number == F.col("source_key"), "left_anti")
    quarantine = ws.table(f"{name}_quarantine")
    catalog.create_table(spark, quarantine, held.schema)
    lost.exceptAll(spark.table(quarantine)).write.insertInto(quarantine)
    names = touched.withColumnRenamed(column, "name")
    replace_partitions(ledger, name, table, column, current.join(names, F.col(column).eqNullSafe(F.col("name")), "left_semi"), touched)


def compact(ledger: LoadLedger, name: str, table: str, column: str) -> None:
    """Merge the data files of partitions that have more than one for each started 128 MB.
    Others are left alone."""
    spark = ledger.spark
    finish_rewrites(ledger, name, table, column)
    many = ledger.ws.checkpoint(file_sizes(spark.table(table), column).where(F.col("files") > F.ceil(F.col("bytes") / FILE_BYTES)).select(F.col(column).alias("name")))
    if not many.isEmpty():
        rows = spark.table(table)
        replace_partitions(ledger, name, table, column, rows.join(many, F.col(column).eqNullSafe(F.col("name")), "left_semi"), many)


def repair_raw_orders(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """The raw order table after its repeats, outdated versions and deleted orders have given
    way to the source's current rows."""
    ws = Workspace.create(spark, "repair")
    table = raw_orders(spark, ws, folder)
    for _ in range(runs):
        repair_by_key(LoadLedger(spark, ws), "orders", table, load_extract(spark, folder, "src_orders"), "orderkey", "orderdate", "dealdate")
    return spark.table(table)


def compact_raw_partitions(spark: SparkSession, folder: str, loads: int = 3, runs: int = 1) -> DataFrame:
    """Rows and data files of each raw order partition after ``loads`` appends and their
    compaction."""
    ws = Workspace.create(spark, "compact")
    rows = load_extract(spark, folder, "ods_orders")
    table = ws.table("orders")
    catalog.create_raw_table(spark, table, rows.schema, "dealdate")
    for load in range(loads):
        write_dynamic(rows.where(F.pmod(F.xxhash64("orderkey", "orderstatus"), F.lit(loads)) == load), table, "append")
    for _ in range(runs):
        compact(LoadLedger(spark, ws), "orders", table, "dealdate")
    files = file_sizes(spark.table(table), "dealdate").select(F.col("dealdate").alias("own"), "files")
    counts = spark.table(table).groupBy("dealdate").agg(F.count("*").alias("rows"))
    return counts.join(files, F.col("dealdate").eqNullSafe(F.col("own"))).select("dealdate", "rows", "files")
