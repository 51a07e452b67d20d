"""Streaming loads into the raw layer and continuously maintained reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tierline.functions.columns import as_raw_text
from tierline.functions.dates import date_floor, partition_key
from tierline.operators import reports as ops
from tierline.streaming.sinks import append_unseen_sink, latest_by_key_sink, read_latest, summed_batches_sink


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finish(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def raw_order_schema(source: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in source.fields] + [StructField("dealdate", StringType())])


def stream_orders_to_raw(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    floor: str = "1997-12-01", max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Orders with a valid date from ``floor`` into the raw order layer at ``target``:
    all columns as text, partitioned by business date.  The file sink commits each batch
    in its metadata log together with the checkpointed offsets, so every row is written
    exactly once across stops and restarts."""
    orders = date_floor(_source(spark, source, schema, max_files), "orderdate", floor)
    rows = as_raw_text(orders).withColumn("dealdate", partition_key("orderdate"))
    writer = rows.writeStream.format("parquet").partitionBy("dealdate").option("path", target)
    return _finish(_run(writer, checkpoint, once), once)


def stream_changes_to_raw(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str, run: str,
    keys: tuple[str, ...] = ("id", "modified_time"), max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Change rows into the raw change layer at ``target`` (partitioned by etl_date),
    appending each ``keys`` version not yet loaded under ``etl_date=run``."""
    target_schema = StructType(schema.fields + [StructField("etl_date", StringType())])
    sink = append_unseen_sink(spark, target, target_schema, list(keys), "etl_date", run, time=keys[-1])
    writer = _source(spark, source, schema, max_files).writeStream.foreachBatch(sink)
    return _finish(_run(writer, checkpoint, once), once)


def stream_lineitem_dedup(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str, run: str,
    keys: tuple[str, ...] = ("orderkey", "linenumber"), max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Line items into the raw line layer, dropping repeats of a key already seen in any
    earlier batch.  The seen keys live in the state store of the checkpoint; use the
    RocksDB state store provider when the key set outgrows executor memory."""
    rows = _source(spark, source, schema, max_files).dropDuplicates(list(keys)).withColumn("etldate", F.lit(run))
    writer = rows.writeStream.format("parquet").partitionBy("etldate").option("path", target)
    return _finish(_run(writer, checkpoint, once), once)


def stream_customer_monthly_sales(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    since: str = "1998-01-01", max_files: int | None = None, once: bool = True, compact_every: int = 20,
) -> StreamingQuery:
    """Customer monthly totals kept current as orders arrive; late orders update the
    month they belong to.  Read the result with :func:`customer_monthly_result`."""
    monthly = ops.customer_monthly_sales(_source(spark, source, schema, max_files), since)
    sink = latest_by_key_sink(spark, target, CUSTOMER_MONTHLY_SCHEMA, CUSTOMER_MONTHLY_KEYS, compact_every)
    writer = monthly.writeStream.outputMode("update").foreachBatch(sink)
    return _finish(_run(writer, checkpoint, once), once)


CUSTOMER_MONTHLY_KEYS = ["cust_key", "month"]
# Names depend only on their keys, so they are carried as part of the key.
NATION_MONTHLY_KEYS = ["region_key", "nation_key", "year", "month", "nation_name", "region_name"]
CUSTOMER_MONTHLY_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "cust_key", "type": "long", "nullable": True, "metadata": {}},
            {"name": "month", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "total_price", "type": "decimal(28,2)", "nullable": True, "metadata": {}},
            {"name": "total_order", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)
NATION_MONTHLY_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("nation_key", "integer"), ("nation_name", "string"), ("region_key", "integer"), ("region_name", "string"),
                ("totalconsumption", "decimal(28,2)"), ("totalorder", "long"), ("year", "string"), ("month", "string"),
            ]
        ],
    }
)


def customer_monthly_result(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, CUSTOMER_MONTHLY_SCHEMA, CUSTOMER_MONTHLY_KEYS)


def stream_nation_monthly_sales(
    spark: SparkSession, source: str, schema: StructType, customer: DataFrame, nation: DataFrame, region: DataFrame,
    target: str, checkpoint: str, max_files: int | None = None, once: bool = True, compact_every: int = 20,
) -> StreamingQuery:
    """The nation monthly report kept current as orders arrive.

    Each micro-batch runs the batch report on its own orders: totals per customer and
    month first (combined map-side, so a customer with a large share of orders is a few
    rows), then the join with the static customer geography, with adaptive execution.
    The report is the sum of the per-batch totals; read it with
    :func:`nation_monthly_result`.
    """
    orders = _source(spark, source, schema, max_files)

    def totals(batch: DataFrame) -> DataFrame:
        return ops.nation_monthly_sales(batch, customer, nation, region)

    sink = summed_batches_sink(spark, target, NATION_MONTHLY_SCHEMA, NATION_MONTHLY_KEYS, totals, compact_every)
    writer = orders.writeStream.foreachBatch(sink)
    return _finish(_run(writer, checkpoint, once), once)


def nation_monthly_result(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, NATION_MONTHLY_SCHEMA, NATION_MONTHLY_KEYS, combine="sum")
