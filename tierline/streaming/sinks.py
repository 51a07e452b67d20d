"""Exactly-once sinks for micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Folder key of each micro-batch's rows (names starting with "_" are hidden from readers).
BATCH_COLUMN = "batch_id"
# Folder key of a compacted snapshot: the last batch it includes.
SNAPSHOT_COLUMN = "upto"
MANIFEST_SCHEMA = StructType([StructField(SNAPSHOT_COLUMN, LongType())])


def _updates(path: str) -> str:
    return f"{path.rstrip('/')}/updates"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def _manifest(path: str) -> str:
    return f"{path.rstrip('/')}/manifest"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows as the folder ``updates/batch_id=<id>`` of a batch-folder
    table, replacing that folder only."""
    df.write.mode("overwrite").parquet(f"{_updates(path)}/{BATCH_COLUMN}={batch_id}")


def latest_by_key_sink(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], compact_every: int = 20
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for an aggregation in update mode.

    Each micro-batch's updated rows go to their own folder ``updates/batch_id=<id>``,
    overwritten as a whole, so a replayed batch rewrites the same rows instead of adding
    copies.  Every ``compact_every`` batches the current result is written as a snapshot
    (:func:`compact_latest`), so readers never go through more than that many batch
    folders after the newest snapshot.  Nothing is deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest(spark, path, schema, keys, batch_id)

    return write


def _snapshot_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch covered by a recorded snapshot (older than ``before`` if given)."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(path))
    except AnalysisException:
        return None
    if before is not None:
        manifest = manifest.where(F.col(SNAPSHOT_COLUMN) < F.lit(before))
    return manifest.agg(F.max(SNAPSHOT_COLUMN)).first()[0]


def read_latest(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], until: int | None = None, combine: str = "latest"
) -> DataFrame:
    """The current result of a batch-folder sink (or its state as of batch ``until``).

    ``combine="latest"`` takes, per key, the row of the latest batch (update-mode
    aggregations); ``combine="sum"`` adds the value columns over all batches (per-batch
    totals).  Reads the newest usable snapshot and only the batch folders after it, both
    chosen by partition filters; NULL keys form their own groups.
    """
    upto = _snapshot_batch(spark, path, before=until)
    batch_schema = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())])
    rows = spark.read.schema(batch_schema).parquet(_updates(path))
    if until is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= F.lit(until))
    if upto is not None:
        rows = rows.where(F.col(BATCH_COLUMN) > F.lit(upto))
        snap_schema = StructType(schema.fields + [StructField(SNAPSHOT_COLUMN, LongType())])
        snap = spark.read.schema(snap_schema).parquet(_snapshots(path)).where(F.col(SNAPSHOT_COLUMN) == F.lit(upto))
        rows = snap.withColumnRenamed(SNAPSHOT_COLUMN, BATCH_COLUMN).unionByName(rows)
    values = [f for f in schema.fields if f.name not in keys]
    if combine == "sum":
        result = rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])
        return result.select(*schema.fieldNames())
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[f.name for f in values]), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{f.name}").alias(f.name) for f in values]).select(*schema.fieldNames())


def compact_latest(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], upto: int, combine: str = "latest"
) -> None:
    """Write the result as of batch ``upto`` as the snapshot ``snapshots/upto=<upto>``
    and record it in the manifest.  The snapshot is built only from older snapshots and
    batch folders, never from itself, so a replayed batch can compact again safely."""
    current = read_latest(spark, path, schema, keys, until=upto, combine=combine)
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/{SNAPSHOT_COLUMN}={upto}")
    spark.createDataFrame([(upto,)], MANIFEST_SCHEMA).write.mode("append").parquet(_manifest(path))


def summed_batches_sink(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: list[str],
    totals: Callable[[DataFrame], DataFrame],
    compact_every: int = 20,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for additive reports computed batch by batch.

    ``totals`` turns one micro-batch into per-key totals with ordinary batch operators,
    so each batch gets adaptive execution and map-side combining; the totals of batch
    ``<id>`` replace the folder ``updates/batch_id=<id>`` (a replay rewrites it), and the
    report is their sum (:func:`read_latest` with ``combine="sum"``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(totals(batch).select(*schema.fieldNames()), path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest(spark, path, schema, keys, batch_id, combine="sum")

    return write


def append_unseen_sink(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], partition: str, value: str, time: str
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that appends rows whose ``keys`` (NULL matching NULL) the
    target at ``path`` does not hold yet, under ``partition=value``.

    The check runs against the target as it is when the batch runs, so a replayed batch
    finds its rows already written and adds nothing.  ``time`` is the one of the keys that
    bounds what is read of the target: its range in the batch, and NULLs.
    """
    from tierline.operators.increments import unseen

    def write(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min(time).cast("string"), F.max(time).cast("string")).first()
        bounds = [F.lit(x).cast(schema[time].dataType) for x in (low, high)]
        target = spark.read.schema(schema).parquet(path).where(F.col(time).isNull() | F.col(time).between(*bounds))
        fresh = unseen(batch.dropDuplicates(keys), target, keys, null_safe=True)
        fresh.withColumn(partition, F.lit(value)).write.mode("append").partitionBy(partition).parquet(path)

    return write
