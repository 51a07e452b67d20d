"""Table access shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def checkpointed(df: DataFrame, parts: int | None = None) -> DataFrame:
    """``df`` computed once and kept in the folder that ``spark.checkpoint.dir`` names, so a
    lost executor costs no earlier step.  Where the session names none, a folder beside the
    warehouse is used, which the cluster shares as well.  ``parts`` merges the partitions of
    small results, so that many steps on them do not each run many tiny tasks."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return (df.coalesce(parts) if parts else df).checkpoint()


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, for functions that take Arrow batches."""
    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def limit_batches(spark: SparkSession) -> None:
    """Let the session send texts to Python in batches of a few megabytes.  By default a
    batch takes up to 10,000 texts or 64 MB, which both sides hold several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def columns(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files in the folder that the cluster shares for this application."""
    context = spark.sparkContext
    shared = context.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of the arrays in ``vector``; of equally frequent ones, the
    longest; 0 if there are none."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    return (lengths.first() or [0])[0]
