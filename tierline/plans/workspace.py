"""Where jobs keep their tables: a database placed in the cluster's shared folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``, the same
place reliable checkpoints go, so every executor can read what any other wrote and a
lost executor loses nothing.  Each run gets its own database under it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A database and a folder of one run; tables are created inside it."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, prefix: str = "wh", root: str | None = None) -> "Workspace":
        root = (root or shared_folder(spark)).rstrip("/")
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        location = f"{root}/tierline/{name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/warehouse'")
        return cls(spark, name, location)

    @classmethod
    def named(cls, spark: SparkSession, name: str, root: str | None = None) -> "Workspace":
        """A workspace with a fixed name, opened again by every call: a restarted job
        finds the tables (and the run log) an earlier attempt left."""
        if not name.replace("_", "").isalnum():
            raise ValueError("workspace names use letters, digits and underscores")
        root = (root or shared_folder(spark)).rstrip("/")
        location = f"{root}/tierline/{name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/warehouse'")
        return cls(spark, name, location)

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Cut lineage with a reliable checkpoint in the shared folder."""
        sc = self.spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(f"{self.location}/checkpoints")
        return df.checkpoint(eager=True)
