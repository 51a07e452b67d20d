"""Current-state merge: keep the newest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_current(current: DataFrame, changes: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key`` from ``current`` and ``changes``: the row with the greatest
    ``version`` (NULL lowest); on a tie a row from ``changes`` wins.

    A ``max_by`` aggregate on the key combines map-side, so hot keys are reduced before
    the shuffle, and no sort of whole partitions is needed (as a window would).
    """
    columns = [c for c in changes.columns]
    cur = current.select(*columns).withColumn("_from_changes", F.lit(0))
    new = changes.select(*columns).withColumn("_from_changes", F.lit(1))
    both = cur.unionByName(new)
    order = F.struct(
        F.col(version).isNotNull().cast("int"),
        F.col(version),
        F.col("_from_changes"),
    )
    row = F.struct(*[F.col(c) for c in columns])
    merged = both.groupBy(key).agg(F.max_by(row, order).alias("_row"))
    return merged.select("_row.*")
