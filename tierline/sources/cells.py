"""Flatten exported wide-column cells (row key, family, qualifier, version, bytes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells_to_rows(
    cells: DataFrame,
    columns: dict[str, tuple[str, str]],
    row_key: str = "row_key",
    charset: str = "UTF-8",
) -> DataFrame:
    """One row per row key with a text column per ``name: (family, qualifier)``.

    Each column holds the value of the newest version (largest ``ts``) of its cell,
    decoded as ``charset``; a missing cell gives NULL.  This is a single hash aggregation
    on the row key with ``max_by``, which combines map-side, so repeated cells and many
    versions are reduced before the shuffle.
    """
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts"))).alias(name))
    wide = cells.groupBy(row_key).agg(*aggs)
    return wide.select(row_key, *[F.decode(F.col(n), charset).alias(n) for n in columns])
