"""High-water marks: the largest value a target already holds.

A mark is one scalar, computed as a global aggregate that Spark combines map-side, and
is the only thing an incremental load brings back to the driver.  Comparing the source
to a literal mark lets the filter reach the source scan (Parquet row groups, JDBC WHERE
clauses) instead of joining the source with the target.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value(c: str | Column, as_type: str | None) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    # Keys stored as text compare as numbers: '999' never beats '1000'; junk is ignored.
    return c.try_cast(as_type) if as_type else c


def mark_column(columns: list[str] | str, as_type: str | None = None) -> Column:
    """Aggregate expression of the mark over one column, or the greatest of several
    (NULLs skipped; a row with one NULL column still contributes the other)."""
    if isinstance(columns, str):
        columns = [columns]
    values = [_value(c, as_type) for c in columns]
    return F.max(values[0] if len(values) == 1 else F.greatest(*values))


def high_water_mark(df: DataFrame, columns: list[str] | str, as_type: str | None = None, default: Any = None) -> DataFrame:
    """One-row frame ``mark``; with ``default``, an empty target gives that value."""
    mark = mark_column(columns, as_type)
    if default is not None:
        mark = F.coalesce(mark, F.lit(default))
    return df.agg(mark.alias("mark"))


def mark_value(df: DataFrame, columns: list[str] | str, as_type: str | None = None) -> Any:
    """The mark as a Python value; None when the target holds no usable value.  Use
    :func:`mark_literal` to compare columns with it: Python has no zone-less timestamp
    that Spark would read back as one."""
    return df.agg(mark_column(columns, as_type).alias("mark")).first()["mark"]


def mark_literal(df: DataFrame, columns: list[str] | str, as_type: str | None = None) -> Column | None:
    """The mark as a Spark literal of the mark's own type, or None without a mark.

    The value travels through the driver in a form that converts back exactly whatever
    the session time zone: zone-less timestamps, dates and decimals as text, zoned
    timestamps as epoch microseconds.  Comparisons with the literal are pushed into the
    source scan like any constant predicate.
    """
    mark = mark_column(columns, as_type)
    dtype = df.select(mark.alias("m")).schema["m"].dataType.simpleString()
    if dtype == "timestamp":
        value = df.agg(F.unix_micros(mark).alias("m")).first()["m"]
        return None if value is None else F.timestamp_micros(F.lit(value))
    if dtype in ("timestamp_ntz", "date") or dtype.startswith("decimal"):
        value = df.agg(mark.cast("string").alias("m")).first()["m"]
        return None if value is None else F.lit(value).cast(dtype)
    value = df.agg(mark.alias("m")).first()["m"]
    return None if value is None else F.lit(value).cast(dtype)
