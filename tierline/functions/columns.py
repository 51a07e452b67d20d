"""Row-shape helpers shared by the cleaning jobs: audit columns, schema conformance,
raw-text projection and the choice of date-like columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tierline.functions.dates import normalize_dates

# The four audit columns of every detail-layer table, in table order.
AUDIT_COLUMNS = ("dwd_insert_user", "dwd_insert_time", "dwd_modify_user", "dwd_modify_time")
DEFAULT_AUDIT_USER = "user1"


def audit_values(user: str = DEFAULT_AUDIT_USER, at: str | _dt.datetime | None = None) -> dict[str, Column]:
    """Literal audit columns for one run: the same user and instant in every row."""
    if at is None:
        at = _dt.datetime.now().replace(microsecond=0)
    if isinstance(at, _dt.datetime):
        at = at.strftime("%Y-%m-%d %H:%M:%S")
    return {
        "dwd_insert_user": F.lit(user),
        "dwd_insert_time": F.lit(at),
        "dwd_modify_user": F.lit(user),
        "dwd_modify_time": F.lit(at),
    }


def with_audit(
    df: DataFrame,
    user: str = DEFAULT_AUDIT_USER,
    at: str | _dt.datetime | None = None,
    before: str | None = None,
) -> DataFrame:
    """Append the audit columns; with ``before``, place them just before that column
    (the partition column of a detail table)."""
    out = df.withColumns(audit_values(user, at))
    if before is None:
        return out
    data = [c for c in df.columns if c != before]
    return out.select(*data, *AUDIT_COLUMNS, before)


def conform(
    df: DataFrame,
    schema: StructType,
    rename: dict[str, str] | None = None,
    by: str = "name",
) -> DataFrame:
    """Select, rename and cast ``df`` to ``schema``.

    ``by="name"`` takes each target field from the source column of the same name (after
    ``rename``, which maps source name to target name); ``by="position"`` binds the i-th
    source column to the i-th field.  Casts use ``try_cast``, so text that does not parse
    or does not fit becomes NULL instead of failing the job.
    """
    rename = rename or {}
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns cannot bind to {len(schema.fields)} fields")
        pairs = list(zip(df.columns, schema.fields))
    elif by == "name":
        source_for = {rename.get(c, c): c for c in df.columns}
        missing = [f.name for f in schema.fields if f.name not in source_for]
        if missing:
            raise ValueError(f"no source column for {missing}")
        pairs = [(source_for[f.name], f) for f in schema.fields]
    else:
        raise ValueError("by must be 'name' or 'position'")
    return df.select(*[_cast(F.col(src), field.dataType, dict(df.dtypes)[src]).alias(field.name) for src, field in pairs])


def _cast(c: Column, target: DataType, source_type: str) -> Column:
    if target.simpleString() == source_type:
        return c
    return c.try_cast(target)


def as_raw_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column as text, the way a raw layer stores extracts: integers and decimals in
    plain form (``12.50``).  Columns listed in ``keep`` pass through."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def date_like_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Columns to normalise: date or timestamp columns, and text columns whose name ends in
    ``date`` in any letter case.  Columns in ``exclude`` (partition columns) never are."""
    chosen = []
    for name, dtype in df.dtypes:
        if name in exclude:
            continue
        if dtype in ("date", "timestamp", "timestamp_ntz"):
            chosen.append(name)
        elif dtype == "string" and name.lower().endswith("date"):
            chosen.append(name)
    return chosen


def normalize_date_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rewrite every date-like column as ``yyyy-MM-dd HH:mm:ss`` text, order kept."""
    return normalize_dates(df, date_like_columns(df, exclude))
