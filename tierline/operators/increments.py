"""Incremental selection: the source rows that are new relative to a target.

Mark rules compare each source row with the target's high-water mark (strictly
greater); "unseen" rules anti-join the source with the values the target holds.  None of
these update or delete: a changed row that is selected is appended as a new version.
With an empty target (no mark), every source row is new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.dates import date_floor, partition_key
from tierline.operators.marks import mark_literal


def after_mark(src: DataFrame, columns: list[str] | str, mark) -> DataFrame:
    """Source rows where any of ``columns`` is strictly above ``mark`` (a literal Column
    from :func:`mark_literal`, or a plain number); a NULL side fails its comparison.
    ``mark=None`` selects every row."""
    if mark is None:
        return src
    if not isinstance(mark, Column):
        mark = F.lit(mark)
    if isinstance(columns, str):
        columns = [columns]
    # A plain comparison on a literal: a NULL side is not selected by the filter, and the
    # predicate reaches the source scan (Parquet statistics, JDBC WHERE clauses).
    cond = reduce(lambda a, b: a | b, [F.col(c) > mark for c in columns])
    return src.where(cond)


def after_key(src: DataFrame, tgt: DataFrame, key: str, target_key: str | None = None) -> DataFrame:
    """Source rows whose integer key exceeds the target's largest key read as a 64-bit
    integer (text keys compare as numbers; non-integer text is ignored)."""
    mark = mark_literal(tgt, target_key or key, as_type="bigint")
    return after_mark(src, key, mark)


def with_business_date(df: DataFrame, date_col: str, name: str = "dealdate") -> DataFrame:
    return df.withColumn(name, partition_key(date_col))


def after_key_since(
    src: DataFrame, tgt: DataFrame, key: str, date_col: str, floor: str, partition: str = "dealdate"
) -> DataFrame:
    """:func:`after_key` restricted to valid dates on or after ``floor``, with the
    ``yyyyMMdd`` business-date partition key added."""
    return with_business_date(date_floor(after_key(src, tgt, key), date_col, floor), date_col, partition)


def after_time(src: DataFrame, tgt: DataFrame, columns: list[str] | str) -> DataFrame:
    """Source rows where any of ``columns`` is strictly later than one mark: the latest
    value of any of those columns in the target."""
    return after_mark(src, columns, mark_literal(tgt, columns))


def unseen(
    src: DataFrame,
    tgt: DataFrame,
    on: list[str] | str,
    null_safe: bool = False,
    target_cast: dict[str, str] | None = None,
) -> DataFrame:
    """Source rows whose ``on`` values occur in no target row.

    The target side is reduced to its distinct ``on`` values first (a map-side combined
    aggregate), so repeated and hot values never inflate the join.  By default NULL
    matches nothing, so source rows with a NULL in ``on`` are always selected; with
    ``null_safe`` NULL matches NULL.  ``target_cast`` reads target columns as another
    type (text keys as ``bigint``; text that does not parse matches nothing).
    """
    if isinstance(on, str):
        on = [on]
    target_cast = target_cast or {}
    keys = tgt.select(*[(F.col(c).try_cast(target_cast[c]) if c in target_cast else F.col(c)).alias(f"_t_{c}") for c in on])
    keys = keys.distinct()
    if not null_safe:
        keys = keys.where(reduce(lambda a, b: a & b, [F.col(f"_t_{c}").isNotNull() for c in on]))
    cond = [(src[c].eqNullSafe(keys[f"_t_{c}"]) if null_safe else src[c] == keys[f"_t_{c}"]) for c in on]
    return src.join(keys, reduce(lambda a, b: a & b, cond), "left_anti")


def unseen_key_since(
    src: DataFrame, tgt: DataFrame, key: str, date_col: str, floor: str, partition: str = "dealdate"
) -> DataFrame:
    """Source rows dated from ``floor`` whose key is absent from the target, including
    gaps below the target's mark, with the business-date partition key added."""
    fresh = unseen(date_floor(src, date_col, floor), tgt, key, target_cast={key: "bigint"})
    return with_business_date(fresh, date_col, partition)


def where_max_exceeds(df: DataFrame, a: str, b: str) -> DataFrame:
    """All rows if the largest non-NULL ``a`` is later than the largest non-NULL ``b``,
    otherwise none.  Both maxima and their comparison come from one aggregate; only the
    verdict travels to the driver."""
    passes = df.agg(F.coalesce(F.max(a) > F.max(b), F.lit(False)).alias("passes")).first()["passes"]
    return df if passes else df.where(F.lit(False))


def missed_by_mark(src: DataFrame, tgt: DataFrame, time_col: str, keys: list[str]) -> DataFrame:
    """Source rows a strict time mark will never load: a non-NULL time at or before the
    target's mark, and no target row with the same ``keys`` and time."""
    mark = mark_literal(tgt, time_col)
    if mark is None:
        return src.where(F.lit(False))
    candidates = src.where(F.col(time_col) <= mark)
    return unseen(candidates, tgt, keys + [time_col])
