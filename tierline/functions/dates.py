"""Strict date text handling.

Source systems deliver dates as text.  The only accepted layouts are ``yyyy-MM-dd`` and
``yyyy-MM-dd HH:mm:ss``, naming a real calendar date and time; anything else (padding,
other layouts, impossible dates such as 1998-02-30, empty text) is treated as NULL.

All conversions are done with string functions and ``try_to_date`` on the date part, so
results never depend on the session time zone (no daylight-saving shifts) and bad input
never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted date text: a date, optionally followed by a 24-hour wall-clock time.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# Accepted timestamp text for epoch parsing: the full form only.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

MILLIS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(c: str | Column) -> Column:
    """DateType value of valid date text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def valid_timestamp_text(c: str | Column) -> Column:
    """Boolean: the text is valid date text (see module docstring); NULL input gives NULL."""
    return valid_date(c).isNotNull()


def normalize_timestamp_text(c: str | Column) -> Column:
    """Rewrite valid date text as ``yyyy-MM-dd HH:mm:ss``; a bare date gets midnight.

    Accepts string, date or timestamp columns by name via :func:`normalize_dates`; this
    function itself expects text.
    """
    c = _col(c)
    return F.when(
        valid_date(c).isNotNull(),
        F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00"))).otherwise(c),
    )


def normalize_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rewrite the listed columns in place as ``yyyy-MM-dd HH:mm:ss`` text."""
    types = dict(df.dtypes)
    return df.withColumns({name: _to_timestamp_text(F.col(name), types[name]) for name in columns})


def _to_timestamp_text(c: Column, dtype: str) -> Column:
    if dtype == "string":
        return normalize_timestamp_text(c)
    if dtype == "date":
        return F.concat(c.cast("string"), F.lit(" 00:00:00"))
    if dtype == "timestamp_ntz":
        # The string form of a zone-less timestamp is its wall clock; drop any fraction.
        return F.substring(c.cast("string"), 1, 19)
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    raise TypeError(f"column of type {dtype} is not date-like")


def partition_key(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """Business-date partition key (default ``yyyyMMdd``) of valid date text, else NULL."""
    c = _col(c)
    if fmt == "yyyyMMdd":
        # Valid text already spells the date; cut it out instead of formatting a value.
        return F.when(
            valid_date(c).isNotNull(),
            F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2)),
        )
    return F.date_format(valid_date(c), fmt)


def with_partition_key(df: DataFrame, column: str, name: str, fmt: str = "yyyyMMdd") -> DataFrame:
    return df.withColumn(name, partition_key(column, fmt))


def calendar_parts(c: str | Column) -> dict[str, Column]:
    """Year text ``yyyy``, month text ``MM`` and integer period ``yyyyMM`` of a date."""
    c = _col(c)
    ok = valid_date(c).isNotNull()
    year = F.when(ok, F.substring(c, 1, 4))
    month = F.when(ok, F.substring(c, 6, 2))
    return {"year": year, "month": month, "period": F.concat(year, month).try_cast("int")}


def with_calendar_parts(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(calendar_parts(column))


def date_floor(df: DataFrame, column: str, floor: str) -> DataFrame:
    """Rows whose date text is valid and on or after ``floor`` (``yyyy-MM-dd``).

    Valid text is fixed-width and starts with the date, so for valid rows the text
    compares like the date; that plain comparison is added first so it reaches the scan
    (row groups whose text is entirely below the floor are skipped), and the exact check
    then removes invalid text.
    """
    if df.dtypes and dict(df.dtypes).get(column) == "string":
        df = df.where(F.col(column) >= F.lit(floor))
    return df.where(valid_date(column) >= F.lit(floor).cast("date"))


def epoch_millis_to_text(c: str | Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` UTC text, rounding down to the second."""
    c = _col(c).cast("bigint")
    days = F.floor(c / MILLIS_PER_DAY)
    second_of_day = F.floor((c - days * MILLIS_PER_DAY) / 1000).cast("int")
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        F.format_string(
            "%02d:%02d:%02d",
            (second_of_day / 3600).cast("int"),
            ((second_of_day % 3600) / 60).cast("int"),
            second_of_day % 60,
        ),
    )


def text_to_epoch_millis(c: str | Column) -> Column:
    """Milliseconds since the epoch (UTC) of exact ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    c = _col(c)
    day = F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    seconds = (
        F.substring(c, 12, 2).try_cast("bigint") * 3600
        + F.substring(c, 15, 2).try_cast("bigint") * 60
        + F.substring(c, 18, 2).try_cast("bigint")
    )
    return F.when(day.isNotNull(), F.unix_date(day).cast("bigint") * MILLIS_PER_DAY + seconds * 1000)
