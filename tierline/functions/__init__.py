"""Column-level building blocks: strict date text handling, epoch conversion, audit
columns and schema conformance.  Everything here returns Spark Columns or DataFrames
built from built-in functions, so it stays inside whole-stage code generation."""

from tierline.functions.dates import (
    calendar_parts,
    date_floor,
    epoch_millis_to_text,
    normalize_dates,
    normalize_timestamp_text,
    partition_key,
    text_to_epoch_millis,
    valid_date,
    valid_timestamp_text,
    with_calendar_parts,
    with_partition_key,
)
from tierline.functions.columns import (
    AUDIT_COLUMNS,
    as_raw_text,
    conform,
    date_like_columns,
    normalize_date_columns,
    with_audit,
)

__all__ = [
    "AUDIT_COLUMNS",
    "as_raw_text",
    "calendar_parts",
    "conform",
    "date_floor",
    "date_like_columns",
    "epoch_millis_to_text",
    "normalize_date_columns",
    "normalize_dates",
    "normalize_timestamp_text",
    "partition_key",
    "text_to_epoch_millis",
    "valid_date",
    "valid_timestamp_text",
    "with_audit",
    "with_calendar_parts",
    "with_partition_key",
]
