"""Parse lines of delimited text files into typed rows, quarantining bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that stands for NULL in the delimited files.
NULL_MARKER = "\\N"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def snapshot_date_from_path(path: str = "path", key: str = "etl_date"):
    """The value of the ``key=`` segment of a file path, or NULL."""
    return F.nullif(F.regexp_extract(F.col(path), f"(^|/){key}=([^/]*)", 2), F.lit(""))


def parse_delimited_lines(
    lines: DataFrame,
    names: list[str],
    int_fields: tuple[str, ...] = (),
    line: str = "line",
    sep: str = "\t",
    allow_sign: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split text lines into fields and type them.

    A line is good when, after removing one trailing carriage return, it splits on
    ``sep`` into exactly ``len(names)`` fields and every field in ``int_fields`` is an
    integer (optional minus sign when ``allow_sign``, then digits) fitting 32 bits.  The
    field ``\\N`` is NULL; an empty field stays an empty string.

    Returns ``(good, bad)``: good rows carry the typed fields plus every other input
    column; bad rows are the input rows unchanged, for quarantine.
    """
    body = F.regexp_replace(F.col(line), r"\r\z", "")
    parts = F.split(body, sep, -1)
    digits = r"^-?[0-9]+\z" if allow_sign else r"^[0-9]+\z"
    fields = {}
    checks = [F.size(parts) == len(names)]
    for i, name in enumerate(names):
        raw = F.when(F.size(parts) == len(names), F.element_at(parts, i + 1))
        if name in int_fields:
            checks.append(raw.rlike(digits))
            value = raw.try_cast("bigint")
            checks.append(value.between(INT32_MIN, INT32_MAX))
            fields[name] = value.cast("int")
        else:
            fields[name] = F.when(raw != F.lit(NULL_MARKER), raw)
    good_flag = checks[0]
    for check in checks[1:]:
        good_flag = good_flag & F.coalesce(check, F.lit(False))
    flagged = lines.withColumn("_good", good_flag)
    others = [c for c in lines.columns if c != line]
    good = flagged.where("_good").select(*[fields[n].alias(n) for n in names], *others)
    bad = flagged.where(~F.col("_good")).drop("_good")
    return good, bad
