"""Tab-delimited text files with exactly one line for each row, whatever the text contains.

Fields are separated by tabs, without header or quotes.  NULL is ``\\N``; a backslash, tab,
line feed or carriage return inside a text is written as ``\\\\``, ``\\t``, ``\\n`` or ``\\r``.  As no
row spans lines, one file can be read in several parts at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _replace(text: Column, pairs) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_lines(rows: DataFrame) -> DataFrame:
    """One column ``line`` with the fields of each row in column order."""
    pairs = [("\\", "\\\\"), *ESCAPES.items()]
    fields = [F.coalesce(_replace(F.col(_quoted(c)).cast("string"), pairs), F.lit("\\N")) for c in rows.columns]
    return rows.select(F.concat_ws("\t", *fields).alias("line"))


def from_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The rows that :func:`to_lines` made the column ``line`` from."""
    # Split in a step of its own, so that a line is split once and not for each of its columns.
    fields = lines.select(F.split("line", "\t", -1).alias("fields"))

    def value(i: int) -> Column:
        # No field holds a tab, so tabs can mark the escaped backslashes until the rest is done.
        field = F.col("fields")[i]
        pairs = [("\\\\", "\tb"), ("\\t", "\tt"), ("\\n", "\n"), ("\\r", "\r"), ("\tb", "\\"), ("\tt", "\t")]
        return F.when(field != "\\N", _replace(field, pairs))

    return fields.select(*(value(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)))


def write_lines(rows: DataFrame, path: str) -> None:
    to_lines(rows).write.option("lineSep", "\n").text(path)


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files, in the column ``line``, without their ends."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
