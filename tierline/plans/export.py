"""Export tables as text files that other programs can read line by line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.plans.workspace import Workspace
from tierline.sinks.lines import from_lines, read_line_files, write_lines
from tierline.sources.tables import load_extract

TABLES = {"documents": ["doc_id", "text", "lang", "source", "n_chars"], "dept_lines": ["path", "line_no", "line"]}


def _line_sql(columns: list[str]) -> str:
    text = lambda c: f"replace(replace(replace(replace(CAST({c} AS VARCHAR), '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')"
    return " || chr(9) || ".join(f"coalesce({text(c)}, '\\N')" for c in columns)


EXPORT_TABLES_AS_TEXT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, {_line_sql(c)} AS line FROM {t}" for t, c in TABLES.items())


def _totals(rows: DataFrame) -> list[Column]:
    values = [x for c in rows.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)"))
    return [F.count("*").alias("rows"), total(1).alias("total_1"), total(2).alias("total_2")]


def fingerprint(rows: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for equal rows in any order, repeats counted."""
    return tuple(rows.agg(*_totals(rows)).first())


def export_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as text files and return their lines, after a check that reading them
    gives the same rows.  The fingerprint of ``rows`` is taken while they are written."""
    exported = Observation()
    write_lines(rows.observe(exported, *_totals(rows)), path)
    lines = read_line_files(rows.sparkSession, path)
    if fingerprint(from_lines(lines, rows.schema)) != tuple(exported.get.values()):
        raise RuntimeError(f"the files in {path} do not give the exported rows")
    return lines


def export_tables_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the text files of all exported tables."""
    ws = Workspace.create(spark, "export")
    lines = [
        export_table(load_extract(spark, folder, table).select(*columns), ws.path(f"text/{table}")).select(F.lit(table).alias("table_name"), "line")
        for table, columns in TABLES.items()
    ]
    return reduce(DataFrame.union, lines)
