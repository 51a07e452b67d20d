"""Removal of passages that documents share, found as runs of three lines.

Every three consecutive lines form a window.  The first place of a window in the corpus
stays; the lines that its later places cover are merged and removed.  A removed line
therefore always has an equal line, at an earlier place, that stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import columns, free_name, limit_batches, load

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, first line and 128-bit hash of each window of ``docs`` (doc_id,
    row_key, text); windows of blank lines are left out."""
    lines = docs.select("doc_id", "row_key", F.split(F.col("text"), "\n", -1).alias("lines")).where(F.size("lines") >= WINDOW)

    def window(line: F.Column, i: F.Column) -> F.Column:
        parts = [line, *(F.get(F.col("lines"), i + k) for k in range(1, WINDOW))]
        blank = F.length(F.btrim(F.concat(*parts), F.lit(" \t\x0b\f\r"))) == 0
        return F.when((i <= F.size("lines") - WINDOW) & ~blank, F.struct(i.alias("line"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2")))

    return lines.select("doc_id", "row_key", F.explode(F.filter(F.transform("lines", window), lambda w: w.isNotNull())).alias("w")).select("doc_id", "row_key", "w.*")


def later_windows(windows: DataFrame) -> DataFrame:
    """row_key and first line of each window that has an earlier place."""
    place = F.struct("doc_id", "row_key", "line")
    first = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    return windows.join(first, ["h1", "h2"]).where(place > F.col("first")).select("row_key", "line")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text`` and a column ``removed_lines``
    (first line and number of lines of each removed run, counted in the old text).  A column
    that has that name already is replaced.

    Places are ordered by doc_id, then line; rows without a doc_id come first.  Texts of fewer
    than three lines and null texts stay as they are.  Rows that share a doc_id are told apart
    by their texts; rows that repeat both count as one document.  A very long text is cut in
    one task, which holds it a few times over.
    """
    limit_batches(docs.sparkSession)
    others = docs.drop("removed_lines")
    key, starts, new = (free_name(docs, name) for name in ("row_key", "starts", "new"))
    row_key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    windows = line_windows(docs.select("doc_id", row_key.alias("row_key"), F.col("text").cast("string")))
    found = later_windows(windows).groupBy(F.col("row_key").alias(key)).agg(F.collect_set("line").alias(starts))

    @F.arrow_udf("text string, removed_lines array<struct<first int, lines int>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out, removed = [], []
        for text, first in zip(texts, starts):
            text, first = text.as_py(), first.as_py()
            runs = []
            if first:
                lines = text.split("\n")
                covered = np.zeros(len(lines) + 2, np.int8)
                for k in range(1, WINDOW + 1):
                    covered[np.array(first) + k] = 1
                edges = np.flatnonzero(np.diff(covered)).tolist()
                runs = [{"first": a, "lines": b - a} for a, b in zip(edges[::2], edges[1::2])]
                text = "\n".join(line for line, gone in zip(lines, covered[1:]) if not gone)
            out.append(text)
            removed.append(runs)
        kind = pa.list_(pa.struct([("first", pa.int32()), ("lines", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, kind)], ["text", "removed_lines"])

    joined = others.withColumn(key, row_key).join(found, key, "left").withColumn(new, cut(F.col("text").cast("string"), F.col(starts)))
    named = zip(others.columns, columns(others))
    return joined.select(*(F.col(f"{new}.text") if name == "text" else own for name, own in named), F.col(f"{new}.removed_lines"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place holds."""
    return remove_repeated_lines(load(spark, folder, "documents").select("doc_id", "text"))
