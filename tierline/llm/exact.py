"""Exact deduplication of a new batch of documents against stored snapshots.

A snapshot never changes once it is stored, so it carries static filters of its texts'
digests.  The distinct digests of a new batch are screened by those filters; only the few
that may be known are joined with the snapshot's exact digests.  Duplicates within the new
batch are found by grouping the batch alone.

Texts are equal when they are the same bytes after each run of ASCII white space has
become one space.  Equality is decided on the whole SHA-256 digest and the length of those
bytes, so texts never leave the task that read them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import fuse
from tierline.llm.tables import checkpointed, columns, free_name, load

#: Digests in one filter: bounds the memory of the task that builds or asks it.
FILTER_KEYS = 1 << 18

_GROUP = ["digest", "n_bytes"]


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest and length of each row's normalised text."""
    return docs.select("doc_id", normalized(F.col("text")).alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")
    )


def text_groups(digests: DataFrame) -> DataFrame:
    """One row for each different text: the smallest doc_id that has it and the row count.
    Spark counts within each task first, so a very common text is a few rows by then."""
    return digests.groupBy(*_GROUP).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


@dataclass(frozen=True)
class Snapshot:
    """The different texts of stored documents, with a filter for each part of them."""

    groups: DataFrame
    filters: DataFrame
    parts: int


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part")


def _key() -> Column:
    return F.xxhash64("digest", F.lit(1)).alias("key")


def take_snapshot(digests: DataFrame) -> Snapshot:
    """Group stored documents by text and build the filters."""
    groups = checkpointed(text_groups(digests))
    parts = max(1, math.ceil(groups.count() / FILTER_KEYS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"][:1], "filter": [fuse.build(rows["key"].to_numpy())]})

    filters = groups.select(_part(parts), _key()).groupBy("part").applyInPandas(build, "part int, filter binary")
    return Snapshot(groups, checkpointed(filters), parts)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``groups`` with ``may_be_known``: false only for texts that the snapshot lacks.

    A batch much larger than the snapshot is dealt out to slices, each with its own copy of
    the filters, so no task asks about more than some ``FILTER_KEYS`` texts."""

    columns = groups.columns

    def ask(rows: pa.Table, filters: pa.Table) -> pa.Table:
        known = fuse.contains(filters["filter"][0].as_py(), rows["key"].to_numpy()) if len(filters) else np.zeros(len(rows), bool)
        return rows.select(columns).append_column("may_be_known", pa.array(known))

    slices = max(1, math.ceil(groups.count() / (snapshot.parts * FILTER_KEYS)))
    new = groups.select(*columns, _part(snapshot.parts), F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(slices)).alias("slice"), _key())
    filters = snapshot.filters.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    schema = "digest binary, n_bytes int, keep_id long, group_size long, may_be_known boolean"
    return new.groupBy("part", "slice").cogroup(filters.groupBy("part", "slice")).applyInArrow(ask, schema)


def deduplicate(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The different texts of the snapshot and of a new batch together (columns of
    :func:`text_groups`).  The smallest doc_id stays, wherever it is stored."""
    screened = checkpointed(screen(checkpointed(text_groups(digests)), snapshot))
    hits = screened.where("may_be_known").select(*_GROUP, F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    known = snapshot.groups.join(hits, _GROUP, "full").select(
        *_GROUP,
        F.least("keep_id", "new_id").alias("keep_id"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("group_size"),
    )
    return known.unionByName(screened.where("NOT may_be_known").drop("may_be_known"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text; other columns are ignored): which
    document of its group of equal texts stays.

    The lower half of the ids is taken as the stored snapshot and the rest as the new batch.
    Null texts are empty texts.  Of rows that share the smallest doc_id, each counts as kept.
    Rows without a doc_id come last: they are kept where no row with one has their text.
    """
    digests = checkpointed(text_digests(docs))
    middle = digests.agg(F.percentile_approx("doc_id", 0.5, 1000)).first()[0]
    old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = deduplicate(digests.where(~old), take_snapshot(digests.where(old)))
    return digests.join(groups, _GROUP).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns.

    Which one stays is told by :func:`duplicate_report`; of rows with equal doc_ids and
    texts, any one does."""
    digest, doc_id = free_name(docs, "digest"), F.col("report.doc_id")
    report = checkpointed(duplicate_report(docs).groupBy("doc_id", "text_sha256", "kept").count())
    marked = docs.withColumn(digest, F.sha2(normalized(F.col("text")), 256)).alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(doc_id) & (F.col(f"docs.{digest}") == F.col("report.text_sha256"))
    repeated = report.where("kept AND count > 1")
    once = marked.join(report.where("NOT kept OR count > 1").alias("report"), same, "left_anti").select(*columns(docs))
    if repeated.isEmpty():
        return once
    return once.union(marked.join(repeated.alias("report"), same, "left_semi").dropDuplicates(["doc_id", digest]).select(*columns(docs)))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, over the whole table."""
    return duplicate_report(load(spark, folder, "documents"))
