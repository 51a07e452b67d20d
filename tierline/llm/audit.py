"""How the filters of a corpus interact: what each one removes in every order of them.

Five filters look at each document: too few words (A), too few different words (B), too many
capital letters (C), symbols of markup or code (D), and the text of an earlier document (E).
Each document is reduced to the combination of filters that it fails.  Counts of the 32
combinations tell all the rest, so the orders cost nothing more.

Whether an earlier document has the same text is an existential join on the text's hash, the
text itself and a smaller doc_id.  Only texts whose hash repeats take part in it.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.sieve import sieve
from tierline.llm.tables import checkpointed, load

FILTERS = "ABCDE"
#: A text with more than this share of all rows is hot: its rows go to so many tasks.
HOT_SHARE, HOT_PARTS = 1 / 256, 64


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: Column) -> Column:
    """The combination of the filters A to D that ``text`` fails, one bit each."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    count = F.size(words)
    checks = {
        "A": count < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * count,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(fails, _bit(name)).otherwise(0) for name, fails in checks.items()), F.lit(0))


def repeated_texts(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` (part, doc_id, hash, text) whose text a smaller doc_id has too.
    ``hashes`` are the doc_id and hash of all rows."""
    counts = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    total = hashes.count()
    hot = [r[0] for r in counts.where(F.col("n") > total * HOT_SHARE).select("hash").collect()]  # fewer than 1 / HOT_SHARE
    again = texts.where(sieve(counts.select("hash"))(F.col("hash")))
    parts = lambda hot_part, other: F.when(F.col("hash").isin(hot), hot_part).otherwise(other) if hot else other
    first = again.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    first = first.withColumn("share", F.explode(parts(F.sequence(F.lit(0), F.lit(HOT_PARTS - 1)), F.array(F.lit(0)))))
    later = again.withColumn("share", parts(F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS)).cast("int"), F.lit(0)))
    same = [F.col(f"later.{c}") == F.col(f"first.{c}") for c in ("hash", "share", "text")]
    return later.alias("later").join(first.alias("first"), [*same, F.col("first_id") < F.col("doc_id")], "left_semi").select("part", "doc_id", "hash")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, ``failed`` (a combination of filters) and the number of documents, of good ones
    and of toxic ones that fail just these."""
    texts = docs.select(F.coalesce("source", F.lit("")).alias("part"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("part", "doc_id", F.xxhash64("text").alias("hash"), "text")
    own = checkpointed(texts.select("part", "doc_id", "hash", text_failures(F.col("text")).alias("failed"), F.lit(1).alias("rows")))
    later = repeated_texts(texts, own.select("doc_id", "hash")).select("*", F.lit(_bit("E")).alias("failed"), F.lit(0).alias("rows"))
    each = own.unionByName(later).groupBy("part", "doc_id", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    number = lambda flag: F.sum(F.when(F.col(flag), F.col("rows")).otherwise(0)).alias(flag)
    return each.join(known, "doc_id", "left").groupBy("part", "failed").agg(F.sum("rows").alias("rows"), number("good"), number("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, by part of the corpus and order of the filters.

    ``docs`` has doc_id, text and source (the part), ``labels`` has doc_id, quality and toxic;
    other columns are ignored.  Returns one row for each part, ``filter_order`` and ``step``:

    * ``kept`` and ``removed``: documents left after this step, and removed by it,
    * ``redundant``: documents that fail this filter but were removed before,
    * ``unique_fails``: documents that fail this filter only,
    * ``good_lost`` and ``toxic_lost``: good and toxic documents among the removed ones,
    * ``shapley``: what this filter removes in all orders together.

    Null texts and sources are empty.  Repeated rows count each; equal texts under one doc_id
    do not repeat each other, and a row without a doc_id repeats nothing.  A doc_id with
    several labels counts as good or toxic if any of them says so.  No documents give no rows.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "rows", "good", "toxic")).alias("cells"))  # at most 32
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(FILTERS)))
    steps = cells.withColumn("filter_order", F.explode(orders)).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    place = {name: F.instr("filter_order", name) for name in FILTERS}
    earlier = sum((F.when(at < F.col("step"), _bit(name)).otherwise(0) for name, at in place.items()), F.lit(0))
    own = sum((F.when(at == F.col("step"), _bit(name)).otherwise(0) for name, at in place.items()), F.lit(0))
    steps = steps.withColumns({"earlier": earlier, "own": own})
    fails = lambda cell, which: cell["failed"].bitwiseAND(F.col(which)) != 0

    def total(number, where) -> Column:
        return F.aggregate(F.filter("cells", where), F.lit(0).cast("long"), lambda sum_, cell: sum_ + number(cell))

    here = lambda cell: fails(cell, "own") & ~fails(cell, "earlier")
    rows = lambda cell: cell["rows"]
    # Each of the k filters that a document fails comes first in one kth of the orders.
    share = lambda cell: (cell["rows"] * math.factorial(len(FILTERS)) / F.bit_count(cell["failed"])).cast("long")
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(rows, lambda cell: ~fails(cell, "own") & ~fails(cell, "earlier")).alias("kept"),
        total(rows, here).alias("removed"),
        total(rows, lambda cell: fails(cell, "own") & fails(cell, "earlier")).alias("redundant"),
        total(rows, lambda cell: cell["failed"] == F.col("own")).alias("unique_fails"),
        total(lambda cell: cell["good"], here).alias("good_lost"),
        total(lambda cell: cell["toxic"], here).alias("toxic_lost"),
        total(share, lambda cell: fails(cell, "own")).alias("shapley"),
    )


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), marked AS (
    SELECT part, doc_id,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN min(doc_id) OVER (PARTITION BY text) < doc_id THEN 'E' ELSE '' END AS failed
    FROM texts
), cells AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM marked LEFT JOIN labels USING (doc_id) GROUP BY part, failed
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS own,
           '[' || filter_order[:step - 1] || '-]' AS earlier
    FROM orders, range(1, 6) t(step)
), found AS (
    SELECT part, filter_order, step, own, n, good, toxic, failed, contains(failed, own) AS fails, regexp_matches(failed, earlier) AS gone
    FROM cells, steps
), audited AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (fails AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (failed = own), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM found GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM audited
"""


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the filters over all documents, by source."""
    return filter_interactions(load(spark, folder, "documents"), load(spark, folder, "labels"))
