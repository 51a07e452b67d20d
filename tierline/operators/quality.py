"""Data-quality checks run before and after loads: bad date text, broken references,
repeated rows, partition statistics and source-to-raw reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.dates import date_floor, partition_key, valid_date


def unparseable_dates(df: DataFrame, table_name: str, columns: list[str], keys: dict[str, str]) -> DataFrame:
    """One row per present-but-invalid date value: table_name, the ``keys`` (output name
    to source column, a NULL literal where the source has none), column_name, raw_value.

    The date columns are unpivoted with ``stack``, so the table is read once.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    key_cols = [F.col(src).alias(out) if src else F.lit(None).alias(out) for out, src in keys.items()]
    long = df.select(*key_cols, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, raw_value)"))
    bad = long.where(F.col("raw_value").isNotNull() & valid_date("raw_value").isNull())
    return bad.select(F.lit(table_name).alias("table_name"), *keys.keys(), "column_name", "raw_value")


def quarantine_order_dates(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    o = unparseable_dates(orders, "orders", ["orderdate"], {"orderkey": "orderkey", "linenumber": None})
    li = unparseable_dates(
        lineitem, "lineitem", ["shipdate", "commitdate", "receiptdate"], {"orderkey": "orderkey", "linenumber": "linenumber"}
    )
    o = o.withColumn("linenumber", F.col("linenumber").cast("int"))
    return o.unionByName(li)


def orphan_orders(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Orders whose customer or customer's nation is missing, with the first failing
    reason: no_customer_key, unknown_customer, no_nation_key, unknown_nation."""
    c = customer.select(F.col("custkey").alias("c_key"), F.col("nationkey").alias("c_nation"), F.lit(True).alias("c_found"))
    n = nation.select(F.col("nationkey").alias("n_key"), F.lit(True).alias("n_found"))
    j = orders.select("orderkey", "custkey").join(c, F.col("custkey") == F.col("c_key"), "left")
    j = j.join(n, F.col("c_nation") == F.col("n_key"), "left")
    reason = (
        F.when(F.col("custkey").isNull(), "no_customer_key")
        .when(F.col("c_found").isNull(), "unknown_customer")
        .when(F.col("c_nation").isNull(), "no_nation_key")
        .when(F.col("n_found").isNull(), "unknown_nation")
    )
    return j.select("orderkey", "custkey", reason.alias("reason")).where(F.col("reason").isNotNull())


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice (all columns equal, NULL equal to NULL),
    with their number of occurrences.  One aggregation, combined map-side."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= 2)


def partition_statistics(df: DataFrame, partition: str, key: str) -> DataFrame:
    """Per partition value: rows, distinct ``key`` values, and repeats (rows minus
    distinct rows).  Rows are first reduced to distinct rows with their counts; the
    per-partition figures are then sums and counts over that smaller frame."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(partition).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.countDistinct(key).alias("ids"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
    )


def reconcile_by_date(src_orders: DataFrame, raw_orders: DataFrame, floor: str, key: str = "orderkey", partition: str = "dealdate") -> DataFrame:
    """Per business date on either side: source rows dated from ``floor``, distinct raw
    keys, source keys absent from the raw layer under any date, and raw keys absent from
    the source.  Every input is reduced to distinct keys before it is joined."""
    src = date_floor(src_orders, "orderdate", floor).select(F.col(key).alias("k"), partition_key("orderdate").alias("d"))
    all_src_keys = src_orders.select(F.col(key).alias("k")).distinct()
    raw = raw_orders.select(F.col(key).try_cast("bigint").alias("k"), F.col(partition).alias("d")).where(F.col("k").isNotNull())
    raw_keys = raw.select("k").distinct()
    raw_pairs = raw.distinct()

    source_counts = src.groupBy("d").agg(F.count(F.lit(1)).alias("source_orders"))
    missing = src.join(raw_keys, "k", "left_anti").groupBy("d").agg(F.count(F.lit(1)).alias("missing_keys"))
    raw_counts = raw_pairs.groupBy("d").agg(F.count(F.lit(1)).alias("raw_keys"))
    extra = raw_pairs.join(all_src_keys, "k", "left_anti").groupBy("d").agg(F.count(F.lit(1)).alias("extra_keys"))

    def full(a: DataFrame, b: DataFrame) -> DataFrame:
        j = a.withColumnRenamed("d", "d_a").join(b.withColumnRenamed("d", "d_b"), F.col("d_a").eqNullSafe(F.col("d_b")), "full")
        return j.withColumn("d", F.coalesce("d_a", "d_b")).drop("d_a", "d_b")

    out = reduce(full, [source_counts, raw_counts, missing, extra])
    counts = ["source_orders", "raw_keys", "missing_keys", "extra_keys"]
    return out.select(F.col("d").alias(partition), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def raw_versus_source(raw: DataFrame, src_as_text: DataFrame, key: str, partition: str) -> DataFrame:
    """Classify every raw row against the current source row of its key: ``current``
    (all columns equal, NULL equal to NULL), ``stale`` (an older version), ``deleted``
    (the key is gone from the source) or ``bad_key`` (the key is not an integer).

    Raw rows are first reduced to distinct rows with their counts, so repeated loads are
    compared once; the join with the source is on the integer key.
    """
    columns = [c for c in raw.columns if c != partition]
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    keyed = distinct_rows.withColumn("_k", F.col(key).try_cast("bigint"))
    s = src_as_text.select(F.col(key).try_cast("bigint").alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in columns])
    j = keyed.join(s, F.col("_k") == F.col("_sk"), "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in columns])
    state = (
        F.when(F.col("_k").isNull(), "bad_key")
        .when(F.col("_sk").isNull(), "deleted")
        .when(same, "current")
        .otherwise("stale")
    )
    return j.select(*raw.columns, "copies", state.alias("state"))


def field_anomalies(df: DataFrame, checks: dict[str, "F.Column"], key: str) -> DataFrame:
    """Per named check: how many rows fail it and the smallest failing ``key``.

    Every check is evaluated in one pass over the rows; the per-row flags are unpivoted
    and summed in a single aggregation (combined map-side), so the cost is one scan and
    one tiny shuffle whatever the number of checks.
    """
    names = list(checks)
    flagged = df.select(F.col(key).alias("_key"), *[F.coalesce(c, F.lit(False)).alias(f"_c{i}") for i, c in enumerate(checks.values())])
    pairs = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    long = flagged.select("_key", F.expr(f"stack({len(names)}, {pairs}) AS (check_name, failed)"))
    return long.groupBy("check_name").agg(
        F.sum(F.col("failed").cast("bigint")).alias("rows"),
        F.min(F.when(F.col("failed"), F.col("_key"))).alias(f"first_{key}"),
    )
