"""Table and partition maintenance: derived table DDL, partition listing, registration,
dropping and retention.  Only partition names travel to the driver."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierline.functions.columns import AUDIT_COLUMNS

# Name storage gives the partition of NULL and empty values.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spec(spec: dict[str, str]) -> str:
    return ", ".join(f"`{k}` = {quote_literal(v)}" for k, v in spec.items())


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: list[str] | tuple[str, ...] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Create a table if absent; an existing table is left as it is.

    Partitioned tables get the ``partitionOverwriteMode=dynamic`` option, so an overwrite
    can only ever replace the partitions its input touches, never the whole table.
    """
    opts = {"partitionOverwriteMode": "dynamic"} if partition_by else {}
    opts.update(options or {})
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {fmt}"
    if opts:
        ddl += " OPTIONS (" + ", ".join(f"{quote_literal(k)} {quote_literal(v)}" for k, v in opts.items()) + ")"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
    spark.sql(ddl)


def raw_schema(schema: StructType, partition: str, all_strings: bool = False) -> StructType:
    """Raw-layer schema: the source columns (as text with ``all_strings``), then the
    load-date partition column."""
    fields = [
        StructField(f.name, StringType() if all_strings else f.dataType, True)
        for f in schema.fields
        if f.name != partition
    ]
    return StructType(fields + [StructField(partition, StringType(), True)])


def detail_schema(schema: StructType, partition: str) -> StructType:
    """Detail-layer schema: the source columns without the partition, the four audit
    text columns, then the partition column."""
    data = [StructField(f.name, f.dataType, True) for f in schema.fields if f.name != partition]
    audit = [StructField(a, StringType(), True) for a in AUDIT_COLUMNS]
    return StructType(data + audit + [StructField(partition, StringType(), True)])


def create_raw_table(spark: SparkSession, table: str, schema: StructType, partition: str, all_strings: bool = False) -> None:
    create_table(spark, table, raw_schema(schema, partition, all_strings), [partition])


def create_detail_table(spark: SparkSession, table: str, schema: StructType, partition: str) -> None:
    create_table(spark, table, detail_schema(schema, partition), [partition])


def describe_columns(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per table and column: table_name, 1-based position, column_name,
    data_type (Spark's short type text) and is_partition, from catalog metadata."""
    rows = []
    for label, table in tables.items():
        schema = spark.table(table).schema
        parts = set(partition_columns(spark, table))
        for i, f in enumerate(schema.fields, start=1):
            rows.append((label, i, f.name, f.dataType.simpleString(), f.name in parts))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_partition boolean"
    )


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    rows = spark.sql(f"DESCRIBE TABLE {table}").collect()
    names, in_section = [], False
    for r in rows:
        name = (r[0] or "").strip()
        if name == "# Partition Information":
            in_section = True
            continue
        if in_section:
            if not name or (name.startswith("#") and names):
                break
            if not name.startswith("#"):
                names.append(name)
    return names


def partitions_frame(spark: SparkSession, table: str, column: str) -> DataFrame:
    """The distinct values of a partition column as written, from the catalog.

    Storage escapes characters such as ``/`` as ``%2F``; they come back unescaped.  The
    NULL/empty partition is listed once as NULL.
    """
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    segment = F.filter(F.split(F.col("partition"), "/"), lambda s: s.startswith(f"{column}="))
    raw = F.substring_index(F.element_at(segment, 1), "=", -1)
    value = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return listed.select(F.when(raw != DEFAULT_PARTITION, value).alias(column)).distinct()


def list_partition_values(spark: SparkSession, table: str, column: str) -> list[str | None]:
    """Partition values of one column, unescaped, NULL for the default partition."""
    values = set()
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for seg in r[0].split("/"):
            key, _, val = seg.partition("=")
            if key == column:
                values.add(None if val == DEFAULT_PARTITION else unquote(val))
    return sorted(values, key=lambda v: (v is None, v or ""))


def add_partition(spark: SparkSession, table: str, spec: dict[str, str]) -> None:
    """Register a partition, possibly empty; registering it again changes nothing."""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({_spec(spec)})")


def drop_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]]) -> None:
    """Drop partitions with their rows, in one statement; absent ones are skipped."""
    if specs:
        parts = ", ".join(f"PARTITION ({_spec(s)})" for s in specs)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def _numeric_rank(value: str) -> tuple[int, str]:
    digits = value.lstrip("0")
    return len(digits), digits


def retain_latest(spark: SparkSession, table: str, column: str, keep: int = 3) -> list[str]:
    """Keep the ``keep`` all-digit partitions with the highest numeric value and drop the
    other all-digit ones.  NULL, empty and non-digit partitions are neither counted nor
    dropped.  Returns the dropped values."""
    values = [v for v in list_partition_values(spark, table, column) if v is not None and v.isdigit() and v.isascii()]
    if len(values) <= keep:
        return []
    ranked = sorted(values, key=_numeric_rank, reverse=True)
    doomed = ranked[keep:]
    drop_partitions(spark, table, [{column: v} for v in doomed])
    return doomed


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> None:
    """Drop the listed tables of a database; a missing table is no error."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def partition_counts(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Rows per partition, registered empty partitions included with 0."""
    counts = spark.table(table).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    listed = partitions_frame(spark, table, column)
    return (
        listed.join(counts, listed[column].eqNullSafe(counts[column]), "full")
        .select(F.coalesce(listed[column], counts[column]).alias(column), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )
