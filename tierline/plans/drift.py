"""Load a source table whose columns have changed since its raw table was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructField, StructType

from tierline import catalog
from tierline.plans.workspace import Workspace
from tierline.sinks.partitions import write_partition

_ORDERS = [[ByteType, ShortType, IntegerType, LongType], [FloatType, DoubleType]]  # each holds all values of those before it
CHANGES = "run_date string, table_name string, column_name string, change string, old_type string, new_type string"


def holds(wide: DataType, narrow: DataType) -> bool:
    """Whether every value of ``narrow`` is one of ``wide`` too, within the same kind of type."""
    if isinstance(wide, DecimalType) and isinstance(narrow, DecimalType):
        return wide.scale >= narrow.scale and wide.precision - wide.scale >= narrow.precision - narrow.scale
    order = next((o for o in _ORDERS if type(wide) in o and type(narrow) in o), None)
    return wide == narrow if order is None else order.index(type(wide)) >= order.index(type(narrow))


def schema_changes(table: StructType, source: StructType, partition: str) -> list[tuple[str, str, str | None, str | None]]:
    """(column, gained/lost/widened, old type, new type) of a source against its raw table.

    Columns match by name in any letter case and order.  Raises ``ValueError`` if two source
    columns have one name, or if a type can no longer hold what the other has.
    """
    new = {f.name.lower(): f for f in source.fields}
    if len(new) < len(source.fields):
        raise ValueError("source columns differ in letter case only")
    old = {f.name.lower(): f for f in table.fields if f.name != partition}
    changes, misfits = [], []
    for name in [*old, *(n for n in new if n not in old and n != partition.lower())]:
        was, now = (side[name].dataType if name in side else None for side in (old, new))
        change = "gained" if was is None else "lost" if now is None else None if holds(was, now) else "widened"
        if change == "widened" and not holds(now, was):
            misfits.append(f"{name}: {now.simpleString()} does not fit {was.simpleString()}")
        elif change:
            changes.append((name, change, was and was.simpleString(), now and now.simpleString()))
    if misfits:
        raise ValueError("; ".join(misfits))
    return changes


def _named(table: str, suffix: str) -> str:
    return f"{table[:-1]}{suffix}`" if table.endswith("`") else f"{table}{suffix}"


def widen_table(spark: SparkSession, table: str, schema: StructType, partition: str) -> None:
    """Give a table new columns or wider types.  No data file is written or moved: a second
    definition over the same folder takes the place of the first."""
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{table} has no location of its own, so its files would go with its definition")
    wider = _named(table, "_wider")
    spark.sql(f"DROP TABLE IF EXISTS {wider}")
    catalog.create_table(spark, wider, schema, [partition], options={"path": details["Location"]})
    spark.sql(f"MSCK REPAIR TABLE {wider}")
    spark.sql(f"DROP TABLE {table}")
    finish_widening(spark, table)


def finish_widening(spark: SparkSession, table: str) -> None:
    """Put the second definition in place if a stopped run has left it."""
    wider = _named(table, "_wider")
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(wider):
        spark.sql(f"ALTER TABLE {wider} RENAME TO {table}")


def load_changed_source(spark: SparkSession, ws: Workspace, name: str, source: DataFrame, partition: str, run: str) -> None:
    """Load all rows of ``source`` under the run date, each value in the column of its name.

    The raw table first gains new columns (NULL in older rows) and wider types; columns that
    the source has lost are NULL in its rows.  What changed is added to the table
    ``schema_changes``.  A type that does not fit stops the load before anything is written.
    """
    table, log = ws.table(name), ws.table("schema_changes")
    finish_widening(spark, table)
    held = spark.table(table).schema
    changes = schema_changes(held, source.schema, partition)
    catalog.create_table(spark, log, StructType.fromDDL(CHANGES))
    found = spark.createDataFrame([(run, name, *change) for change in changes], CHANGES)
    found.join(spark.table(log), ["run_date", "table_name", "column_name", "change"], "left_anti").write.insertInto(log)
    new = {f.name.lower(): f for f in source.schema.fields}
    altered = {column for column, change, _, _ in changes if change != "lost"}
    if altered:
        fields = [StructField(f.name, new[f.name.lower()].dataType if f.name.lower() in altered else f.dataType) for f in held.fields if f.name != partition]
        gained = [StructField(column, new[column].dataType) for column, change, _, _ in changes if change == "gained"]
        widen_table(spark, table, StructType([*fields, *gained, held[partition]]), partition)
    columns = [f for f in spark.table(table).schema.fields if f.name != partition]
    quoted = {low: "`" + f.name.replace("`", "``") + "`" for low, f in new.items()}
    rows = source.select(*((F.col(quoted[f.name.lower()]) if f.name.lower() in new else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns))
    write_partition(rows, table, {partition: run}, "overwrite")
