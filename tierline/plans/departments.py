"""Department file jobs: parse tab-delimited daily snapshot lines into typed tables,
quarantine bad lines, and keep tab-delimited warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tierline.functions.columns import AUDIT_COLUMNS, with_audit
from tierline.operators.marks import mark_value
from tierline.catalog import add_partition, create_table, partition_counts
from tierline.plans.workspace import Workspace
from tierline.sinks.files import delimited_options
from tierline.sinks.partitions import write_dynamic, write_partition
from tierline.sources.delimited import parse_delimited_lines, snapshot_date_from_path
from tierline.sources.tables import load_extract

# Storage options of the tab-delimited department tables.
TAB_DELIMITED = delimited_options("\t")
DEPT_FIELDS = ["deptno", "dname", "loc"]
DEPT_SCHEMA = StructType([StructField("deptno", IntegerType()), StructField("dname", StringType()), StructField("loc", StringType())])
# The fixed day partition and run time of the audited department table.
AUDIT_DAY = "20220101"
AUDIT_TIME = "2022-02-01 00:00:00"

_GOOD_LINE = r"""
WITH l AS (SELECT path, line_no, regexp_replace(line, '\r$', '') AS body FROM dept_lines),
p AS (SELECT path, line_no, string_split(body, chr(9)) AS f FROM l)
SELECT TRY_CAST(f[1] AS INTEGER) AS deptno,
       CASE WHEN f[2] = '\N' THEN NULL ELSE f[2] END AS dname,
       CASE WHEN f[3] = '\N' THEN NULL ELSE f[3] END AS loc,
       regexp_extract(path, 'etl_date=([^/]*)', 1) AS etl_date
FROM p WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
"""
LOAD_DEPARTMENT_FILES_SQL = _GOOD_LINE
LATEST_DEPARTMENT_SNAPSHOT_SQL = f"""
WITH g AS ({_GOOD_LINE})
SELECT * FROM g WHERE etl_date = (SELECT max(regexp_extract(path, 'etl_date=([^/]*)', 1)) FROM dept_lines)
"""
LOAD_DEPARTMENT_AUDIT_TABLE_SQL = f"""
WITH g AS ({_GOOD_LINE})
SELECT deptno AS id, dname AS name, 'user1' AS dwd_insert_user, '{AUDIT_TIME}' AS dwd_insert_time,
       'user1' AS dwd_modify_user, '{AUDIT_TIME}' AS dwd_modify_time, '{AUDIT_DAY}' AS day
FROM g
"""


def parse_department_lines(lines: DataFrame, allow_sign: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed departments with their snapshot date, and the quarantined lines."""
    good, bad = parse_delimited_lines(lines, DEPT_FIELDS, int_fields=("deptno",), allow_sign=allow_sign)
    good = good.select("deptno", "dname", "loc", snapshot_date_from_path("path").alias("etl_date"))
    return good, bad.select("path", "line_no", "line")


def create_department_table(spark: SparkSession, table: str) -> None:
    schema = StructType(DEPT_SCHEMA.fields + [StructField("etl_date", StringType())])
    create_table(spark, table, schema, ["etl_date"], fmt="csv", options=TAB_DELIMITED)


def department_files(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Parse department file lines into a tab-delimited table partitioned by etl_date,
    with malformed lines kept in a quarantine table; returns the table read back.

    Loading again replaces the days present in the files, and the quarantine."""
    ws = workspace or Workspace.create(spark, "dept")
    good, bad = parse_department_lines(load_extract(spark, folder, "dept_lines"))
    create_department_table(spark, ws.table("dept"))
    write_dynamic(good, ws.table("dept"), "overwrite")
    create_table(spark, ws.table("dept_quarantine"), bad.schema)
    bad.write.insertInto(ws.table("dept_quarantine"), overwrite=True)
    return spark.table(ws.table("dept"))


def latest_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Good department lines of the newest daily snapshot only."""
    lines = load_extract(spark, folder, "dept_lines").withColumn("_day", snapshot_date_from_path("path"))
    newest = mark_value(lines, "_day")
    good, _ = parse_department_lines(lines.where(F.col("_day") == F.lit(newest)).drop("_day"))
    return good


def department_audit_table(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Good departments as (id, name) with audit columns, stored tab-delimited under one
    fixed day partition; returns the table read back from storage."""
    ws = workspace or Workspace.create(spark, "dept")
    good, _ = parse_department_lines(load_extract(spark, folder, "dept_lines"))
    rows = with_audit(good.select(F.col("deptno").alias("id"), F.col("dname").alias("name")), at=AUDIT_TIME)
    schema = StructType(
        [StructField("id", IntegerType()), StructField("name", StringType())]
        + [StructField(a, StringType()) for a in AUDIT_COLUMNS]
        + [StructField("day", StringType())]
    )
    table = ws.table("dept_audit")
    create_table(spark, table, schema, ["day"], fmt="csv", options=TAB_DELIMITED)
    write_partition(rows, table, {"day": AUDIT_DAY}, "overwrite")
    return spark.table(table)


def department_partitions_with_new_day(spark: SparkSession, folder: str, day: str = "20230411", workspace: Workspace | None = None) -> DataFrame:
    """Register an empty partition for ``day`` in the department table (twice, to show
    it is idempotent) and return the row count of every partition."""
    ws = workspace or Workspace.create(spark, "dept")
    good, _ = parse_department_lines(load_extract(spark, folder, "dept_lines"), allow_sign=False)
    table = ws.table("dept")
    create_department_table(spark, table)
    write_dynamic(good, table, "overwrite")
    add_partition(spark, table, {"etl_date": day})
    add_partition(spark, table, {"etl_date": day})
    return partition_counts(spark, table, "etl_date")


DEPARTMENT_CHANGES_SQL = f"""
WITH g AS ({_GOOD_LINE}),
state AS (SELECT etl_date, deptno, min({{'dname': dname, 'loc': loc}}) AS v FROM g GROUP BY 1, 2),
days AS (
  SELECT d AS etl_date, lag(d) OVER (ORDER BY d) AS prev_date
  FROM (SELECT DISTINCT regexp_extract(path, 'etl_date=([^/]*)', 1) AS d FROM dept_lines)
),
a AS (SELECT s.etl_date, s.deptno, s.v FROM state s JOIN days USING (etl_date) WHERE days.prev_date IS NOT NULL),
b AS (SELECT days.etl_date, s.deptno, s.v FROM state s JOIN days ON s.etl_date = days.prev_date)
SELECT coalesce(a.etl_date, b.etl_date) AS etl_date, coalesce(a.deptno, b.deptno) AS deptno,
       CASE WHEN b.deptno IS NULL THEN 'added' WHEN a.deptno IS NULL THEN 'removed'
            WHEN a.v.dname IS DISTINCT FROM b.v.dname AND a.v.loc IS DISTINCT FROM b.v.loc THEN 'renamed_relocated'
            WHEN a.v.dname IS DISTINCT FROM b.v.dname THEN 'renamed' ELSE 'relocated' END AS change,
       b.v.dname AS old_dname, a.v.dname AS dname, b.v.loc AS old_loc, a.v.loc AS loc
FROM a FULL JOIN b ON a.etl_date = b.etl_date AND a.deptno = b.deptno
WHERE a.deptno IS NULL OR b.deptno IS NULL OR a.v.dname IS DISTINCT FROM b.v.dname OR a.v.loc IS DISTINCT FROM b.v.loc
"""


def snapshot_changes(state: DataFrame, days: DataFrame, key: str, values: list[str], day: str = "etl_date") -> DataFrame:
    """Changes between consecutive snapshots: per day (after the first) and key, whether
    the key was added, removed, or changed in any of ``values``.

    ``state`` holds one row per day and key; ``days`` maps each snapshot day to the one
    before it.  Both sides of the comparison are joined on (day, key), so the work is
    partitioned by key and no snapshot is ever compared with more than its neighbour.
    """
    nxt = days.where(F.col("prev_date").isNotNull())
    today = state.join(nxt, day).select(day, key, *[F.col(v).alias(f"new_{v}") for v in values], F.lit(True).alias("_a"))
    before = state.withColumnRenamed(day, "prev_date").join(nxt, "prev_date").select(
        day, key, *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_b")
    )
    j = today.join(before, [day, key], "full")
    changed = {v: ~F.col(f"new_{v}").eqNullSafe(F.col(f"old_{v}")) for v in values}
    return j.select(day, key, F.col("_a"), F.col("_b"), *[F.col(f"old_{v}") for v in values],
                    *[F.col(f"new_{v}") for v in values], *[changed[v].alias(f"_c_{v}") for v in values])


def department_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day changes of the department snapshots: departments added, removed,
    renamed, relocated, or both.  A department listed twice in one snapshot counts with
    its smallest (name, location)."""
    good, _ = parse_department_lines(load_extract(spark, folder, "dept_lines"))
    state = good.groupBy("etl_date", "deptno").agg(F.min(F.struct("dname", "loc")).alias("v")).select(
        "etl_date", "deptno", "v.dname", "v.loc"
    )
    lines = load_extract(spark, folder, "dept_lines")
    # The snapshot days are few (one per load), so ordering them in one window is cheap.
    snapshot_days = lines.select(snapshot_date_from_path("path").alias("etl_date")).distinct()
    days = snapshot_days.withColumn("prev_date", F.lag("etl_date").over(Window.orderBy("etl_date")))
    c = snapshot_changes(state, days, "deptno", ["dname", "loc"])
    kind = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_a").isNull(), "removed")
        .when(F.col("_c_dname") & F.col("_c_loc"), "renamed_relocated")
        .when(F.col("_c_dname"), "renamed")
        .when(F.col("_c_loc"), "relocated")
    )
    return c.select(
        "etl_date", "deptno", kind.alias("change"), F.col("old_dname"), F.col("new_dname").alias("dname"),
        F.col("old_loc"), F.col("new_loc").alias("loc"),
    ).where(F.col("change").isNotNull())
