"""Wide-column export jobs and the current-state merge of change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.current import merge_current
from tierline.plans.workspace import Workspace
from tierline.sinks.files import materialize
from tierline.sources.cells import cells_to_rows
from tierline.sources.tables import load_extract

# Student profile columns: output name -> (column family, qualifier).
PROFILE_COLUMNS = {
    "name": ("info", "name"),
    "age": ("info", "age"),
    "sex": ("info", "sex"),
    "phone": ("contact", "phone"),
    "city": ("contact", "city"),
}

WIDE_COLUMN_PROFILES_SQL = """
SELECT row_key,
  decode(arg_max_null(value, ts) FILTER (WHERE family = 'info' AND qualifier = 'name')) AS name,
  decode(arg_max_null(value, ts) FILTER (WHERE family = 'info' AND qualifier = 'age')) AS age,
  decode(arg_max_null(value, ts) FILTER (WHERE family = 'info' AND qualifier = 'sex')) AS sex,
  decode(arg_max_null(value, ts) FILTER (WHERE family = 'contact' AND qualifier = 'phone')) AS phone,
  decode(arg_max_null(value, ts) FILTER (WHERE family = 'contact' AND qualifier = 'city')) AS city
FROM wide_cells GROUP BY row_key
"""

UPSERT_CURRENT_CHANGES_SQL = """
WITH c AS (
  SELECT id, name, category, status, amount, modified_time, time1, time2, created_ms, created_text, note, 0 AS src FROM ods_changes
  UNION ALL
  SELECT *, 1 AS src FROM src_changes
)
SELECT id, name, category, status, amount, modified_time, time1, time2, created_ms, created_text, note FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_time IS NOT NULL DESC, modified_time DESC, src DESC) AS rn FROM c
) WHERE rn = 1
"""


def student_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per student from the exported cells, newest version of each cell."""
    return cells_to_rows(load_extract(spark, folder, "wide_cells"), PROFILE_COLUMNS)


def upsert_changes(spark: SparkSession, folder: str, workspace: Workspace | None = None, runs: int = 1) -> DataFrame:
    """Merge source changes into a current-state table keyed by id, newest
    modified_time winning, and return the table.

    Where there is no such table yet, the first run merges into the raw change layer's
    rows; all others merge into the table itself.  A merge that reads the table it replaces is checkpointed first, so
    the table is never overwritten while it is being read.
    """
    ws = workspace or Workspace.create(spark, "current")
    table = ws.table("current_changes")
    changes = load_extract(spark, folder, "src_changes")
    stands = spark.catalog.tableExists(table)
    current = spark.table(table) if stands else load_extract(spark, folder, "ods_changes").drop("etl_date")
    for run in range(runs):
        merged = merge_current(current, changes, "id", "modified_time")
        if stands or run > 0:
            merged = ws.checkpoint(merged)
        current = materialize(merged, table)
    return current
