"""The spec-driven loader agrees with the single-table jobs, and the readers' forms."""

from pyspark.sql import functions as F
from tierline.plans.layers import raw_changes
from tierline.plans.workspace import Workspace
from tierline.sources.sql import run_sql
from tierline.sources.tables import load_extract, read_partitions


def _rows(df):
    return sorted(map(str, df.collect()))


def test_partition_reads(spark, sf0001):
    ws = Workspace.create(spark, "test")
    table = raw_changes(spark, ws, sf0001)
    all_rows = spark.table(table)
    latest = all_rows.agg(F.max("etl_date")).first()[0]
    assert read_partitions(spark, table, "etl_date", latest=True).count() == all_rows.where(F.col("etl_date") == latest).count()
    assert read_partitions(spark, table, "etl_date", since="20240301").count() == all_rows.where("etl_date >= '20240301'").count()
    plan = read_partitions(spark, table, "etl_date", equals=latest)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_run_sql_binds_frames_and_parameters(spark, sf0001):
    orders = load_extract(spark, sf0001, "src_orders")
    out = run_sql(spark, "SELECT count(*) AS n FROM {o} WHERE orderkey > :k", {"o": orders}, {"k": 100})
    assert out.first()["n"] == orders.where("orderkey > 100").count()
