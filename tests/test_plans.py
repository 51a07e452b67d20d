"""Physical-plan properties: filters reach the scans, and no job runs Python per row."""

import uuid

import pytest
from tierline.plans import analysis, increments, quality, transforms
from tierline.sinks.lines import from_lines


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_key_mark_and_date_floor_reach_the_parquet_scan(spark, sf001):
    plan = _plan(increments.orders_after_key_since(spark, sf001))
    assert "GreaterThan(orderkey," in plan
    assert "GreaterThanOrEqual(orderdate,1997-12-01)" in plan


def test_time_mark_reaches_the_parquet_scan(spark, sf001):
    assert "GreaterThan(modified_time," in _plan(increments.changes_after_time(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [
     transforms.normalized_order_dates, transforms.change_times_as_epoch, quality.reconcile_orders, quality.stale_raw_orders],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_repeated_lines_are_found_without_shuffling_their_texts(spark, sf001):
    """Texts cannot be kept in a hash aggregate, so a sort would show that they are carried."""
    plan = _plan(analysis.supplier_monthly_performance(spark, sf001))
    assert "hashpartitioning(orderkey" in plan and "SortAggregate" not in plan


def test_a_text_line_is_split_once_for_all_its_columns(spark):
    lines = spark.range(1).selectExpr("concat(id, '\t', id) AS line").repartition(1)
    assert _plan(from_lines(lines, spark.createDataFrame([], "a long, b string").schema)).count("split(") == 1
