"""Job names for the command line: each maps to a function of (spark, folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.plans import analysis, departments, erasure, export, increments, maintenance, profiles, quality, streams, transforms

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "distinct-customers-estimate": quality.distinct_customers_estimate,
    "order-value-quantiles": quality.order_value_quantiles,
    "supplier-monthly-performance": analysis.supplier_monthly_performance,
    "customer-order-cohorts": analysis.customer_order_cohorts,
    "region-load": analysis.region_load,
    "raw-order-key-mark": increments.raw_order_key_mark,
    "raw-change-time-mark": increments.raw_change_time_mark,
    "missed-by-mark": increments.changes_missed_by_mark,
    "forget-deleted-customers": erasure.forget_deleted_customers,
    "export-tables-as-text": export.export_tables_as_text,
    "create-raw-tables": maintenance.create_raw_tables,
    "create-detail-tables": maintenance.create_detail_tables,
    "raw-order-partitions": maintenance.raw_order_partitions,
    "retain-raw-order-partitions": maintenance.retained_raw_order_partitions,
    "copy-raw-changes": maintenance.copy_raw_changes,
    # Quality
    "unparseable-dates": quality.unparseable_order_dates,
    "orphan-orders": quality.orphan_orders,
    "raw-order-duplicates": quality.raw_order_duplicates,
    "raw-change-partition-counts": quality.raw_change_partition_counts,
    "reconcile-orders": quality.reconcile_orders,
    "stale-raw-orders": quality.stale_raw_orders,
    "customer-field-anomalies": quality.customer_field_anomalies,
    # Other sources
    "student-profiles": profiles.student_profiles,
    "upsert-changes": profiles.upsert_changes,
    "department-files": departments.department_files,
    "latest-departments": departments.latest_departments,
    "department-changes": departments.department_changes,
    "stream-orders": streams.stream_orders,
    "stream-changes": streams.stream_changes,
    "stream-lineitems": streams.stream_lineitems,
    "stream-customer-months": streams.stream_customer_months,
    "stream-nation-months": streams.stream_nation_months,
    # Column-level jobs
    "normalized-order-dates": transforms.normalized_order_dates,
    "order-partition-keys": transforms.order_partition_keys,
    "change-times-as-text": transforms.change_times_as_text,
    "change-times-as-epoch": transforms.change_times_as_epoch,
}
