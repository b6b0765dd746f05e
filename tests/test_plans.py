"""Physical plans: built-in expressions only, no single-task windows, pruned scans."""

import pytest

from salesflow import jobs

ROW_LEVEL_QUERIES = [
    "clean_sales",
    "clean_sales_rejects",
    "clean_sales_stats",
    "conform_schema",
    "file_quality_summary",
    "duplicate_groups",
    "feed_revenue_by_category",
    "sales_by_category",
    "sales_by_region",
    "customer_cohorts",
    "price_outliers",
    "csv_scan",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_no_python_udf(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["clean_sales", "clean_sales_stats", "file_quality_summary", "csv_scan"])
def test_no_unpartitioned_window_over_rows(spark, small_dir, name):
    import re

    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    windows = [line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Window [")]
    for line in windows:
        partition_spec = re.search(r"\], \[([^\]]*)\]", line)
        assert partition_spec and partition_spec.group(1).strip(), line
    if name in ("clean_sales", "csv_scan", "file_quality_summary"):
        assert "SinglePartition" not in plan


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.sales_by_month(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "fecha" in read_schema and "total" in read_schema
    assert "producto" not in read_schema and "cliente_id" not in read_schema


def test_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from salesflow.sources import tables

    df = tables.read_loaded(spark, small_dir).where(F.col("fecha") >= "2025-01-01").select("id")
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2025-01-01)]" in scan


@pytest.mark.parametrize("name", ["approx_customers_by_region", "approx_ticket_quantiles", "price_outliers"])
def test_only_small_tables_are_sorted(spark, small_dir, name):
    """No sort by a collated key sees the raw rows: an aggregation by exact spelling comes before it."""
    plan = plan_text(getattr(jobs, name)(spark, small_dir)).splitlines()
    sorts = [i for i, line in enumerate(plan) if "Sort [" in line or "SortAggregate(" in line]
    for i in sorts:
        below = plan[i + 1:]
        assert any("HashAggregate" in line for line in below), plan[i]
