"""Plan shapes: no Python UDFs, no cartesian products, single-task exchanges only over
aggregated rows, and filters pushed into the scans."""

import re

import pytest

from ledgerloom.jobs import files, migration, orders, sales

JOBS = [orders.reconcile_latest_versions, orders.stale_changes_rejected,
        sales.assign_fs_keys, sales.build_report_layer, sales.build_report_day_slice,
        sales.top_products_by_sales, files.classify_order_lines, migration.check_migration,
        migration.migration_symmetric_diff, migration.migration_mismatch_by_column]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below or "TakeOrderedAndProject" in below, plan


def test_day_filter_reaches_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    from ledgerloom.functions.time import on_day
    from ledgerloom.plans.fact import fact_grain
    from ledgerloom.sources.tables import read_orders, read_products
    folder = f"{data_dir}/sf0.001"
    grain = fact_grain(read_orders(spark, folder), read_products(spark, folder),
                       on_day(F.col("last_update"), "2024-11-29"))
    plan = _plan(grain)
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "last_update" in l]
    assert any(re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(last_update", l) for l in scan)


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(sales.sales_by_product_as_of(spark, f"{data_dir}/sf0.001"))
    product_scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "product_key" in l]
    assert product_scans and all("product_name" not in l and "description" not in l
                                 for l in product_scans)
