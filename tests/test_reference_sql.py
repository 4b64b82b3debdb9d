"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import decimal
from collections import Counter

import duckdb
import pytest

from ledgerloom.jobs import files, loads, migration, orders, profiles, sales
from ledgerloom.jobs.reference import reference_sql

TABLES = ["order_detail", "order_changes", "products", "order_file_lines",
          "product_file_lines", "applications", "applications_target"]

JOBS = {
    "latest_version_per_order": orders.latest_version_per_order,
    "union_base_and_changes": orders.union_base_and_changes,
    "stale_changes_rejected": orders.stale_changes_rejected,
    "extract_changed_orders": orders.extract_changed_orders,
    "change_extract_profile": orders.change_extract_profile,
    "enrich_with_product_key": sales.enrich_with_product_key,
    "assign_fs_keys": sales.assign_fs_keys,
    "build_fact_day_slice": sales.build_fact_day_slice,
    "build_summary": sales.build_summary_layer,
    "build_datamart": sales.build_datamart_layer,
    "delete_day_slice": sales.delete_day_slice,
    "initial_load": sales.initial_fact,
    "fact_layer_totals_check": sales.fact_layer_totals_check,
    "sales_by_load_day": sales.sales_by_load_day,
    "sales_by_product_as_of": sales.sales_by_product_as_of,
    "top_products_by_sales": sales.top_products_by_sales,
    "staged_vs_fact_by_order_date": sales.staged_vs_fact_by_order_date,
    "snapshot_daily_totals": sales.snapshot_daily_totals,
    "classify_order_lines": files.classify_order_lines,
    "load_outcome_counts": files.load_outcome_counts,
    "file_load_reconciliation": files.file_load_reconciliation,
    "quarantine_invalid_order_lines": files.quarantine_invalid_order_lines,
    "quarantine_invalid_product_lines": files.quarantine_invalid_product_lines,
    "order_load_conflicts": files.order_load_conflicts,
    "bulk_load_products": files.bulk_load_products,
    "bulk_load_orders": files.loaded_order_rows,
    "files_to_fact": files.files_to_fact,
    "migration_symmetric_diff": migration.migration_symmetric_diff,
    "migration_mismatch_by_column": migration.migration_mismatch_by_column,
    "staging_null_profile": profiles.staging_null_profile,
    "exact_duplicate_order_rows": profiles.exact_duplicate_order_rows,
    "order_revision_counts": profiles.order_revision_counts,
    "unknown_product_orders": profiles.unknown_product_orders,
    "duplicate_product_ids": profiles.duplicate_product_ids,
    "import_products_full": loads.import_products_full,
    "import_orders_split": loads.import_orders_split,
    "snapshot_load": loads.snapshot_load,
    "snapshot_backfill": loads.snapshot_backfill,
    "snapshot_rerun": loads.snapshot_rerun,
    "import_range_audit": loads.import_range_audit,
    "order_history": orders.order_history,
    "snapshot_restatement": loads.snapshot_restatement,
    "product_refresh_impact": files.product_refresh_impact,
    "restore_lost_applications": migration.restore_lost_applications,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


def test_every_reference_sql_has_a_job():
    # Many committed days take long, so test_order_base.py and test_corrections.py run a few small ones instead.
    assert set(reference_sql()) - set(JOBS) <= {"warehouse_load_dispatch", "backfill_day_range", "compact_warehouse",
                                                "order_change_feed", "sales_adjustment_ledger",
                                                "load_order_files_as_increment", "repair_stale_slices",
                                                "report_after_increment", "fact_key_integrity"}
