"""Jobs over delimited order and product files (as source_file, line_no, raw_line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import up_to
from ledgerloom.jobs.common import AS_OF, SNAPSHOT_DAY, new_warehouse
from ledgerloom.operators.lines import (ORDER_LAYOUT, PRODUCT_LAYOUT, classify, invalid_lines,
                                        judge, loaded_rows, outcome_counts)
from ledgerloom.plans.fact import build_fact
from ledgerloom.plans.ingest import bulk_load_orders as load_orders_plan
from ledgerloom.plans.ingest import bulk_load_products as load_products_plan
from ledgerloom.plans.ingest import dimension_changes
from ledgerloom.plans.ingest import files_to_snapshot as snapshot_plan
from ledgerloom.plans.ingest import reconcile_files
from ledgerloom.schemas import FACT_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, SNAPSHOT_COLUMNS
from ledgerloom.sources.tables import read_lines, read_orders, read_products


def _order_lines(spark, sf_dir):
    return read_lines(spark, sf_dir, "order_file_lines")


def _product_lines(spark, sf_dir):
    return read_lines(spark, sf_dir, "product_file_lines")


def bulk_load_orders(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Replace the order staging table from all order file lines (key order_id), with
    invalid and conflicting lines in their error tables.  Returns the loaded rows."""
    wh = warehouse or new_warehouse(spark, "bulk_orders")
    return load_orders_plan(wh, _order_lines(spark, sf_dir))["loaded"].select(*ORDER_COLUMNS)


def bulk_load_products(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Replace the product staging table from all product file lines (no key)."""
    wh = warehouse or new_warehouse(spark, "bulk_products")
    return load_products_plan(wh, _product_lines(spark, sf_dir))["loaded"].select(*PRODUCT_COLUMNS)


def classify_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order file line with its outcome: loaded, duplicate, conflict or invalid."""
    return classify(_order_lines(spark, sf_dir), ORDER_LAYOUT, "order_id").select(
        "source_file", "line_no", "outcome")


def quarantine_invalid_order_lines(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Order file lines that cannot be loaded, with reason and failing field, written to
    the invalid table (replacing its earlier rows)."""
    wh = warehouse or new_warehouse(spark, "order_rejects")
    rows = invalid_lines(judge(_order_lines(spark, sf_dir), ORDER_LAYOUT))
    return wh.replace("order_detail_invalid", rows)


def quarantine_invalid_product_lines(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Product file lines that cannot be loaded, with reason and failing field."""
    wh = warehouse or new_warehouse(spark, "product_rejects")
    rows = invalid_lines(judge(_product_lines(spark, sf_dir), PRODUCT_LAYOUT))
    return wh.replace("products_invalid", rows)


def order_load_conflicts(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Kept order lines whose order id went to a lower row, written to the conflicts table."""
    wh = warehouse or new_warehouse(spark, "order_conflicts")
    classified = classify(_order_lines(spark, sf_dir), ORDER_LAYOUT, "order_id")
    rows = (classified.filter(F.col("outcome") == "conflict")
            .select("source_file", "line_no", "raw_line", "order_id"))
    return wh.replace("order_detail_conflicts", rows)


def load_outcome_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per outcome, always four rows; they add up to the number of lines."""
    return outcome_counts(classify(_order_lines(spark, sf_dir), ORDER_LAYOUT, "order_id"))


def file_load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order file: lines, loaded, duplicate, conflict and invalid counts."""
    return reconcile_files(classify(_order_lines(spark, sf_dir), ORDER_LAYOUT, "order_id"))


def files_to_fact(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, warehouse=None) -> DataFrame:
    """Load order and product files into staging, then build and write the sales fact from
    what was loaded, as of ``as_of``.  Returns the fact table."""
    wh = warehouse or new_warehouse(spark, "files_to_fact")
    orders = load_orders_plan(wh, _order_lines(spark, sf_dir))["loaded"]
    products = load_products_plan(wh, _product_lines(spark, sf_dir))["loaded"]
    fact = build_fact(orders, products, up_to(F.col("last_update"), as_of))
    return wh.replace("fact", fact).select(*FACT_COLUMNS)


def loaded_order_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows an order load keeps, without writing anything."""
    return loaded_rows(_order_lines(spark, sf_dir), ORDER_LAYOUT, "order_id")


def files_to_snapshot(spark: SparkSession, order_paths, product_paths, day: str = SNAPSHOT_DAY, warehouse=None) -> DataFrame:
    """Load order and product files from folders into staging and append the snapshot of ``day``; returns its rows."""
    wh = warehouse or new_warehouse(spark, "files_to_snapshot")
    return snapshot_plan(wh, order_paths, product_paths, day).select(*SNAPSHOT_COLUMNS)


def product_refresh_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product codes that loading the delivered product file would add, remove or rekey, with the staged orders each one touches."""
    delivered = loaded_rows(_product_lines(spark, sf_dir), PRODUCT_LAYOUT)
    return dimension_changes(read_products(spark, sf_dir), delivered, read_orders(spark, sf_dir, "order_detail"))
