"""Warehouse load jobs that write tables: initial, incremental, snapshot, backfills."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs.common import (AS_OF, BACKFILL_FIRST, BACKFILL_LAST, INCREMENT_DAY,
                                    SNAPSHOT_DAY, SNAPSHOT_FIRST, SNAPSHOT_LAST, new_warehouse)
from ledgerloom.functions.money import line_amount
from ledgerloom.operators.versions import latest_versions
from ledgerloom.plans import corrections, feed, order_base, upkeep
from ledgerloom.plans import warehouse as plan
from ledgerloom.plans.ingest import import_audited
from ledgerloom.schemas import (FACT_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, SNAPSHOT_COLUMNS,
                                SNAPSHOT_SUMMARY_COLUMNS)
from ledgerloom.session import shuffle_width
from ledgerloom.sources.jdbc import override_types, read_in_ranges
from ledgerloom.sources.tables import read_lines, read_orders, read_products


def initial_load(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, warehouse=None) -> DataFrame:
    """Stage products and orders and rebuild fact, summary, datamart and report as of
    ``as_of``.  Returns the fact table."""
    wh = warehouse or new_warehouse(spark, "initial")
    return plan.initial_load(wh, read_orders(spark, sf_dir, "order_detail"),
                             read_products(spark, sf_dir), as_of)


def incremental_load(spark: SparkSession, sf_dir: str, day: str = INCREMENT_DAY,
                     warehouse=None) -> DataFrame:
    """Stage order_detail as the base, then run one day's increment from order_changes.
    Returns the new fact slice for ``day``."""
    wh = warehouse or new_warehouse(spark, "incremental")
    if not wh.exists(plan.BASE):
        plan.stage_orders(wh, read_orders(spark, sf_dir, "order_detail"))
    return plan.incremental_load(wh, read_orders(spark, sf_dir, "order_changes"),
                                 read_products(spark, sf_dir), day)


def fact_after_increment(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                         day: str = INCREMENT_DAY, warehouse=None) -> DataFrame:
    """Initial load as of ``as_of`` followed by one increment for ``day``; returns the
    whole fact table (older slices as they were, ``day`` replaced)."""
    wh = warehouse or new_warehouse(spark, "after_increment")
    initial_load(spark, sf_dir, as_of, wh)
    incremental_load(spark, sf_dir, day, wh)
    return wh.table(plan.FACT).select(*FACT_COLUMNS)


def backfill_day_range(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                       first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST,
                       warehouse=None) -> DataFrame:
    """Initial load as of ``as_of``, then the incremental load for each day of
    [first, last] in order, each committed before the next; a restart with the same
    warehouse resumes at the first unfinished day.  Returns the final fact table."""
    wh = warehouse or new_warehouse(spark, "backfill")
    if not wh.mark("initial_load"):
        initial_load(spark, sf_dir, as_of, wh)
    return plan.backfill_days(wh, read_orders(spark, sf_dir, "order_changes"),
                              read_products(spark, sf_dir), first, last)


def warehouse_load_dispatch(spark: SparkSession, sf_dir: str, mode: str,
                            as_of: str = AS_OF, day: str = INCREMENT_DAY,
                            warehouse=None) -> DataFrame:
    """Run the initial or the incremental load by ``mode``; any other mode fails before
    anything is read or written."""
    plan.check_mode(mode)
    if mode == "initial":
        return initial_load(spark, sf_dir, as_of, warehouse)
    return incremental_load(spark, sf_dir, day, warehouse)


def snapshot_load(spark: SparkSession, sf_dir: str, day: str = SNAPSHOT_DAY,
                  warehouse=None) -> DataFrame:
    """Append the dated snapshot of all orders up to ``day`` and their daily totals.
    Returns the rows this run appended."""
    wh = warehouse or new_warehouse(spark, "snapshot")
    rows = plan.snapshot_load(wh, read_orders(spark, sf_dir, "order_detail"),
                              read_products(spark, sf_dir), day)
    return rows.select(*SNAPSHOT_COLUMNS)


def snapshot_backfill(spark: SparkSession, sf_dir: str, first: str = SNAPSHOT_FIRST,
                      last: str = SNAPSHOT_LAST, warehouse=None) -> DataFrame:
    """Append the snapshot for every day of [first, last]; returns the snapshot summary
    table afterwards."""
    wh = warehouse or new_warehouse(spark, "snapshot_backfill")
    plan.snapshot_days(wh, read_orders(spark, sf_dir, "order_detail"),
                       read_products(spark, sf_dir), first, last)
    return wh.table(plan.SNAPSHOT_SUMMARY).select(*SNAPSHOT_SUMMARY_COLUMNS)


def import_products_full(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Copy the whole product dimension (``products`` stands for the source table) into the
    staging table with one reader, replacing all rows; a failed copy leaves the old rows."""
    wh = warehouse or new_warehouse(spark, "import_products")
    return plan.stage_products(wh, read_products(spark, sf_dir)).select(*PRODUCT_COLUMNS)


def import_orders_split(spark: SparkSession, sf_dir: str, ranges: int = 4,
                        warehouse=None) -> DataFrame:
    """Copy ``order_detail`` (standing for the source table) in ``ranges`` parallel ranges of
    last_update, forcing order_date to date and last_update to timestamp, into a dropped and
    recreated staging table.  Rows with NULL or out-of-range versions are kept."""
    wh = warehouse or new_warehouse(spark, "import_orders")
    source = spark.read.parquet(f"{sf_dir.rstrip('/')}/order_detail.parquet")
    split = read_in_ranges(source, "last_update", ranges)
    typed = override_types(split, {"order_date": "date", "last_update": "timestamp_ntz"})
    return plan.stage_orders(wh, typed).select(*ORDER_COLUMNS)


def report_after_increment(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                           day: str = INCREMENT_DAY, warehouse=None) -> DataFrame:
    """The whole report table after an initial load as of ``as_of`` and one increment for
    ``day``: rows of other days keep the fan-out counts of the initial load; only ``day``'s
    rows are recomputed over the merged base."""
    wh = warehouse or new_warehouse(spark, "report_after_increment")
    initial_load(spark, sf_dir, as_of, wh)
    incremental_load(spark, sf_dir, day, wh)
    return wh.table(plan.REPORT).select("fs_key", "load_time", "totalmrpsales")


def fact_key_integrity(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                       day: str = INCREMENT_DAY, warehouse=None) -> DataFrame:
    """Per load day of the fact after an initial load and one increment: rows, distinct
    fs_key values, smallest and largest key, and whether the keys of that day's slice are
    unique.  Keys restart at 1 in an increment's slice, so they repeat across days."""
    fact = fact_after_increment(spark, sf_dir, as_of, day, warehouse)
    # The table is read by its few buckets; spread its rows over all tasks before counting.
    fact = fact.repartition(shuffle_width(spark), F.to_date("load_time"), "fs_key")
    per_day = (fact.groupBy(F.to_date("load_time").alias("load_day"))
               .agg(F.count(F.lit(1)).alias("fact_rows"),
                    F.count_distinct("fs_key").alias("distinct_keys"),
                    F.min("fs_key").alias("min_key"), F.max("fs_key").alias("max_key")))
    return per_day.withColumn("unique_keys", F.col("fact_rows") == F.col("distinct_keys"))


def import_range_audit(spark: SparkSession, sf_dir: str, ranges: int = 4, warehouse=None) -> DataFrame:
    """Copy ``order_detail`` (standing for the source table) into staging in exact ranges of last_update, with the rows
    of each range counted on both sides; a difference fails the import."""
    return import_audited(warehouse or new_warehouse(spark, "import_audit"), read_orders(spark, sf_dir, "order_detail"), ranges)


def compact_warehouse(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Clean up after a backfill: fold changes into the base, merge small files, delete dead ones.  Returns rows
    and total of each table afterwards."""
    wh = warehouse or new_warehouse(spark, "compact")
    backfill_day_range(spark, sf_dir, warehouse=wh)
    upkeep.compact_warehouse(wh)
    amounts = {plan.BASE: line_amount(F.col("quantity"), F.col("price")), plan.FACT: F.col("amount"), plan.SUMMARY: F.col("totalsale"),
               plan.DATAMART: F.col("mrpsales")}
    shown = {plan.BASE: "order_base"}
    totals = [wh.table(name).agg(F.count("*").alias("row_count"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("total"))
              .select(F.lit(shown.get(name, name)).alias("table_name"), "*") for name, amount in amounts.items()]
    return reduce(DataFrame.unionByName, totals)


def snapshot_rerun(spark: SparkSession, sf_dir: str, day: str = SNAPSHOT_DAY, warehouse=None) -> DataFrame:
    """Both snapshot tables after two runs for one day: the second run appends everything again."""
    wh = warehouse or new_warehouse(spark, "snapshot_rerun")
    for _ in range(2):
        snapshot_load(spark, sf_dir, day, wh)
    tables = [wh.table(name).withColumn("table_name", F.lit(name)) for name in (plan.SNAPSHOT_FACT, plan.SNAPSHOT_SUMMARY)]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).select("table_name", *SNAPSHOT_COLUMNS, "totalsale")


def order_change_feed(spark: SparkSession, sf_dir: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST, warehouse=None) -> DataFrame:
    """Every order row that appears in or disappears from the merged orders on each day of [first, last]."""
    wh = warehouse or new_warehouse(spark, "change_feed")
    return feed.feed_days(wh, read_orders(spark, sf_dir, "order_detail"), read_orders(spark, sf_dir, "order_changes"), first, last)


def sales_adjustment_ledger(spark: SparkSession, sf_dir: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST,
                            warehouse=None) -> DataFrame:
    """What each day's changes, and the first base the day before, post to the sales of every order date."""
    wh = warehouse or new_warehouse(spark, "sales_ledger")
    feed.feed_days(wh, read_orders(spark, sf_dir, "order_detail"), read_orders(spark, sf_dir, "order_changes"), first, last)
    return wh.table(feed.LEDGER)


def snapshot_restatement(spark: SparkSession, sf_dir: str, first: str = AS_OF[:10], second: str = BACKFILL_LAST, warehouse=None) -> DataFrame:
    """Sales per order date in a snapshot before and one after all changed orders were merged, and the difference."""
    wh = warehouse or new_warehouse(spark, "restatement")
    products = read_products(spark, sf_dir)
    plan.stage_orders(wh, read_orders(spark, sf_dir, "order_detail"))
    before = plan.snapshot_load(wh, latest_versions(wh.table(plan.BASE).select(*ORDER_COLUMNS)), products, first)
    switches, merged = order_base.log_batch(wh, read_orders(spark, sf_dir, "order_changes"), f"until {second}")
    after = plan.snapshot_load(wh, merged, products, second, switches, **{plan.STATE: plan.MERGED})
    return plan.restated_totals(before, after)


def load_order_files_as_increment(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, warehouse=None) -> DataFrame:
    """The whole fact after an initial load and the delivery of all order files, whose days are replaced."""
    wh = warehouse or new_warehouse(spark, "file_increment")
    initial_load(spark, sf_dir, as_of, wh)
    corrections.load_files_as_increment(wh, read_lines(spark, sf_dir, "order_file_lines"))
    return wh.table(plan.FACT).select(*FACT_COLUMNS)


def repair_stale_slices(spark: SparkSession, sf_dir: str, last: str = BACKFILL_LAST, warehouse=None) -> DataFrame:
    """The whole fact after a backfill, once all days that differ from the merged orders were replaced."""
    wh = warehouse or new_warehouse(spark, "repair")
    backfill_day_range(spark, sf_dir, warehouse=wh)
    corrections.repair_slices(wh, last, read_orders(spark, sf_dir, "order_changes"))
    return wh.table(plan.FACT).select(*FACT_COLUMNS)
