"""Changed orders applied as they arrive: upserts, daily totals and daily fact slices.

Each micro-batch joins the log of the order base (``ledgerloom.plans.order_base``) under its
batch id; a replayed batch changes nothing more and batches may be cut anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_amount, to_money
from ledgerloom.functions.time import date_lit
from ledgerloom.operators.versions import latest_versions
from ledgerloom.plans import warehouse as plan
from ledgerloom.plans.fact import build_fact
from ledgerloom.plans.order_base import (MERGED, STATE, apply_changes, current_orders, log_changes, logged_changes,
                                         write_base)
from ledgerloom.schemas import ORDER_COLUMNS
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.streaming.common import batch_part, run_batches

TOTALS = "daily_sales_totals"
TOTAL_UPDATES = "daily_sales_updates"


def start_base(wh: Warehouse, base: DataFrame) -> DataFrame:
    """Stage the base as its newest versions (once; a restart keeps the current base)."""
    if not wh.exists(plan.BASE):
        wh.commit([write_base(wh, latest_versions(base.select(*ORDER_COLUMNS)))], **{STATE: MERGED})
    return wh.table(plan.BASE)


def upsert_orders(wh: Warehouse, base: DataFrame, stream: DataFrame,
                  checkpoint_location: str) -> DataFrame:
    """Apply streamed changed rows; returns the orders as they stand after the last batch."""
    start_base(wh, base)
    run_batches(stream, lambda batch, batch_id: wh.commit([log_changes(wh, batch, batch_id)]), checkpoint_location)
    return current_orders(wh)


def daily_totals(base: DataFrame) -> DataFrame:
    """Rows and exact sales per non-NULL order date."""
    return (base.filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 to_money(F.sum(line_amount(F.col("quantity"), F.col("price")))).alias("total")))


def correct_totals(totals: DataFrame, moved: DataFrame) -> DataFrame:
    """Totals per order date once rows were added to and removed from the orders."""
    dated = moved.filter(F.col("order_date").isNotNull())
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    amount = line_amount(F.col("quantity"), F.col("price"))
    changes = dated.select("order_date", sign.cast("bigint").alias("n_rows"), F.when(sign > 0, amount).otherwise(-amount).alias("total"))
    return (totals.unionByName(changes).groupBy("order_date").agg(F.sum("n_rows").alias("n_rows"), to_money(F.sum("total")).alias("total"))
            .where("n_rows > 0"))


def maintain_daily_totals(wh: Warehouse, base: DataFrame, stream: DataFrame,
                          checkpoint_location: str) -> DataFrame:
    """Keep per-date totals over the merged base while changes stream in.

    Each batch corrects the totals by the rows it adds and replaces, for which only the parts of
    the base that hold its orders are read.  The changes, the totals and an update for every date that
    changed are committed together.  A total may go down when a newer version replaces an older one; a
    date that loses its last row is reported with no rows and a total of 0.
    """
    start_base(wh, base)
    if not wh.exists(TOTALS):
        wh.replace(TOTALS, daily_totals(current_orders(wh)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if wh.mark("totals_batch") == f"{checkpoint_location} {batch_id}":
            return  # committed before the stop
        log, moved = apply_changes(wh, batch, batch_id)
        before = wh.table(TOTALS)
        after = correct_totals(before, moved).checkpoint(eager=True)
        changed = after.join(before, ["order_date", "n_rows", "total"], "left_anti")
        gone = before.join(after, "order_date", "left_anti").select(
            "order_date", F.lit(0).cast("bigint").alias("n_rows"), to_money(F.lit(0)).alias("total"))
        wh.commit([log, wh.write(TOTALS, after), batch_part(wh, TOTAL_UPDATES, changed.unionByName(gone), batch_id)],
                  totals_batch=f"{checkpoint_location} {batch_id}")

    run_batches(stream, handle, checkpoint_location)
    return wh.table(TOTALS).select("order_date", "n_rows", "total")


def run_daily_increments(wh: Warehouse, stream: DataFrame, products: DataFrame,
                         checkpoint_location: str, first_day: str | dt.date) -> DataFrame:
    """Run the incremental load continuously.

    Each batch's changes are logged; then the fact slice (with summary, datamart and report)
    of every change day in the batch on or after ``first_day`` is rebuilt, all days in one
    pass with keys numbered from 1 per day.  A slice holds the newest version of each order
    as of the end of its day, so it doesn't depend on how changes are cut into batches.
    Days before ``first_day`` were closed by an earlier load: their changes reach the base
    but never reopen a slice.  Returns the fact table.
    """
    staged_products = plan.stage_products(wh, products)
    start = date_lit(first_day)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ORDER_COLUMNS).checkpoint(eager=True)
        days = sorted(r[0] for r in rows.filter(F.col("last_update").isNotNull())
                      .select(F.to_date("last_update").alias("d")).filter(F.col("d") >= start)
                      .distinct().collect())
        log = log_changes(wh, rows, batch_id)
        wh.commit([log, *(rebuild_days(wh, staged_products, days, rows, batch_id) if days else [])])

    run_batches(stream, handle, checkpoint_location)
    return wh.table(plan.FACT).drop(plan.DAY)


def rebuild_days(wh: Warehouse, products: DataFrame, days: list[dt.date], changes: DataFrame, batch_id: int) -> list[dict]:
    """Write the given days' slices of fact, summary, datamart and report, with a batch not yet in the log."""
    day = F.to_date(F.col("last_update"))
    rows = (wh.table(plan.BASE).select(*ORDER_COLUMNS).union(logged_changes(wh, batch_id)).union(changes.select(*ORDER_COLUMNS))
            .filter(day.isin(days) & F.col("order_id").isNotNull()))
    newest = F.max("last_update").over(Window.partitionBy("order_id", day))
    closing = rows.withColumn("newest", newest).filter("last_update = newest").drop("newest").distinct()
    slices = build_fact(closing, products, F.lit(True), per_day=True)
    return plan.write_layers(wh, slices, current_orders(wh, changes, batch_id), days)
