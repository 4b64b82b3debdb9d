"""Warehouse loads: initial (full), incremental (one day), snapshot and backfills.

Initial load: stage products and orders, build the fact as of one instant, then the
summary, datamart and report layers, each table replaced whole.  Incremental load:
refresh products, log one day's changed orders (``plans.order_base`` merges them into the
staged base by newest version), then replace that day's slice of all four reporting tables; slices of
other days are never revised, so an initial load plus increments is not a full rebuild.
Snapshot load: append every order up to the run day, stamped with it, and its daily totals.
Each load switches all its tables with one commit.

Reporting tables are partitioned by ``load_day`` (the calendar day of ``load_time``) and
bucketed on ``fs_key``, so a day is replaced by pointing one partition at new files.
``load_day`` is a storage column and is left out of results.  Every run reads its clock
once (``as_of`` or ``day``), never per statement.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import to_money
from ledgerloom.functions.time import (as_date, as_instant, date_lit, in_range, now_instant,
                                       on_day, up_to)
from ledgerloom.operators.layers import build_datamart, build_report, build_summary, in_load_order
from ledgerloom.operators.versions import reconcile
from ledgerloom.plans.day_states import rows_on_their_day, rows_per_date, versions_by_day
from ledgerloom.plans.fact import build_fact, snapshot_rows
from ledgerloom.plans.order_base import (BASE, LOG, MERGED, STAGED, STATE, base_and_log, current_orders, log_batch,
                                         log_changes, write_base)
from ledgerloom.schemas import (FACT_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS,
                                SNAPSHOT_COLUMNS)
from ledgerloom.session import shuffle_width
from ledgerloom.sinks.warehouse import Warehouse

INCREMENT = "order_detail_incr"
PRODUCTS = "products"
FACT, SUMMARY, DATAMART, REPORT = "fact", "summary", "datamart", "report"
SNAPSHOT_FACT, SNAPSHOT_SUMMARY = "snapshot_fact", "snapshot_summary"
DAY = "load_day"

LOAD_MODES = ("initial", "incremental")


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date(F.col("load_time")))


def _visible(df: DataFrame) -> DataFrame:
    return df.drop(DAY)


def _typed_orders(orders: DataFrame) -> DataFrame:
    typed = orders.select(*[F.col("order_id").cast("bigint"),
                            F.col("order_date").cast("date"), "product_id",
                            F.col("quantity").cast("int"), F.col("price").cast("decimal(20,2)"),
                            F.col("last_update").cast("timestamp_ntz")])
    return typed.toDF(*ORDER_COLUMNS)


def stage_products(wh: Warehouse, products: DataFrame) -> DataFrame:
    """Replace all rows of the product staging table, keeping its definition."""
    return wh.replace(PRODUCTS, products.select(*PRODUCT_COLUMNS))


def stage_orders(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Replace all rows of the order staging table by imported ones."""
    wh.commit(staging_switches(wh, orders), **{STATE: STAGED})
    return wh.table(BASE)


def staging_switches(wh: Warehouse, orders: DataFrame) -> list[dict]:
    """Write imported orders as the base, without the changes logged on top of the old one."""
    return [wh.write(BASE, _typed_orders(orders)), {"table": LOG, "drop": True}]


def write_layers(wh: Warehouse, fact: DataFrame, staged: DataFrame, days: list | None = None,
                 rows: int | None = None) -> list[dict]:
    """Write fact, summary, datamart and report from fact rows; returns the switches to commit.

    ``staged``: the staged orders, or how many of them each order date has.  ``rows``: about how many fact rows there
    are, if that is known without counting.

    With ``days`` only those ``load_day`` partitions are written, otherwise whole tables.
    ``fact`` must rest on checkpointed rows, so that all four tables see the same keys.  The four
    writes are independent Spark jobs and run at the same time.
    """
    count = fact.count() if rows is None else rows
    few_days = days is not None and len(days) < shuffle_width(wh.spark)

    def put(name: str, df: DataFrame) -> dict:
        if days is None:
            return wh.write(name, _with_day(df), DAY, "fs_key", spread=False)
        return wh.write_partitions(name, _with_day(df), DAY, days, "fs_key", spread=False)

    # The summary feeds its own table, the datamart and the report (twice): aggregate once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fact = in_load_order(fact, count, few_days)
        first = pool.submit(put, FACT, fact)
        summary = build_summary(fact).checkpoint(eager=True)
        datamart = build_datamart(in_load_order(summary, count, few_days))
        report = in_load_order(build_report(summary, datamart, staged), count, few_days)
        layers = ((SUMMARY, summary), (DATAMART, datamart), (REPORT, report))
        return [write.result() for write in [first, *(pool.submit(put, name, df) for name, df in layers)]]


def initial_load(wh: Warehouse, orders: DataFrame, products: DataFrame,
                 as_of: str | dt.datetime | None = None) -> DataFrame:
    """Full load as of one instant; returns the fact table as written.

    All six tables are written before any of them switches, and switch together.  Days loaded on top
    of the old tables no longer count as loaded."""
    as_of = as_instant(as_of) if as_of is not None else now_instant()
    switches = [wh.write(PRODUCTS, products.select(*PRODUCT_COLUMNS)), *staging_switches(wh, orders)]
    staged_products, staged = map(wh.staged, switches[:2])
    count = staged.count()
    fact = build_fact(staged, staged_products, up_to(F.col("last_update"), as_of), rows=count)
    wh.commit(switches + write_layers(wh, fact, staged, rows=count), forget="day ", initial_load=as_of, **{STATE: STAGED})
    return wh.table(FACT).select(*FACT_COLUMNS)


def extract_increment(wh: Warehouse, changes: DataFrame, since=None, until=None) -> DataFrame:
    """Write changed rows with since <= last_update < until as the increment table."""
    rows = changes.filter(in_range(F.col("last_update"), since, until)).select(*ORDER_COLUMNS)
    return wh.replace(INCREMENT, rows)


def merge_increment(wh: Warehouse) -> DataFrame:
    """Write base and increment merged; the base switches as the increment is dropped.

    A failure leaves both as they were."""
    merged = reconcile(current_orders(wh), wh.table(INCREMENT).select(*ORDER_COLUMNS))
    wh.commit([write_base(wh, merged), {"table": INCREMENT, "drop": True}, {"table": LOG, "drop": True}], **{STATE: MERGED})
    return wh.table(BASE)


def incremental_load(wh: Warehouse, changes: DataFrame, products: DataFrame | None,
                     day: str | dt.date | None = None) -> DataFrame:
    """One day's increment; returns the new fact slice for that day.

    ``products`` refreshes the product staging table; ``None`` keeps the staged one (a
    backfill stages it once for all its days).  The day's changes join the log of the order base,
    so a day writes in proportion to them; only the first one after an import also writes
    the base, as newest versions.  Products, log and the day's four slices switch together after
    all are written."""
    day = as_date(day) if day is not None else dt.date.today()
    batch = f"day {day}"
    switches, merged = log_batch(wh, changes.filter(on_day(F.col("last_update"), day)), batch)
    staged_products = None
    if products is not None:
        switches.append(wh.write(PRODUCTS, products.select(*PRODUCT_COLUMNS)))
        staged_products = wh.staged(switches[-1])
    slice_rows = build_fact(merged, staged_products or wh.table(PRODUCTS), on_day(F.col("last_update"), day))
    wh.commit(switches + write_layers(wh, slice_rows, merged, [day]), **{batch: "loaded", STATE: MERGED})
    return _visible(wh.table(FACT).filter(F.col(DAY) == date_lit(day))).select(*FACT_COLUMNS)


def delete_day(wh: Warehouse, name: str, day: str | dt.date) -> DataFrame:
    """Remove one day's rows by the calendar day of their load time (NULL times stay)."""
    template = wh.table(name).limit(0)
    return wh.replace_partitions(name, template, DAY, [as_date(day)], "fs_key")


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job (before any file is committed) when a required column is NULL."""
    checked = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{c} must not be NULL")))
               .otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    return df.select(*checked)


def daily_totals(snapshot: DataFrame) -> DataFrame:
    return (snapshot.groupBy("order_date", "load_date")
            .agg(to_money(F.sum("amount")).alias("totalsale")))


def _append_snapshot(wh: Warehouse, rows: DataFrame, switches: tuple = (), **marks: str) -> DataFrame:
    """Append snapshot rows and their totals in one commit, with other switches of the same load."""
    scratch = require_not_null(rows, ["order_date", "load_date"]).checkpoint(eager=True)
    parts = [wh.write_part(SNAPSHOT_FACT, scratch.select(*SNAPSHOT_COLUMNS)), wh.write_part(SNAPSHOT_SUMMARY, daily_totals(scratch))]
    wh.commit([*switches, *parts], **marks)
    return scratch


def snapshot_load(wh: Warehouse, orders: DataFrame, products: DataFrame,
                  day: str | dt.date | None = None, switches: tuple = (), **marks: str) -> DataFrame:
    """Append all orders dated up to ``day`` stamped with it, and their daily totals.

    The snapshot rows are checkpointed once and read twice (appended, then totalled).  Both
    tables change together, along with ``switches`` and ``marks`` of the same load.
    A rerun appends again; nothing is deleted.
    """
    day = as_date(day) if day is not None else dt.date.today()
    rows = snapshot_rows(orders, products, date_lit(day), F.col("order_date") <= date_lit(day))
    return _append_snapshot(wh, rows, switches, **marks)


def snapshot_days(wh: Warehouse, orders: DataFrame, products: DataFrame,
                  first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Append the snapshot for every day of [first, last] in one pass.

    Each order row contributes to the run days on or after its order date.  Rows that are equal on one
    of them are equal on all, so they are deduplicated once, then expanded to those days and
    appended together.  Returns the rows appended.
    """
    start, stop = as_date(first), as_date(last)
    run_days = F.sequence(F.greatest(F.col("order_date"), date_lit(start)), date_lit(stop))
    rows = snapshot_rows(orders, products, F.explode(run_days), F.col("order_date") <= date_lit(stop), rows=orders.count())
    return _append_snapshot(wh, rows)


def snapshot_balance(wh: Warehouse, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Rows and totals that both snapshot tables hold for each run day of [first, last], zero for a day without rows."""
    days = wh.spark.range(1).select(F.explode(F.sequence(date_lit(as_date(first)), date_lit(as_date(last)))).alias("load_date"))
    for name, amount, label in ((SNAPSHOT_FACT, "amount", "fact"), (SNAPSHOT_SUMMARY, "totalsale", "summary")):
        held = wh.table(name).groupBy("load_date").agg(F.count("*").alias("n"), F.sum(amount).alias("total"))
        days = days.join(held, "load_date", "left").select(
            *days.columns, F.coalesce("n", F.lit(0)).cast("bigint").alias(f"{label}_rows"),
            F.coalesce("total", F.lit(0)).cast("decimal(38,2)").alias(f"{label}_total"))
    return days


def restated_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sales per order date in the rows of two snapshots (null where one lacks the date) and what was restated."""
    sides = [daily_totals(rows).select("order_date", F.col("totalsale").alias(name)) for rows, name in ((first, "first_sale"), (second, "second_sale"))]
    zero = lambda name: F.coalesce(name, F.lit(0))
    return sides[0].join(sides[1], "order_date", "full").withColumn("restated", to_money(zero("second_sale") - zero("first_sale")))


def resume_snapshots(wh: Warehouse, orders: DataFrame, products: DataFrame, first: str | dt.date, last: str | dt.date) -> None:
    """Append the snapshot of each day of [first, last] in order, leaving out days that an earlier run of the range finished.

    A day's rows, its totals and the mark that it is done are committed together, so a stop
    leaves no half-written day, and running the range again goes on where it ended."""
    day, stop, name = as_date(first), as_date(last), f"snapshots {as_date(first)}..{as_date(last)}"
    while day <= stop:
        if not wh.mark(f"{name} {day}"):
            snapshot_load(wh, orders, products, day, **{f"{name} {day}": "done"})
        day += dt.timedelta(days=1)


def backfill_days(wh: Warehouse, changes: DataFrame, products: DataFrame,
                  first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Run the incremental load for each day of [first, last] in order.

    What the orders hold at the end of each day is found in one pass for all unfinished days, so that
    a day costs in proportion to its changes.  A day's tables and the mark that it is loaded are committed together, so a restart goes
    on with the first unfinished day, and rerunning a finished range changes nothing.
    Returns the fact table.
    """
    start, stop = as_date(first), as_date(last)
    stage_products(wh, products)
    days = [start + dt.timedelta(days=n) for n in range((stop - start).days + 1)]
    days = [day for day in days if not wh.mark(f"day {day}")]
    if days:
        _load_days(wh, changes, days)
    return wh.table(FACT).select(*FACT_COLUMNS)


def _load_days(wh: Warehouse, changes: DataFrame, days: list[dt.date]) -> None:
    """Load days in order, each with a commit of its own; the first one also switches to a base of newest versions."""
    switches, base, logged = base_and_log(wh)
    arrived = changes.where(F.to_date("last_update").isin(days)).select(*ORDER_COLUMNS).checkpoint(eager=True)
    versions = versions_by_day(base, logged, arrived, days).checkpoint(eager=True)
    per_date = rows_per_date(base, versions, days).checkpoint(eager=True)
    slices = build_fact(rows_on_their_day(versions, days), wh.table(PRODUCTS), per_day=True).checkpoint(eager=True)
    for day in days:
        batch = f"day {day}"
        log = log_changes(wh, arrived.where(on_day(F.col("last_update"), day)), batch)
        layers = write_layers(wh, slices.where(on_day(F.col("load_time"), day)), per_date.where(F.col(DAY) == date_lit(day)), [day])
        wh.commit([*switches, log, *layers], **{batch: "loaded", STATE: MERGED})
        switches = []


def check_mode(mode: str) -> str:
    """Accept exactly 'initial' or 'incremental'; anything else fails before any I/O."""
    if not isinstance(mode, str) or mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {', '.join(LOAD_MODES)}")
    return mode
