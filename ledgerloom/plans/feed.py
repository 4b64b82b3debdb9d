"""What daily changes add to and remove from the orders, as a feed of rows and a ledger of sales.

Other systems follow the orders by the feed, without copying them whole: applied day by day to
the first base it gives the last one.  The ledger posts the same movements as sales per order date; earlier
postings never change, and those up to a day add up to that day's sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_amount, to_money
from ledgerloom.functions.time import as_date, date_lit, on_day
from ledgerloom.operators.versions import latest_versions
from ledgerloom.plans.order_base import BASE, MERGED, STATE, apply_changes, write_base
from ledgerloom.schemas import ORDER_COLUMNS
from ledgerloom.sinks.warehouse import Warehouse

FEED, LEDGER, TOTALS = "order_change_feed", "sales_adjustment_ledger", "sales_by_order_date"


def postings(moved: DataFrame, day: dt.date) -> DataFrame:
    """Rows added and removed, and the change in sales, per order date (NULL forms one group)."""
    added, amount = F.col("change") == "added", line_amount(F.col("quantity"), F.col("price"))
    return moved.groupBy("order_date").agg(
        F.count_if(added).alias("rows_added"), F.count_if(~added).alias("rows_removed"),
        to_money(F.sum(F.when(added, amount).otherwise(-amount))).alias("adjustment")).select(date_lit(day).alias("posting_day"), "*")


def _posted(wh: Warehouse, posted: DataFrame) -> list[dict]:
    """Add postings to the ledger and apply them to the current totals."""
    posted = posted.checkpoint(eager=True)
    change = posted.select("order_date", F.col("adjustment").alias("total"))
    totals = wh.table(TOTALS).unionByName(change) if wh.exists(TOTALS) else change
    return [wh.write_part(LEDGER, posted), wh.write(TOTALS, totals.groupBy("order_date").agg(to_money(F.sum("total")).alias("total")))]


def feed_days(wh: Warehouse, orders: DataFrame, changes: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Bring the orders up to date for each day of [first, last] in order; returns the feed.

    ``orders`` are staged by the first call, as their newest versions.  A day's changes join the log, and its
    movements the feed and the ledger, with one commit; a finished day run again adds nothing.
    """
    day, stop = as_date(first), as_date(last)
    if not wh.exists(BASE):
        base = write_base(wh, latest_versions(orders.select(*ORDER_COLUMNS)))
        start = wh.staged(base).select(F.lit("added").alias("change"), *ORDER_COLUMNS)
        nothing = start.limit(0).select(date_lit(day).alias("load_day"), "*")
        wh.commit([base, wh.write_part(FEED, nothing), *_posted(wh, postings(start, day - dt.timedelta(days=1)))], **{STATE: MERGED})
    while day <= stop:
        if not wh.mark(f"feed {day}"):
            log, moved = apply_changes(wh, changes.where(on_day(F.col("last_update"), day)), f"day {day}")
            wh.commit([log, wh.write_part(FEED, moved.select(date_lit(day).alias("load_day"), "*")), *_posted(wh, postings(moved, day))],
                      **{f"feed {day}": "done"})
        day += dt.timedelta(days=1)
    return wh.table(FEED)
