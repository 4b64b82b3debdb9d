"""The staged orders: a base table and a log of the changes that came since.

A load adds its changes to the log and leaves the base as it is, so it writes in proportion to
the changes.  Readers see both merged by newest version (ties kept, no side preferred).  ``fold``
writes the merged rows as the new base now and then.

A merged base is stored in slots by a hash of the order id.  The rows that a batch of changes
replaces are looked up in the slots of its orders alone (``changed_orders``), and what comes
and goes is enough to correct totals and to tell other systems (``movements``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.versions import latest_versions, reconcile
from ledgerloom.schemas import ORDER_COLUMNS
from ledgerloom.session import tasks_for
from ledgerloom.sinks.warehouse import Warehouse

BASE, LOG = "order_detail_base", "order_change_log"
#: Names the batch of changes that a part of the log holds.
BATCH = "batch_id"
#: Parts of a merged base; a batch of few orders reads as few of them.
SLOTS = 32
SLOT = "_slot"
#: Mark that tells a base of newest versions from one staged as it came.
STATE, MERGED, STAGED = "order_base", "merged", "staged"


def _slot() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(SLOTS)).cast("int")


def write_base(wh: Warehouse, merged: DataFrame) -> dict:
    """Write newest versions as the base; commit it with the mark ``STATE`` = ``MERGED``."""
    rows = wh.table(BASE).count() if wh.exists(BASE) else 0
    return wh.write(BASE, merged.select(*ORDER_COLUMNS, _slot().alias(SLOT)), SLOT, near="order_id", rows=rows)


def log_changes(wh: Warehouse, rows: DataFrame, batch: str | int) -> dict:
    """Write changed rows as one batch of the log; the same batch again takes its place."""
    return wh.write_part(LOG, rows.select(*ORDER_COLUMNS), batch, BATCH)


def logged_changes(wh: Warehouse, but: str | int | None = None) -> DataFrame:
    """All changes since the last fold, ``but`` those of one batch."""
    if not wh.exists(LOG):
        return wh.table(BASE).select(*ORDER_COLUMNS).limit(0)
    log = wh.stored(LOG)
    return (log if but is None else log.where(F.col(BATCH) != str(but))).select(*ORDER_COLUMNS)


def _keys(changes: DataFrame) -> DataFrame:
    return changes.where("order_id is not null and last_update is not null").select("order_id").distinct()


def merge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest versions of a merged base and some changes.

    Only rows of changed orders are compared; while their ids are few the base isn't shuffled."""
    keys = _keys(changes)
    same = lookup_join(base, keys, "order_id", "left_anti", size_check="count")
    return same.unionByName(reconcile(lookup_join(base, keys, "order_id", "left_semi", size_check="count"), changes))


def current_orders(wh: Warehouse, changes: DataFrame | None = None, but: str | int | None = None) -> DataFrame:
    """The orders as they stand, with ``changes`` that are not yet in the log (in place of the batch ``but``)."""
    base, log = wh.table(BASE).select(*ORDER_COLUMNS), logged_changes(wh, but)
    log = log if changes is None else log.unionByName(changes.select(*ORDER_COLUMNS))
    return merge_changes(base, log) if wh.mark(STATE) == MERGED else reconcile(base, log)


def write_current(wh: Warehouse, but: str | int | None = None) -> dict:
    """Write the orders as they stand as the base; rows staged as they came are merged in the slots they are written to."""
    if wh.mark(STATE) == MERGED:
        return write_base(wh, current_orders(wh, but=but))
    base = wh.table(BASE).select(*ORDER_COLUMNS)
    rows = base.unionByName(logged_changes(wh, but)).withColumn(SLOT, _slot())
    merged = latest_versions(rows, near=SLOT, tasks=tasks_for(wh.spark, base.count()))
    return wh.write(BASE, merged.select(*ORDER_COLUMNS, SLOT), SLOT, spread=False)


def merged_base(wh: Warehouse, but: str | int | None = None) -> list[dict]:
    """Switches that make newest versions of a base staged as it came; none if it holds them already."""
    if wh.mark(STATE) == MERGED:
        return []
    return [write_current(wh, but), {"table": LOG, "drop": True}]


def base_and_log(wh: Warehouse) -> tuple[list[dict], DataFrame, DataFrame]:
    """A base of newest versions and the changes logged on top, with the switches to commit if that base is new."""
    switches = merged_base(wh)
    if switches:
        base = wh.staged(switches[0]).select(*ORDER_COLUMNS)
        return switches, base, base.limit(0)
    return [], wh.table(BASE).select(*ORDER_COLUMNS), logged_changes(wh)


def log_batch(wh: Warehouse, changes: DataFrame, batch: str | int) -> tuple[list[dict], DataFrame]:
    """Write one batch of changes to the log; returns its switches and the orders as they will stand.

    The first batch after an import also writes the base, as newest versions.  Commit the switches with the mark
    ``STATE`` = ``MERGED``."""
    switches = merged_base(wh, but=batch)
    log = log_changes(wh, changes, batch)
    merged = merge_changes(wh.staged(switches[0]).select(*ORDER_COLUMNS), wh.staged(log)) if switches else current_orders(
        wh, wh.staged(log), batch)
    return [*switches, log], merged


def fold(wh: Warehouse) -> DataFrame:
    """Write the merged rows as the new base and drop the log, in one commit; run it between loads."""
    wh.commit([write_current(wh), {"table": LOG, "drop": True}], **{STATE: MERGED})
    return wh.table(BASE)


def changed_orders(wh: Warehouse, changes: DataFrame, but: str | int | None = None) -> DataFrame:
    """The current rows of the orders that ``changes`` touch, from the slots of a merged base that hold them."""
    keys = _keys(changes).withColumn(SLOT, _slot())
    slots = [r[0] for r in keys.select(SLOT).distinct().collect()]
    stored = wh.stored(BASE).where(F.col(SLOT).isin(slots)).select(*ORDER_COLUMNS)
    rows = stored.unionByName(logged_changes(wh, but))
    return latest_versions(lookup_join(rows, keys.select("order_id"), "order_id", "left_semi", size_check="count"))


def movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that only one side holds (NULLs equal): ``change`` (added or removed) and the row."""
    both = before.select(*ORDER_COLUMNS, F.lit(-1).alias("side")).unionByName(after.select(*ORDER_COLUMNS, F.lit(1).alias("side")))
    moved = both.groupBy(*ORDER_COLUMNS).agg(F.sum("side").alias("side")).where("side != 0")
    return moved.select(F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"), *ORDER_COLUMNS)


def apply_changes(wh: Warehouse, changes: DataFrame, batch: str | int) -> tuple[dict, DataFrame]:
    """Write one batch to the log; returns its switch and what it moves in the merged orders."""
    rows = changes.select(*ORDER_COLUMNS).checkpoint(eager=True)
    before = changed_orders(wh, rows, but=batch).checkpoint(eager=True)
    return log_changes(wh, rows, batch), movements(before, reconcile(before, rows)).checkpoint(eager=True)
