"""Every version of every order, with the time at which it was replaced.

A version is valid from its ``last_update``, included, to ``valid_to``, excluded: the oldest later
version of the same order.  A change that arrives late takes its place between older and newer
versions, so the history doesn't depend on the order of arrival, and rows delivered again add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import DEFAULT_ROWS_PER_TASK, lookup_join, sampled_hot_keys
from ledgerloom.operators.keys import assign_gapless_keys
from ledgerloom.schemas import ORDER_COLUMNS
from ledgerloom.session import checkpoint_dir, tasks_for
from ledgerloom.sinks.warehouse import Warehouse

HISTORY = "order_history"
#: Parts of the history by a hash of the order id; changes rewrite those of their orders only.
SLOTS, SLOT = 16, "_slot"


def _next_in_window(rows: DataFrame) -> DataFrame:
    # Newest first, the rows before a version are the later ones, and the least of them comes next.
    later = F.expr("min(last_update) OVER (PARTITION BY _slot, order_id ORDER BY last_update DESC "
                   "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    return rows.withColumn("valid_to", later)


def _next_by_number(rows: DataFrame) -> DataFrame:
    """The same for orders with more versions than one task should sort: all versions are numbered
    over many tasks, and each is joined to the next number."""
    versions = assign_gapless_keys(rows.select("order_id", "last_update").distinct(), [F.col("order_id"), F.col("last_update")], "n")
    following = versions.select((F.col("n") - 1).alias("n"), "order_id", F.col("last_update").alias("valid_to"))
    ends = versions.join(following, ["n", "order_id"], "left").drop("n")
    return lookup_join(rows, ends, ["order_id", "last_update"], "left")


def _slot() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(SLOTS)).cast("int")


def with_validity(rows: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK, sample_fraction: float = 1e-3) -> DataFrame:
    """Distinct order rows with ``valid_to``, ``is_current`` and their slot; rows without an id or a version drop out.

    One shuffle to ranges of slot and order id serves to find equal rows and next versions and to write the slots."""
    present = rows.select(_slot().alias(SLOT), *ORDER_COLUMNS).where("order_id is not null and last_update is not null")
    tasks = tasks_for(rows.sparkSession, rows.count())

    def ranged(part: DataFrame) -> DataFrame:
        return part.select(*present.columns).repartitionByRange(tasks, SLOT, "order_id").distinct()

    checkpoint_dir(rows.sparkSession)
    hot = sampled_hot_keys(present, ["order_id"], rows_per_task, sample_fraction).checkpoint(eager=True)
    if hot.isEmpty():
        found = _next_in_window(ranged(present))
    else:
        few = F.broadcast(hot)
        found = _next_in_window(ranged(present.join(few, "order_id", "left_anti"))).unionByName(
            _next_by_number(present.join(few, "order_id", "left_semi").distinct().checkpoint(eager=True)))
    return found.select(*ORDER_COLUMNS, "valid_to", F.col("valid_to").isNull().alias("is_current"), SLOT)


def add_versions(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Add order rows to the history table, which is created by the first call; returns the history.

    Only the parts that hold the changed orders are written again, and all of them switch together."""
    changes = changes.select(*ORDER_COLUMNS)
    if not wh.exists(HISTORY):
        wh.commit([wh.write(HISTORY, with_validity(changes), SLOT, spread=False)])
        return wh.table(HISTORY)
    slots = [r[0] for r in changes.where("order_id is not null and last_update is not null").select(_slot()).distinct().collect()]
    if slots:
        known = wh.stored(HISTORY).where(F.col(SLOT).isin(slots)).select(*ORDER_COLUMNS)
        merged = with_validity(known.unionByName(changes))
        wh.commit([wh.write_partitions(HISTORY, merged, SLOT, slots, spread=False)])
    return wh.table(HISTORY)


def valid_at(history: DataFrame, instant: Column) -> DataFrame:
    """The orders as they stood at an instant."""
    return history.where((F.col("last_update") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).select(*ORDER_COLUMNS)
