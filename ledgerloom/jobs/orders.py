"""Jobs over staged and changed order versions: merges, ties, stale and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import on_day, up_to
from ledgerloom.jobs.common import AS_OF, EXTRACT_SINCE, EXTRACT_UNTIL, INCREMENT_DAY, \
    RECONSTRUCT_AT, new_warehouse
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.versions import (newest_version, reconcile,
                                           stale_rows, union_distinct, union_positional,
                                           version_ties, versions_as_of)
from ledgerloom.plans import warehouse as plan
from ledgerloom.plans.history import add_versions
from ledgerloom.schemas import ORDER_COLUMNS
from ledgerloom.sources.tables import read_orders


def _both(spark: SparkSession, sf_dir: str):
    return read_orders(spark, sf_dir, "order_detail"), read_orders(spark, sf_dir, "order_changes")


def reconcile_latest_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged plus changed orders: every distinct row carrying its order's newest version."""
    base, changes = _both(spark, sf_dir)
    return reconcile(base, changes)


def merge_changes_into_base(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Upsert all changed orders into the staged base and switch the base table safely:
    merged rows go to a new location, the base switches to it, then the increment is
    dropped.  Returns the new base table."""
    base, changes = _both(spark, sf_dir)
    wh = warehouse or new_warehouse(spark, "merge")
    plan.stage_orders(wh, base)
    plan.extract_increment(wh, changes)
    return plan.merge_increment(wh).select(*ORDER_COLUMNS)


def latest_version_per_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest non-NULL last_update of every order id over both tables (NULL id included)."""
    base, changes = _both(spark, sf_dir)
    return newest_version(union_positional(base, changes))


def union_base_and_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct rows over staged and changed orders, matched by column position."""
    base, changes = _both(spark, sf_dir)
    return union_distinct(base, changes)


def order_version_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose newest version holds two or more different rows after merging."""
    base, changes = _both(spark, sf_dir)
    return version_ties(reconcile(base, changes)).select("order_id", "last_update", "tied_rows")


def orders_as_of(spark: SparkSession, sf_dir: str, instant: str = RECONSTRUCT_AT) -> DataFrame:
    """Every order as it stood at ``instant``: distinct rows of its newest version then."""
    base, changes = _both(spark, sf_dir)
    return versions_as_of(union_positional(base, changes), instant)


def stale_changes_rejected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changed rows that lose the merge to a newer version of the same order."""
    base, changes = _both(spark, sf_dir)
    return stale_rows(changes, union_positional(base, changes))


def extract_changed_orders(spark: SparkSession, sf_dir: str, since: str | None = EXTRACT_SINCE,
                           until: str | None = EXTRACT_UNTIL, warehouse=None) -> DataFrame:
    """Changed rows with since <= last_update < until, written as the increment table."""
    _, changes = _both(spark, sf_dir)
    wh = warehouse or new_warehouse(spark, "extract")
    return plan.extract_increment(wh, changes, since, until).select(*ORDER_COLUMNS)


def late_rows_outside_slice(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                            day: str = INCREMENT_DAY) -> DataFrame:
    """Merged versions that reach staging but no fact slice after an initial load as of
    ``as_of`` and one increment for ``day``: versions after ``as_of`` not on ``day``, and
    versions up to ``as_of`` that the initial load never saw."""
    base, changes = _both(spark, sf_dir)
    merged = reconcile(base, changes)
    lu = F.col("last_update")
    after = merged.filter(~up_to(lu, as_of) & ~on_day(lu, day))
    unseen = merged.filter(up_to(lu, as_of)).withColumn("_row", F.struct(*ORDER_COLUMNS))
    staged = base.select(F.struct(*ORDER_COLUMNS).alias("_row")).distinct()
    never_loaded = lookup_join(unseen, staged, ["_row"], "left_anti").drop("_row")
    return after.unionByName(never_loaded).distinct()


def change_extract_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each changed row would do to the staged base, counted per change day.

    kind is the first that applies: 'unkeyed' (NULL order id or version), 'new_order'
    (order id absent from the base), 'redelivery' (an exact copy of a base row), 'stale'
    (older than the base's newest version of the order), 'tie' (at that newest version
    with other values) or 'update' (newer).  change_day is the day of last_update.
    """
    base, changes = _both(spark, sf_dir)
    newest = (base.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.max("last_update").alias("_base_newest"), F.lit(True).alias("_known")))
    copies = base.select(F.struct(*ORDER_COLUMNS).alias("_row")).distinct() \
        .withColumn("_copy", F.lit(True))
    rows = changes.withColumn("_row", F.struct(*ORDER_COLUMNS))
    marked = (lookup_join(rows, newest, ["order_id"], "left")
              .join(copies, "_row", "left"))
    lu, newest_lu = F.col("last_update"), F.col("_base_newest")
    kind = (F.when(F.col("order_id").isNull() | lu.isNull(), "unkeyed")
            .when(F.col("_known").isNull(), "new_order")
            .when(F.col("_copy").isNotNull(), "redelivery")
            .when(newest_lu.isNotNull() & (lu < newest_lu), "stale")
            .when(newest_lu.isNotNull() & (lu == newest_lu), "tie")
            .otherwise("update"))
    return (marked.groupBy(F.to_date(lu).alias("change_day"), kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows")))


def order_history(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """Every version of every order with the time it was replaced: the staged versions, then the changes added to them."""
    wh = warehouse or new_warehouse(spark, "history")
    for rows in _both(spark, sf_dir):
        found = add_versions(wh, rows)
    return found
