"""Gapless surrogate keys 1..n in a total order, computed without a single-task sort.

A window with an ORDER BY and no PARTITION BY moves every row to one task.  Instead the
rows are range-partitioned on the sort columns and sorted within each partition; each row
is tagged with its partition number and position, and the tagged rows are written to the
checkpoint folder so that the partition boundaries are fixed from then on (a recomputed
range partitioning could draw other boundaries).  Only the row count of each partition
(one number per partition, or per partition and group) goes through a single task, to
become a running offset, and is broadcast back: its size is bounded by the partition count
times the number of groups.  Because the sort columns order the rows totally, the keys do not depend
on input order, partition count or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir, shuffle_width

_TAG = "_row_tag"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_gapless_keys(df: DataFrame, order_by: list[Column], key: str = "fs_key",
                        partitions: int | None = None,
                        group_by: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """Add ``key`` = 1..n following ``order_by`` (ties broken by position, so give a
    total order), as a bigint first column.

    With ``group_by`` the numbering restarts at 1 in every group (e.g. one day's slice):
    rows are range-partitioned on (group, order) and the offsets are kept per partition and
    group, so a large group still spreads over many tasks.

    ``distinct`` numbers equal rows once.  They meet in one range, so this takes no shuffle of its
    own; ``df`` must then begin with the plain columns of ``group_by`` and ``order_by``, in that order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    width = partitions or shuffle_width(spark)
    groups = list(group_by or [])
    full_order = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    ranged = df.repartitionByRange(width, *full_order)
    ranged = (ranged.distinct() if distinct else ranged).sortWithinPartitions(*full_order)
    tagged = ranged.withColumn(_TAG, F.monotonically_increasing_id()).checkpoint(eager=True)

    part = F.shiftright(F.col(_TAG), _LOCAL_BITS)
    local = F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_local", local)
    counts = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1) if groups else Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_o_part"),
                            *[F.col(g).alias(f"_o_{g}") for g in groups], "_first",
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    join_cond = [F.col("_part") == F.col("_o_part")] + \
        [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]
    numbered = (tagged.join(F.broadcast(offsets), join_cond)
                .withColumn(key, (F.col("_offset") + F.col("_local") - F.col("_first") + 1)
                            .cast("bigint")))
    rest = [c for c in df.columns if c != key]
    return numbered.select(key, *rest)
