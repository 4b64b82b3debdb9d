"""Versioned rows: newest version per key, merges, reconstruction as of an instant.

An order has one or more versions, told apart by ``last_update``.  A merge keeps every
distinct row (NULLs equal) that carries its order's newest version; rows tied at the
newest version are all kept and neither input has priority.  Rows whose key or version is
NULL cannot take part and disappear.

The merge is one shuffle on the key: a window computes each key's newest version and the
following DISTINCT reuses that hash partitioning (its grouping columns include the key),
so no second exchange is planned.  Keys too large for one task are found by sampling and
merged apart with aggregations and a broadcast of their newest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.time import up_to
from ledgerloom.operators.joins import DEFAULT_ROWS_PER_TASK, lookup_join, sampled_hot_keys
from ledgerloom.session import checkpoint_dir, shuffle_width


def union_positional(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column position, as a positional INSERT would combine them."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.union(frame)
    return result


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows over all inputs matched by position; NULLs compare equal."""
    return union_positional(*frames).distinct()


def newest_version(rows: DataFrame, key: str = "order_id", version: str = "last_update",
                   out: str = "max_last_update") -> DataFrame:
    """One row per key (NULL key forms its own group) with its newest non-NULL version."""
    return rows.groupBy(key).agg(F.max(version).alias(out))


def latest_versions(rows: DataFrame, key: str = "order_id", version: str = "last_update",
                    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                    sample_fraction: float = 1e-3, near: str | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct rows carrying their key's newest version; NULL key or version drops.

    ``near``, a column that depends on the key alone, and ``tasks`` lay the rows out in so many ranges
    of it, for a table that is written in such parts; the merge then takes no other shuffle.

    Ordinary keys go through one window on the key.  Keys that a sample shows to hold
    more rows than one task should (``sampled_hot_keys``) are split off: their newest
    versions come from a partially aggregated GROUP BY and are broadcast back (there are
    few such keys), and their DISTINCT hashes on all columns, so no task holds a hot key.
    """
    present = rows.filter(F.col(key).isNotNull() & F.col(version).isNotNull())
    checkpoint_dir(rows.sparkSession)
    hot = sampled_hot_keys(present, [key], rows_per_task, sample_fraction).checkpoint(eager=True)
    if hot.isEmpty():
        return _latest_by_window(present, key, version, near, tasks)
    hot_keys = F.broadcast(hot)
    cold = _latest_by_window(present.join(hot_keys, key, "left_anti"), key, version, near, tasks)
    hot_rows = present.join(hot_keys, key, "left_semi")
    newest = hot_rows.groupBy(key).agg(F.max(version).alias("_newest"))
    hot_latest = (hot_rows.join(F.broadcast(newest), key)
                  .filter(F.col(version) == F.col("_newest"))
                  .drop("_newest").select(*rows.columns).distinct())
    return cold.unionByName(hot_latest)


def _latest_by_window(present: DataFrame, key: str, version: str, near: str | None = None, tasks: int | None = None) -> DataFrame:
    groups = [near, key] if near else [key]
    if near:
        present = present.repartitionByRange(tasks or shuffle_width(present.sparkSession), *groups).select(*groups, *[c for c in present.columns if c not in groups])
    newest = F.max(version).over(Window.partitionBy(*groups))
    return (present.withColumn("_newest", newest)
            .filter(F.col(version) == F.col("_newest"))
            .drop("_newest")
            .distinct())


def reconcile(base: DataFrame, changes: DataFrame, key: str = "order_id",
              version: str = "last_update") -> DataFrame:
    """Merge changed rows into a base by newest version (ties kept, no side preferred)."""
    return latest_versions(union_positional(base, changes), key, version)


def versions_as_of(rows: DataFrame, instant, key: str = "order_id",
                   version: str = "last_update") -> DataFrame:
    """Every key as it stood at ``instant``: its newest version at or before it."""
    return latest_versions(rows.filter(up_to(F.col(version), instant)), key, version)


def version_ties(merged: DataFrame, key: str = "order_id",
                 version: str = "last_update") -> DataFrame:
    """Keys whose newest version holds two or more distinct rows."""
    return (merged.groupBy(key)
            .agg(F.max(version).alias(version), F.count(F.lit(1)).alias("tied_rows"))
            .filter(F.col("tied_rows") > 1))


def stale_rows(changes: DataFrame, everything: DataFrame, key: str = "order_id",
               version: str = "last_update", out: str = "newest_update") -> DataFrame:
    """Rows of ``changes`` older than the newest version of their key in ``everything``."""
    newest = (everything.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.max(version).alias(out))
              .filter(F.col(out).isNotNull()))
    candidates = changes.filter(F.col(key).isNotNull() & F.col(version).isNotNull())
    joined = lookup_join(candidates, newest, [key], "inner")
    return joined.filter(F.col(version) < F.col(out)).select(*changes.columns, out)
