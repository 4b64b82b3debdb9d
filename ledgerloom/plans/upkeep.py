"""Clean-up of a warehouse after many daily loads: fewer files, and none that nothing reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans import order_base
from ledgerloom.plans.warehouse import DATAMART, DAY, FACT, REPORT, SUMMARY
from ledgerloom.sinks.warehouse import Warehouse

#: A file below this size is worth merging with others of its day.
SMALL_FILE = 64 << 20
#: A day of up to so many files of that size is merged into one.
DAY_FILES = 8


def file_sizes(wh: Warehouse, name: str) -> DataFrame:
    """One row per file of a day table that holds rows: day and size.  No column of the rows is read."""
    return wh.stored(name).select(DAY, "_metadata.file_path", "_metadata.file_size").distinct().drop("file_path")


def merge_small_files(wh: Warehouse, name: str, small: int = SMALL_FILE) -> dict | None:
    """Write a day table with fewer files; None if that would save nothing.

    Buckets split every day into several files, which only pays for large days.  A bucketed table
    of small files and days is written anew without them; otherwise only small days with several
    small files are.  One task writes a whole day, which has at most ``DAY_FILES`` times the small size."""
    buckets = wh.buckets if any(c.isBucket for c in wh.spark.catalog.listColumns(f"{wh.database}.{name}")) else 1
    days = file_sizes(wh, name).groupBy(DAY).agg(F.count("*").alias("files"), F.sum("file_size").alias("size")).collect()
    files, size = sum(r.files for r in days), sum(r.size for r in days)
    if 1 < buckets and len(days) < files and size < small * files and max(r.size for r in days) < DAY_FILES * small:
        return wh.write(name, wh.stored(name), DAY)
    chosen = [r[DAY] for r in days if r[DAY] and r.files > buckets and r.size < min(r.files, DAY_FILES) * small]
    if not chosen:
        return None
    return wh.write_partitions(name, wh.stored(name).where(F.col(DAY).isin(chosen)), DAY, chosen, *(["fs_key"] if buckets > 1 else []))


def compact_warehouse(wh: Warehouse, small: int = SMALL_FILE) -> dict[str, list[str]]:
    """Fold logged changes into the order base, merge small files of the reporting tables, and delete
    files that no table uses any more.  No row changes, and a second run finds nothing to do.

    New copies are written beside the old ones and switch with one commit, so a stop midway
    leaves every table with all its rows.  Returns the ``written`` tables and ``removed`` folders.
    """
    switches, marks = [], {}
    if wh.exists(order_base.LOG) or (wh.exists(order_base.BASE) and wh.mark(order_base.STATE) != order_base.MERGED):
        switches = [order_base.write_current(wh), {"table": order_base.LOG, "drop": True}]
        marks = {order_base.STATE: order_base.MERGED}
    found = [merge_small_files(wh, name, small) for name in (FACT, SUMMARY, DATAMART, REPORT) if wh.exists(name)]
    switches += [s for s in found if s]
    if switches:
        wh.commit(switches, **marks)
    return {"written": [s["table"] for s in switches if "drop" not in s], "removed": wh.remove_dead_files()}
