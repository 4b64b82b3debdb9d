"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse

# Default run instant and days of the jobs.
AS_OF = "2025-12-31 23:59:59"
SLICE_DAY = "2024-11-29"
INCREMENT_DAY = "2026-01-10"
SNAPSHOT_DAY = "2025-06-30"
BACKFILL_FIRST, BACKFILL_LAST = "2026-01-05", "2026-01-18"
SNAPSHOT_FIRST, SNAPSHOT_LAST = "2025-06-01", "2025-06-07"
EXTRACT_SINCE, EXTRACT_UNTIL = "2026-01-10 00:00:00", "2026-01-11 00:00:00"
RECONSTRUCT_AT = "2026-01-10 12:00:00"


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse (catalog database + folder) for one run of a job."""
    root = default_warehouse_root(spark, label)
    return Warehouse(spark, root, database=f"ledgerloom_{label}_{uuid.uuid4().hex[:8]}")
