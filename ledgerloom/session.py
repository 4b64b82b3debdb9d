"""Session-level helpers: where lineage cuts go and how wide shuffles are."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Rows that one task of a large shuffle should hold at most, so that its memory doesn't grow with the tables.
ROWS_PER_TASK = 500_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints cut lineage so that a lost executor never forces a recompute
    from the sources.  Only a session on one machine may do without the setting: its folder is
    then made under the session's warehouse folder.  On a cluster that could be each
    executor's own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run's own files."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def default_warehouse_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the session's warehouse folder for one run's tables."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/ledgerloom/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_width(spark: SparkSession) -> int:
    """Partitions for an explicit repartition: the larger of the cluster's cores and
    ``spark.sql.shuffle.partitions``, so the width follows the cluster's own sizing."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, configured, 1)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a repartition of so many rows: ``shuffle_width``, or more where those would be too large."""
    return max(shuffle_width(spark), -(-rows // ROWS_PER_TASK))
