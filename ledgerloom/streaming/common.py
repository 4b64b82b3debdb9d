"""Shared streaming plumbing: file sources and run-until-caught-up triggers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.order_base import BATCH
from ledgerloom.sinks.warehouse import Warehouse


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint_location: str, available_now: bool = True, name: str | None = None):
    """Run ``handle(batch, batch_id)`` for each micro-batch.

    With ``available_now`` the query processes everything present and stops (a scheduled
    catch-up run); otherwise it keeps running and the caller owns the returned query.
    Progress lives in ``checkpoint_location``, so the next run resumes after the last
    committed batch.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation",
                                                           checkpoint_location)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def batch_part(wh: Warehouse, table: str, rows: DataFrame, batch_id: int) -> dict:
    """Write one batch's rows as partition ``batch_id`` of ``table``; once committed they replace
    whatever a previous attempt of the same batch wrote."""
    return wh.write_part(table, rows, batch_id, BATCH)


def commit_batch(wh: Warehouse, table: str, rows: DataFrame, batch_id: int) -> None:
    """Write and commit one batch's rows of one table."""
    wh.commit([batch_part(wh, table, rows, batch_id)])


def committed(wh: Warehouse, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of committed batches (optionally only those before ``before``)."""
    if not wh.exists(table):
        return None
    df = wh.stored(table)
    if before is not None:
        df = df.filter(F.col(BATCH).cast("long") < F.lit(int(before)))
    return df
