"""Order files ingested as they arrive: staging, quarantine and outcome counts.

Files stream in whole (all lines of a file arrive in one micro-batch), in any order and
batch size.  Per batch, valid typed rows go to the accepted-lines table and invalid lines to the
invalid table, each as partition ``batch_id`` and both with one commit.  At the end of a run the staging
table is replaced by what everything accepted resolves to (repeats and key conflicts are judged
across files), so its rows equal a single bulk load of all lines.

Outcome counts are kept incrementally: per batch, the typed rows and order ids never seen in
earlier batches are found with anti-joins against the state tables and recorded, together
with the batch's valid and invalid line counts.  The totals follow from these deltas:

    invalid   = invalid lines
    duplicate = valid lines - distinct typed rows
    loaded    = distinct non-NULL order ids + distinct typed rows with NULL order id
    conflict  = distinct typed rows with non-NULL order id - distinct non-NULL order ids
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lines import ORDER_LAYOUT, OUTCOMES, judge, invalid_lines, resolve_loaded
from ledgerloom.plans.warehouse import stage_orders
from ledgerloom.schemas import ORDER_COLUMNS, ORDER_SCHEMA, REJECT_COLUMNS
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.streaming.common import batch_part, commit_batch, committed, run_batches

ACCEPTED = "order_lines_accepted"
INVALID = "order_lines_invalid"
SEEN_ROWS = "order_lines_seen_rows"
SEEN_IDS = "order_lines_seen_ids"
DELTAS = "order_lines_counts"
METRICS = ("valid_lines", "invalid_lines", "new_rows", "new_null_key_rows", "new_ids")


def ingest_order_files(wh: Warehouse, stream: DataFrame, checkpoint_location: str,
                       key: str = "order_id") -> DataFrame:
    """Ingest streamed order lines (source_file, line_no, raw_line); returns the loaded
    rows over everything committed so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = judge(batch, ORDER_LAYOUT).checkpoint(eager=True)
        accepted = judged.filter(F.col("valid")).select(*ORDER_COLUMNS).distinct()
        wh.commit([batch_part(wh, INVALID, invalid_lines(judged), batch_id), batch_part(wh, ACCEPTED, accepted, batch_id)])

    run_batches(stream, handle, checkpoint_location)
    return stage_accepted(wh, key)


def stage_accepted(wh: Warehouse, key: str = "order_id") -> DataFrame:
    """Replace the order staging table by the rows that everything accepted so far resolves to."""
    return stage_orders(wh, loaded_from_accepted(wh, key)).select(*ORDER_COLUMNS)


def loaded_from_accepted(wh: Warehouse, key: str = "order_id") -> DataFrame:
    accepted = committed(wh, ACCEPTED)
    if accepted is None:
        return wh.spark.createDataFrame([], _order_schema())
    return resolve_loaded(accepted.select(*ORDER_COLUMNS), ORDER_LAYOUT, key)


def quarantine_order_files(wh: Warehouse, stream: DataFrame,
                           checkpoint_location: str) -> DataFrame:
    """Set invalid lines aside per batch; returns all invalid lines committed so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_batch(wh, INVALID, invalid_lines(judge(batch, ORDER_LAYOUT)), batch_id)

    run_batches(stream, handle, checkpoint_location)
    rows = committed(wh, INVALID)
    if rows is None:
        return wh.spark.createDataFrame([], ", ".join(
            f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in REJECT_COLUMNS))
    return rows.select(*REJECT_COLUMNS)


def count_order_files(wh: Warehouse, stream: DataFrame, checkpoint_location: str,
                      key: str = "order_id") -> DataFrame:
    """Keep running outcome counts; returns the four totals after the last batch."""
    tuple_cols = ORDER_COLUMNS

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = judge(batch, ORDER_LAYOUT).checkpoint(eager=True)
        valid = judged.filter(F.col("valid"))
        rows = valid.select(F.struct(*tuple_cols).alias("_t"), key).distinct()
        seen_rows = committed(wh, SEEN_ROWS, before=batch_id)
        new_rows = rows if seen_rows is None else rows.join(seen_rows.select("_t"), "_t", "left_anti")
        new_rows = new_rows.checkpoint(eager=True)
        ids = new_rows.filter(F.col(key).isNotNull()).select(key).distinct()
        seen_ids = committed(wh, SEEN_IDS, before=batch_id)
        new_ids = ids if seen_ids is None else ids.join(seen_ids.select(key), key, "left_anti")
        delta = (_metric(judged, "valid_lines", F.sum(F.col("valid").cast("bigint")))
                 .unionByName(_metric(judged, "invalid_lines", F.sum((~F.col("valid")).cast("bigint"))))
                 .unionByName(_metric(new_rows, "new_rows", F.count(F.lit(1))))
                 .unionByName(_metric(new_rows, "new_null_key_rows",
                                      F.sum(F.col(key).isNull().cast("bigint"))))
                 .unionByName(_metric(new_ids, "new_ids", F.count(F.lit(1)))))
        wh.commit([batch_part(wh, SEEN_ROWS, new_rows.select("_t"), batch_id), batch_part(wh, SEEN_IDS, new_ids, batch_id),
                   batch_part(wh, DELTAS, delta, batch_id)])

    run_batches(stream, handle, checkpoint_location)
    return outcome_totals(wh)


def outcome_totals(wh: Warehouse) -> DataFrame:
    deltas = committed(wh, DELTAS)
    spark = wh.spark
    if deltas is None:
        return spark.createDataFrame([(o, 0) for o in OUTCOMES], "outcome string, lines bigint")
    s = (deltas.groupBy().pivot("metric", list(METRICS)).agg(F.sum("value"))
         .select(*[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in METRICS]))
    counts = s.select(
        (F.col("new_ids") + F.col("new_null_key_rows")).alias("loaded"),
        (F.col("valid_lines") - F.col("new_rows")).alias("duplicate"),
        (F.col("new_rows") - F.col("new_null_key_rows") - F.col("new_ids")).alias("conflict"),
        F.col("invalid_lines").alias("invalid"))
    stacked = counts.unpivot([], list(OUTCOMES), "outcome", "lines")
    return stacked.select("outcome", F.col("lines").cast("bigint").alias("lines"))


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("value")).select(
        F.lit(name).alias("metric"), "value")


def _order_schema():
    from ledgerloom.schemas import ORDER_SCHEMA
    return ORDER_SCHEMA
