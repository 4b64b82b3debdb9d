"""Upgrade check: does the migrated table still hold every source row?

The check counts source rows without an equal target row (plain equality by default, so
NULLs never match) and passes on zero.  The verdict is a row, never an exit status, and
errors raise instead of passing.  Breakdowns by id, platform and column help locate what
changed.  ``check_databases`` compares whole databases, table by table, as the catalog lists them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.compare import (ids_differing_by_column, mark_missing,
                                          missing_rows, multiset_difference, verdict)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schemas import APPLICATION_COLUMNS
from ledgerloom.sinks.warehouse import Warehouse


def check_migration(source: DataFrame, target: DataFrame,
                    columns: list[str] = APPLICATION_COLUMNS, null_safe: bool = False) -> DataFrame:
    return verdict(missing_rows(source, target, list(columns), null_safe))


def missing_by_id(source: DataFrame, target: DataFrame, key: str = "id",
                  columns: list[str] = APPLICATION_COLUMNS) -> DataFrame:
    return (missing_rows(source, target, list(columns))
            .groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("missing_rows")))


def missing_by_group(source: DataFrame, target: DataFrame, group: str,
                     columns: list[str] = APPLICATION_COLUMNS) -> DataFrame:
    marked = mark_missing(source, target, list(columns))
    return (marked.groupBy(group)
            .agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"),
                 F.sum(F.col("missing").cast("int")).cast("bigint").alias("missing_rows")))


def symmetric_difference(source: DataFrame, target: DataFrame,
                         columns: list[str] = APPLICATION_COLUMNS) -> DataFrame:
    return multiset_difference(source, target, list(columns))


def mismatch_by_column(source: DataFrame, target: DataFrame, key: str = "id",
                       columns: list[str] | None = None) -> DataFrame:
    compared = columns or [c for c in APPLICATION_COLUMNS if c != key]
    return ids_differing_by_column(source, target, key, compared)


def compare_table(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``diff`` (rows without an equal one, NULL equal to nothing), ``diff_null_safe``, ``passed``.

    Both sides are counted per distinct row in one aggregation, so any schema does and no key can
    be too frequent."""
    columns = source.columns
    lacking = [c for c in columns if c not in target.columns]
    if lacking:
        raise ValueError(f"the upgraded table lacks columns: {', '.join(lacking)}")
    names = [f"`{c}`" for c in columns]
    sides = source.select(*names, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        target.select(*names, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    rows = sides.groupBy(*names).agg(F.sum("_before").alias("_before"), F.max("_after").alias("_after"))
    lost = F.col("_after") == 0
    partial = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("_before"))), F.lit(0)).cast("bigint")
    return rows.agg(count(F.lit(True)).alias("source_rows"), count(lost | partial).alias("diff"), count(lost).alias("diff_null_safe")) \
        .withColumn("passed", F.col("diff") == 0)


def lost_rows(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Source rows whose key the target no longer has, repeats kept.

    A row without a key is lost if no target row equals it in every column, NULL equal to NULL.  Keys and such rows are
    made distinct before the joins, so a frequent one is sent once."""
    name = F.col(f"`{key}`")
    keyed = lookup_join(source.where(name.isNotNull()), target.where(name.isNotNull()).select(key).distinct(), key, "left_anti")
    return keyed.unionByName(missing_rows(source.where(name.isNull()), target.where(name.isNull()).distinct(), source.columns, null_safe=True))


def restore_lost_rows(wh: Warehouse, source: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Append to ``table`` the source rows that an upgrade lost; what it kept or changed stays as it is.

    The rows are written first and added with one commit.  Returns the table afterwards; restoring again adds nothing."""
    lost = lost_rows(source, wh.table(table), key).checkpoint(eager=True)
    return wh.table(table) if lost.isEmpty() else wh.append(table, lost)


def check_databases(spark: SparkSession, before: str, after: str) -> DataFrame:
    """One verdict for each table of the database ``before`` against its copy in ``after``.

    Tables that only ``after`` has don't matter.  One that it lacks, or a column, is an error, raised before any row is read."""
    tables = lambda name: {r.tableName for r in spark.sql(f"SHOW TABLES IN `{name}`").where("not isTemporary").collect()}
    names = sorted(tables(before))
    lacking = [name for name in names if name not in tables(after)]
    if lacking:
        raise ValueError(f"database {after!r} lacks tables: {', '.join(lacking)}")
    if not names:
        return spark.createDataFrame([], "table_name string, source_rows long, diff long, diff_null_safe long, passed boolean")
    read = lambda database, name: spark.table(f"`{database}`.`{name}`")
    return reduce(DataFrame.unionByName, [compare_table(read(before, n), read(after, n)).select(F.lit(n).alias("table_name"), "*")
                                          for n in names])
