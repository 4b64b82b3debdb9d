"""Upgrade-check jobs over ``applications`` (source) and ``applications_target``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.common import new_warehouse
from ledgerloom.operators.compare import missing_rows as missing_rows_op
from ledgerloom.plans import migration as plan
from ledgerloom.schemas import APPLICATION_COLUMNS
from ledgerloom.sources.tables import read_applications


def _sides(spark, sf_dir):
    return (read_applications(spark, sf_dir, "applications"),
            read_applications(spark, sf_dir, "applications_target"))


def check_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """diff = source rows with no equal target row (NULL never equal); passed = diff is 0."""
    return plan.check_migration(*_sides(spark, sf_dir))


def check_migration_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As check_migration, with NULL equal to NULL."""
    return plan.check_migration(*_sides(spark, sf_dir), null_safe=True)


def missing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source rows without an equal target row, repeats kept."""
    source, target = _sides(spark, sf_dir)
    return missing_rows_op(source, target, APPLICATION_COLUMNS)


def migration_missing_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per id, the number of its source rows that did not survive."""
    return plan.missing_by_id(*_sides(spark, sf_dir))


def migration_diff_by_platform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source platform (NULL one group): source rows and missing rows."""
    return plan.missing_by_group(*_sides(spark, sf_dir), group="installation_platform")


def migration_symmetric_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows held more often on one side, repeated by the surplus, with their side."""
    return plan.symmetric_difference(*_sides(spark, sf_dir))


def migration_mismatch_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per compared column, ids (present on both sides) whose value sets differ."""
    return plan.mismatch_by_column(*_sides(spark, sf_dir))


def upgrade_check_databases(spark: SparkSession, before: str, after: str) -> DataFrame:
    """One verdict for every table of the catalog database ``before`` against its copy in ``after``."""
    return plan.check_databases(spark, before, after)


def restore_lost_applications(spark: SparkSession, sf_dir: str, warehouse=None) -> DataFrame:
    """The upgraded registry after the rows that the upgrade lost were copied back into it."""
    wh = warehouse or new_warehouse(spark, "restore")
    source, target = _sides(spark, sf_dir)
    if not wh.exists("applications"):
        wh.append("applications", target)
    return plan.restore_lost_rows(wh, source, "applications").select(*APPLICATION_COLUMNS)
