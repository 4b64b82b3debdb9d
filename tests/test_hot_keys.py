"""Keys and lines that hold most rows are spread over tasks; unusual days are found."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import sales
from ledgerloom.jobs.common import new_warehouse
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.warehouse import DAY, REPORT

from tests.helpers import as_tuples, orders

SMALL_TASKS = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
               "spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def small_tasks(spark):
    for name, value in SMALL_TASKS.items():
        spark.conf.set(name, value)
    yield spark
    for name in SMALL_TASKS:
        spark.conf.unset(name)


def _largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_is_split_against_an_aggregate(small_tasks):
    rows = small_tasks.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id")).alias("k"), F.xxhash64("id").alias("v"))
    newest = rows.groupBy("k").agg(F.max("v").alias("top"))
    joined = lookup_join(rows, newest, "k", "left")
    assert _largest_share(joined) < 0.3
    assert joined.filter("top IS NULL").isEmpty() and joined.count() == 200_000


def test_digest_needs_equal_types(spark):
    with pytest.raises(ValueError, match="different types"):
        lookup_join(spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id")


def test_volume_anomalies(spark, tmp_path):
    def day(n):
        return dt.datetime(2024, 1, 1, 9) + dt.timedelta(n)
    flat = [(i, day(n).date(), "A", 1, "1.00", day(n)) for n in range(10) for i in range(5)]
    burst = [(i, day(10).date(), "A", 1, "1.00", day(10)) for i in range(50)]
    after_gap = [(i, day(60).date(), "A", 1, "1.00", day(60)) for i in range(99)]
    orders(spark, flat + burst).write.parquet(f"{tmp_path}/order_detail.parquet")
    orders(spark, after_gap).write.parquet(f"{tmp_path}/order_changes.parquet")
    found = sales.load_volume_anomalies(spark, str(tmp_path)).filter("anomaly")
    assert as_tuples(found, "load_day", "rows") == [(day(10).date(), 50)]


def test_report_day_slice_replaces_only_its_day(spark, data_dir):
    wh = new_warehouse(spark, "slice")
    kept, old = dt.date(2024, 5, 5), dt.date(2026, 1, 10)
    before = spark.createDataFrame([(1, dt.datetime(d.year, d.month, d.day), None, d) for d in (kept, old)],
                                   f"fs_key long, load_time timestamp_ntz, totalmrpsales decimal(36,2), {DAY} date")
    wh.replace(REPORT, before, DAY, "fs_key")
    rows = sales.build_report_day_slice(spark, f"{data_dir}/sf0.001", str(old), wh)
    assert rows.columns == ["fs_key", "load_time", "totalmrpsales"] and rows.filter("totalmrpsales IS NULL").isEmpty()
    assert wh.table(REPORT).count() == rows.count() + 1 > 1
