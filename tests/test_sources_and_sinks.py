"""Sources and sinks really write and read back: line files, ORC tables, day deletes,
required columns and failed writes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import warehouse as plan
from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.delimited import read_line_files
from ledgerloom.sources.jdbc import split_ranges

from tests.helpers import D1, D2, as_tuples, orders, products, ts


def _wh(spark, label, **kw):
    return Warehouse(spark, default_warehouse_root(spark, label),
                     database=f"ss_{label}_{dt.datetime.now().strftime('%H%M%S%f')}", **kw)


def test_read_line_files_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "orders_1.txt"), "w", newline="") as f:
        f.write("1,a\r\n\n2,b\n")
    with open(os.path.join(folder, "orders_2.txt"), "w", newline="") as f:
        f.write("3,c")
    got = sorted((os.path.basename(path), *line) for path, *line in as_tuples(read_line_files(spark, folder)))
    assert got == [("orders_1.txt", 1, "1,a\r"), ("orders_1.txt", 2, ""),
                   ("orders_1.txt", 3, "2,b"), ("orders_2.txt", 1, "3,c")]


def test_orc_tables_and_day_delete(spark):
    wh = _wh(spark, "orc", fmt="orc")
    rows = [(1, D1, "A", 1, "1.00", ts(D1, 9)), (2, D2, "B", 2, "2.00", ts(D2, 9)),
            (3, D2, "A", 3, "3.00", ts(D2, 10))]
    plan.initial_load(wh, orders(spark, rows), products(spark), ts(D2, 23))
    assert wh.table(plan.FACT).inputFiles()[0].endswith(".orc") or \
        ".orc" in wh.table(plan.FACT).inputFiles()[0]
    plan.delete_day(wh, plan.FACT, D2)
    assert as_tuples(wh.table(plan.FACT), "order_id") == [(1,)]


def test_required_columns_fail_before_commit(spark):
    wh = _wh(spark, "required")
    df = spark.createDataFrame([(None, 1)], "order_date date, v int")
    with pytest.raises(Exception):
        plan.require_not_null(df, ["order_date"]).checkpoint(eager=True)
    assert not wh.exists(plan.SNAPSHOT_FACT)


def test_failed_replace_keeps_old_rows(spark):
    wh = _wh(spark, "failed")
    wh.replace("t", spark.createDataFrame([(1,)], "v int"))
    broken = spark.createDataFrame([(0,)], "v int").select(
        F.when(F.col("v") == 0, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        wh.replace("t", broken)
    assert as_tuples(wh.table("t")) == [(1,)]


def test_replace_partitions_leaves_other_days(spark):
    wh = _wh(spark, "days")
    df = spark.createDataFrame([(1, D1), (2, D2)], "fs_key long, load_day date")
    wh.replace("t", df, "load_day", "fs_key")
    files_before = set(wh.table("t").filter(F.col("load_day") == D1).inputFiles())
    wh.replace_partitions("t", spark.createDataFrame([(9, D2)], "fs_key long, load_day date"),
                          "load_day", [D2], "fs_key")
    assert as_tuples(wh.table("t"), "fs_key", "load_day") == [(1, D1), (9, D2)]
    assert set(wh.table("t").filter(F.col("load_day") == D1).inputFiles()) == files_before


def test_read_line_files_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    text = [f"{i},line" for i in range(1, 3001)]
    with open(os.path.join(folder, "big.txt"), "w", newline="") as f:
        f.write("\n".join(text) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_line_files(spark, folder)
        assert df.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["raw_line"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(text)}


@pytest.mark.parametrize("lo, hi, kind, outside", [
    (-3, 17, "long", [-9, 40]), (D1, dt.date(2024, 3, 1), "date", [dt.date(2023, 1, 1), dt.date(2025, 1, 1)]),
    (ts(D1, 1), ts(D2, 5, 7), "timestamp_ntz", [ts(D1, 0), dt.datetime(2025, 1, 1, 0, 0, 0, 5)]), (4, 4, "long", [1, 9])])
def test_ranges_of_a_split_import_cover_each_row_once(spark, lo, hi, kind, outside):
    df = spark.createDataFrame([(v,) for v in [None, lo, hi, lo + (hi - lo) / 2 if kind != "long" else 8, *outside]], f"v {kind}")
    hits = [F.expr(condition).cast("int") for condition in split_ranges(lo, hi, 4, "v", "TIMESTAMP_NTZ")]
    assert {r[0] for r in df.select(sum((F.coalesce(h, F.lit(0)) for h in hits), F.lit(0))).collect()} == {1}
