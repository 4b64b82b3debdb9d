"""Small hand-worked cases that pin the warehouse semantics: grain before defaults, the
report's fan-out, day-slice increments, snapshots, file loads and the upgrade check."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import warehouse as plan
from ledgerloom.plans.fact import build_fact
from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse

from tests.helpers import D1, D2, D3, as_tuples, money, orders, products, ts

INITIAL_ROWS = [
    (1, D1, "A", 2, "10.00", ts(D1, 10)),
    (1, D1, "A", 2, "10.00", ts(D1, 10)),
    (2, D1, "B", 1, "5.00", ts(D1, 10)),
    (None, D1, "B", 2, "5.00", ts(D1, 12)),
    (3, D2, "Z", 3, "2.00", ts(D2, 10)),
    (4, D2, "A", None, "10.00", ts(D2, 11)),
    (5, D2, "B", 1, "5.00", None),
]
CHANGE_ROWS = [
    (2, D1, "B", 4, "5.00", ts(D3, 10)),
    (3, D2, "Z", 3, "2.00", ts(D2, 10)),
    (4, D2, "A", 9, "10.00", ts(D1, 10)),
    (6, D3, "A", 1, "10.00", ts(D3, 10)),
    (6, D3, "B", 1, "5.00", ts(D3, 10)),
    (7, D2, "A", 1, "10.00", ts(D2, 15)),
]


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, default_warehouse_root(spark, "test"),
                     database=f"t_{dt.datetime.now().strftime('%H%M%S%f')}")


def test_initial_load_fact_and_report(spark, wh):
    fact = plan.initial_load(wh, orders(spark, INITIAL_ROWS), products(spark), ts(D2, 23))
    assert as_tuples(fact, "fs_key", "order_date", "load_time", "product_key", "order_id",
                     "quantity", "price", "amount") == [
        (1, D1, ts(D1, 10), 10, 1, 2, money("10.00"), money("20.00")),
        (2, D1, ts(D1, 10), 20, 2, 1, money("5.00"), money("5.00")),
        (3, D1, ts(D1, 12), 20, 0, 2, money("5.00"), money("10.00")),
        (4, D2, ts(D2, 10), 0, 3, 3, money("2.00"), money("6.00")),
        (5, D2, ts(D2, 11), 10, 4, 0, money("10.00"), money("0.00")),
    ]
    report = wh.table(plan.REPORT)
    assert as_tuples(report, "fs_key", "totalmrpsales") == [
        (1, money("520.00")), (2, money("280.00")), (3, money("160.00")),
        (4, money("72.00")), (5, money("0.00"))]
    summary = wh.table(plan.SUMMARY).agg(F.sum("totalsale")).first()[0]
    datamart = wh.table(plan.DATAMART).agg(F.sum("mrpsales")).first()[0]
    assert summary == datamart == money("41.00")


def test_increment_replaces_one_day_and_reruns_cleanly(spark, wh):
    plan.initial_load(wh, orders(spark, INITIAL_ROWS), products(spark), ts(D2, 23))
    changes = orders(spark, CHANGE_ROWS)
    new_slice = plan.incremental_load(wh, changes, products(spark), D3)
    assert as_tuples(new_slice, "fs_key", "order_date", "product_key", "order_id", "amount") == [
        (1, D1, 20, 2, money("20.00")), (2, D3, 10, 6, money("10.00")),
        (3, D3, 20, 6, money("5.00"))]
    report = wh.table(plan.REPORT).filter(F.col("load_day") == D3)
    assert as_tuples(report, "fs_key", "totalmrpsales") == [
        (1, money("380.00")), (2, money("260.00")), (3, money("200.00"))]
    fact = wh.table(plan.FACT)
    assert fact.count() == 8
    assert fact.agg(F.sum("amount")).first()[0] == money("76.00")
    assert fact.filter(F.col("order_id") == 2).count() == 2
    base_ids = sorted(r[0] for r in plan.current_orders(wh).select("order_id").collect())
    assert base_ids == [1, 2, 3, 4, 6, 6]
    assert not wh.exists(plan.INCREMENT)
    before = as_tuples(wh.table(plan.FACT))
    plan.incremental_load(wh, changes, products(spark), D3)
    assert as_tuples(wh.table(plan.FACT)) == before


def test_empty_slice_clears_its_day(spark, wh):
    plan.initial_load(wh, orders(spark, INITIAL_ROWS), products(spark), ts(D2, 23))
    plan.incremental_load(wh, orders(spark, CHANGE_ROWS), products(spark), D2)
    days = {r[0] for r in wh.table(plan.FACT).select("load_day").distinct().collect()}
    assert D1 in days
    kept = wh.table(plan.FACT).filter(F.col("load_day") == D1).count()
    assert kept == 3


def test_snapshot_appends_and_rerun_doubles(spark, wh):
    rows = plan.snapshot_load(wh, orders(spark, INITIAL_ROWS), products(spark), D2)
    assert rows.count() == 6
    assert as_tuples(wh.table(plan.SNAPSHOT_SUMMARY)) == [
        (D1, D2, money("35.00")), (D2, D2, money("11.00"))]
    plan.snapshot_load(wh, orders(spark, INITIAL_ROWS), products(spark), D2)
    assert wh.table(plan.SNAPSHOT_FACT).count() == 12
    assert wh.table(plan.SNAPSHOT_SUMMARY).count() == 4


def test_grain_keeps_null_and_zero_apart_and_ignores_product_code(spark):
    rows = [(1, D1, "A", None, "1.00", ts(D1, 9)), (1, D1, "A", 0, "1.00", ts(D1, 9)),
            (2, D1, "Y", 1, "1.00", ts(D1, 9)), (2, D1, "Z", 1, "1.00", ts(D1, 9))]
    fact = build_fact(orders(spark, rows), products(spark))
    assert fact.filter(F.col("order_id") == 1).count() == 2
    assert fact.filter(F.col("order_id") == 2).count() == 1


def test_unknown_mode_fails_before_any_work():
    for mode in ("full", "Initial", " initial", "", None):
        with pytest.raises(ValueError):
            plan.check_mode(mode)


def test_backfill_resumes_and_reruns_cleanly(spark, wh):
    plan.initial_load(wh, orders(spark, INITIAL_ROWS), products(spark), ts(D2, 23))
    changes = orders(spark, CHANGE_ROWS)
    plan.backfill_days(wh, changes, products(spark), D2, D2)
    resumed = as_tuples(plan.backfill_days(wh, changes, products(spark), D2, D3))
    assert wh.mark(f"day {D2}") and wh.mark(f"day {D3}")
    assert as_tuples(plan.backfill_days(wh, changes, products(spark), D2, D3)) == resumed

    fresh = Warehouse(spark, default_warehouse_root(spark, "fresh"),
                      database=f"t_fresh_{dt.datetime.now().strftime('%H%M%S%f')}")
    plan.initial_load(fresh, orders(spark, INITIAL_ROWS), products(spark), ts(D2, 23))
    assert as_tuples(plan.backfill_days(fresh, changes, products(spark), D2, D3)) == resumed
    # The D2 slice is rebuilt from the merged base: order 7 (late, D2 15:00) joins it.
    d2 = wh.table(plan.FACT).filter(F.col("load_day") == D2)
    assert sorted(r["order_id"] for r in d2.collect()) == [3, 4, 7]
