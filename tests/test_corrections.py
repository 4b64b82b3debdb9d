"""Corrections give the tables that a load without the fault, the delay or the deleted orders would have given."""

import pytest
from ledgerloom.plans import  migration, order_base
from ledgerloom.plans import warehouse as plan
from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse
from tests.helpers import D1, D2, D3, apps, as_tuples, money, orders, products, ts

ROWS = [(1, D1, "A", 2, "1.00", ts(D1, 9)), (2, D1, "B", 1, "5.00", ts(D1, 10)), (3, D1, "B", 4, "2.00", ts(D1, 8)),
        (3, D1, "B", 4, "2.00", ts(D1, 8)), (None, D1, "A", 1, "1.00", ts(D1, 8)), (4, D1, "A", 1, "1.00", None),
        (0, D1, "A", 8, "1.00", ts(D1, 7))]
CHANGES = [(1, D1, "A", 3, "1.00", ts(D2, 9)), (2, D1, "B", 7, "5.00", ts(D2, 9)), (5, D2, "A", 1, "7.00", ts(D2, 10)),
           (2, D1, "B", 9, "5.00", ts(D3, 7)), (6, D3, "A", 1, "3.00", ts(D3, 8)), (3, D1, "A", 5, "2.00", ts(D1, 12))]
LAYERS = (plan.FACT, plan.SUMMARY, plan.DATAMART, plan.REPORT)


class Stop(Exception):
    """Stands for a process that ends at this point."""


class StopsAtReport(Warehouse):
    stops = False

    def write_partitions(self, name, *args, **how):
        if name == plan.REPORT and self.stops:
            raise Stop
        return super().write_partitions(name, *args, **how)


def _loaded(spark, label, changes=None, rows=ROWS):
    wh = StopsAtReport(spark, default_warehouse_root(spark, label), database=f"co_{label}")
    plan.initial_load(wh, orders(spark, rows), products(spark), ts(D1, 23))
    if changes:
        plan.backfill_days(wh, orders(spark, changes), products(spark), D2, D3)
    return wh


def _state(wh):
    return {t: as_tuples(wh.table(t)) for t in LAYERS} | {"orders": as_tuples(order_base.current_orders(wh))}


def test_lost_rows_come_back_once(spark):
    t = ts(D1, 9)
    before = apps(spark, [(1, "a", "x", t, "p"), (2, "a", "x", t, "p"), (2, "a", "x", t, "p"), (None, "a", None, t, "p"), (None, "b", None, t, "p")])
    after = [(1, "b", "x", t, "p"), (None, "a", None, t, "p"), (3, "a", "x", t, "p"), (3, "a", "x", t, "p")]
    wh = Warehouse(spark, default_warehouse_root(spark, "lost"), database="co_lost")
    wh.append("apps", apps(spark, after))
    expected = as_tuples(apps(spark, [*after, (2, "a", "x", t, "p"), (2, "a", "x", t, "p"), (None, "b", None, t, "p")]))
    for _ in range(2):
        assert as_tuples(migration.restore_lost_rows(wh, before, "apps")) == expected


def test_restated_totals_and_balance(spark):
    wh = _loaded(spark, "restated")
    first = plan.snapshot_load(wh, orders(spark, ROWS[:2]), products(spark), D2)
    second = plan.snapshot_load(wh, orders(spark, [ROWS[1], (1, D2, "A", 3, "1.00", ts(D2, 9))]), products(spark), D3)
    assert as_tuples(plan.restated_totals(first, second)) == [(D1, money("7.00"), money("5.00"), money("-2.00")), (D2, None, money("3.00"), money("3.00"))]
    assert as_tuples(plan.snapshot_balance(wh, D1, D3)) == [(D1, 0, money("0.00"), 0, money("0.00")), (D2, 2, money("7.00"), 1, money("7.00")),
                                                            (D3, 2, money("8.00"), 2, money("8.00"))]
