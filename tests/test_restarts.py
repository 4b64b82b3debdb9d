"""A load that stops anywhere leaves the old tables or, once committed, is finished on restart."""

import pytest
from ledgerloom.plans import order_base
from ledgerloom.plans import warehouse as plan
from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.streaming import orders as stream_orders

from tests.helpers import D1, D2, D3, as_tuples, orders, products, ts

ROWS = [(1, D1, "A", 2, "1.00", ts(D1, 9)), (2, D1, "B", 1, "5.00", ts(D1, 10)), (3, D2, "B", 4, "2.00", ts(D2, 8))]
CHANGES = [(1, D1, "A", 3, "1.00", ts(D3, 9)), (4, D3, "A", 1, "7.00", ts(D3, 10))]
TABLES = (plan.PRODUCTS, plan.BASE, plan.FACT, plan.SUMMARY, plan.DATAMART, plan.REPORT)


class Stop(Exception):
    """Stands for a process that ends at this point."""


def _loaded(spark, label):
    root = default_warehouse_root(spark, label)
    wh = Warehouse(spark, root, database=f"r_{label}")
    plan.initial_load(wh, orders(spark, ROWS), products(spark), ts(D2, 23))
    return wh, root


def _contents(wh):
    return {t: as_tuples(wh.table(t)) for t in TABLES} | {"current": as_tuples(order_base.current_orders(wh))}


@pytest.mark.parametrize("step", [0, 2, 4])
def test_increment_stopped_between_switches_is_finished_on_restart(spark, monkeypatch, step):
    whole, _ = _loaded(spark, f"whole{step}")
    plan.incremental_load(whole, orders(spark, CHANGES), products(spark), D3)
    wh, root = _loaded(spark, f"cut{step}")
    done, apply = [], Warehouse._apply

    def stop_at(self, switch):
        if len(done) == step:
            raise Stop
        done.append(switch)
        apply(self, switch)

    monkeypatch.setattr(Warehouse, "_apply", stop_at)
    with pytest.raises(Stop):
        plan.incremental_load(wh, orders(spark, CHANGES), products(spark), D3)
    monkeypatch.setattr(Warehouse, "_apply", apply)
    again = Warehouse(spark, root, database=f"r_cut{step}")
    assert _contents(again) == _contents(whole)
    assert again.mark(f"day {D3}") == "loaded"


def test_increment_stopped_before_its_commit_changes_nothing(spark, monkeypatch):
    wh, root = _loaded(spark, "early")
    before, commit = _contents(wh), Warehouse.commit

    def stop(self, switches, **marks):
        if marks:
            raise Stop
        commit(self, switches, **marks)

    monkeypatch.setattr(Warehouse, "commit", stop)
    with pytest.raises(Stop):
        plan.incremental_load(wh, orders(spark, CHANGES), products(spark), D3)
    monkeypatch.setattr(Warehouse, "commit", commit)
    assert _contents(Warehouse(spark, root, database="r_early")) == before


def test_day_without_rows_loses_its_partition_and_keys_still_group(spark):
    wh, _ = _loaded(spark, "empty")
    plan.delete_day(wh, plan.FACT, D1)
    assert as_tuples(wh.table(plan.FACT).groupBy("fs_key").count()) == [(3, 1)]


def test_daily_slices_do_not_depend_on_how_changes_are_cut(spark):
    found = []
    for cuts in ([CHANGES + [(1, D1, "A", 9, "1.00", ts(D3, 8))]], [CHANGES, [(1, D1, "A", 9, "1.00", ts(D3, 8))]]):
        wh, _ = _loaded(spark, f"days{len(cuts)}")
        for number, rows in enumerate(cuts):
            changes = orders(spark, rows)
            wh.commit([order_base.log_changes(wh, changes, number),
                       *stream_orders.rebuild_days(wh, wh.table(plan.PRODUCTS), [D3], changes, number)])
        found.append(as_tuples(wh.table(plan.FACT)))
        merged = as_tuples(order_base.current_orders(wh))
        assert as_tuples(order_base.fold(wh)) == merged == as_tuples(order_base.current_orders(wh))
    assert found[0] == found[1] and len(found[0]) == 5
