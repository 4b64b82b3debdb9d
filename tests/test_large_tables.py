"""Large tables take more tasks and no more shuffles than they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom import session
from ledgerloom.jobs import loads, sales
from ledgerloom.plans import history, order_base
from ledgerloom.plans import warehouse as plan
from ledgerloom.plans.fact import snapshot_rows
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.tables import read_orders, read_products


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> list[str]:
    """The shuffles of a plan, first those nearest to its result."""
    return re.findall(r"Exchange (\w+\(.*?, \d+\))", _plan(df))


def _tasks(exchange: str) -> int:
    return int(exchange.rpartition(", ")[2].rstrip(")"))


class Noted(Warehouse):
    """Keeps the rows that each table was written from."""

    def __init__(self, *args):
        self.rows = {}
        super().__init__(*args)

    def write(self, name, df, *args, **how):
        self.rows[name] = df
        return super().write(name, df, *args, **how)


@pytest.fixture
def small_tasks(monkeypatch, spark):
    """Few rows a task, so that a small table counts as a large one; gives the tasks that it must at least take."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    return session.shuffle_width(spark) + 1


@pytest.fixture
def noted(spark, tmp_path):
    return Noted(spark, str(tmp_path), f"noted_{tmp_path.name.replace('-', '_')}")


def test_datamart_takes_one_wide_shuffle_after_the_keys(spark, data_dir, small_tasks):
    found = _exchanges(sales.build_datamart_layer(spark, f"{data_dir}/sf0.001"))
    assert found[0].startswith("rangepartitioning(load_time") and _tasks(found[0]) >= small_tasks


def test_report_counts_orders_per_date_without_shuffling_the_summary(spark, data_dir, small_tasks):
    report = _plan(sales.build_report_layer(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"hashpartitioning\(order_date", report)
    assert any(_tasks(e) >= small_tasks for e in re.findall(r"rangepartitioning\(load_time.*?, \d+\)", report))


@pytest.mark.parametrize("load", [loads.initial_load, lambda *a, warehouse: loads.warehouse_load_dispatch(*a, "initial", warehouse=warehouse)],
                         ids=["initial_load", "dispatch"])
def test_initial_load_spreads_large_tables_over_more_tasks(spark, data_dir, small_tasks, noted, load, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 300)
    load(spark, f"{data_dir}/sf0.001", warehouse=noted)
    assert all(_tasks(_exchanges(noted.rows[name])[0]) >= small_tasks for name in (plan.FACT, plan.DATAMART, plan.REPORT))


def test_first_increment_merges_the_base_with_one_shuffle(spark, data_dir, noted):
    plan.stage_orders(noted, read_orders(spark, f"{data_dir}/sf0.001"))
    order_base.fold(noted)
    assert len(_exchanges(noted.rows[order_base.BASE])) == 1


def test_snapshot_orders_are_compared_before_they_are_repeated_per_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    days = F.explode(F.sequence("order_date", F.date_add("order_date", 6)))
    found = _plan(snapshot_rows(read_orders(spark, folder), read_products(spark, folder), days))
    assert found.index("Generate") < found.index("Exchange")


def test_history_takes_one_shuffle(spark, data_dir):
    assert len(_exchanges(history.with_validity(read_orders(spark, f"{data_dir}/sf0.001")))) == 1
