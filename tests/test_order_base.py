"""The order base with its log, and what builds on it: history, feed, snapshots, clean-up, imports and checks."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.time import ntz
from ledgerloom.operators.versions import latest_versions, versions_as_of
from ledgerloom.plans import feed, history, migration, order_base, upkeep
from ledgerloom.plans import warehouse as plan
from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.streaming import orders as stream_orders
from tests.helpers import D1, D2, D3, as_tuples, money, orders, products, ts

ROWS = [(1, D1, "A", 2, "1.00", ts(D1, 9)), (2, D1, "B", 1, "5.00", ts(D1, 10)), (3, D2, "B", 4, "2.00", ts(D2, 8)),
        (1, D1, "A", 1, "1.00", ts(D1, 8)), (None, D1, "A", 1, "1.00", ts(D1, 8)), (4, D1, "A", 1, "1.00", None)]
CHANGES = [(1, D1, "A", 3, "1.00", ts(D3, 9)), (5, D3, "A", 1, "7.00", ts(D3, 10)), (2, D1, "B", 9, "5.00", ts(D1, 7)),
           (3, D2, "A", 4, None, ts(D2, 8)), (3, D2, "B", 4, "2.00", ts(D2, 8))]


class Stop(Exception):
    """Stands for a process that ends at this point."""


def _warehouse(spark, label, cls=Warehouse):
    return cls(spark, default_warehouse_root(spark, label), database=f"ob_{label}")


def test_a_day_writes_its_changes_and_not_the_base(spark):
    wh = _warehouse(spark, "log")
    plan.initial_load(wh, orders(spark, ROWS), products(spark), ts(D2, 23))
    plan.incremental_load(wh, orders(spark, CHANGES), None, D2)
    base = sorted(wh.files(order_base.BASE))
    plan.incremental_load(wh, orders(spark, CHANGES), None, D3)
    assert sorted(wh.files(order_base.BASE)) == base
    arrived = [c for c in CHANGES if c[-1] >= ts(D2, 0)]
    expected = as_tuples(latest_versions(orders(spark, ROWS + arrived)))
    assert as_tuples(order_base.current_orders(wh)) == expected == as_tuples(order_base.fold(wh))
    plan.incremental_load(wh, orders(spark, CHANGES), None, D3)
    assert as_tuples(order_base.current_orders(wh)) == expected


def test_replaced_rows_are_looked_up_in_few_parts(spark):
    wh = _warehouse(spark, "parts")
    many = spark.range(500).selectExpr("id order_id", "date'2024-01-01' order_date", "'A' product_id", "1 quantity",
                                       "cast(1 as decimal(20,2)) price", "timestamp_ntz'2024-01-01 09:00:00' last_update")
    wh.commit([order_base.write_base(wh, many)], order_base="merged")
    touched = order_base.changed_orders(wh, orders(spark, CHANGES[:1]))
    assert as_tuples(touched, "order_id") == [(1,)]
    assert len(touched.inputFiles()) < len(wh.files(order_base.BASE)) / 4


def test_a_small_slice_makes_one_file_per_bucket(spark):
    wh = _warehouse(spark, "slice")
    many = [(n, D3, "A", 1, "1.00", ts(D3, 9)) for n in range(200)]
    plan.initial_load(wh, orders(spark, ROWS), products(spark), ts(D2, 23))
    plan.backfill_days(wh, orders(spark, many), products(spark), D3, D3)
    for name in (plan.FACT, plan.SUMMARY, plan.DATAMART, plan.REPORT):
        assert len([f for f in wh.files(name) if str(D3) in f]) <= wh.buckets


def test_initial_load_and_backfill_twice_give_equal_tables(spark):
    wh, found = _warehouse(spark, "twice"), []
    for _ in range(2):
        plan.initial_load(wh, orders(spark, ROWS), products(spark), ts(D2, 23))
        fact = as_tuples(plan.backfill_days(wh, orders(spark, CHANGES), products(spark), D2, D3))
        found.append((fact, as_tuples(order_base.current_orders(wh)), as_tuples(wh.table(plan.REPORT))))
    assert found[0] == found[1] and len(found[0][0]) == 8


class StopsBeforeTotals(Warehouse):
    """A warehouse whose process ends before it writes daily totals, once."""

    stops = True

    def write_part(self, name, df, *args, **how):
        if name == plan.SNAPSHOT_SUMMARY and self.stops:
            raise Stop
        return super().write_part(name, df, *args, **how)


def test_a_stop_between_snapshot_and_totals_leaves_neither(spark):
    wh = _warehouse(spark, "snap", StopsBeforeTotals)
    dated = orders(spark, ROWS)
    wh.stops = False
    plan.resume_snapshots(wh, dated, products(spark), D1, D1)
    before = as_tuples(wh.table(plan.SNAPSHOT_FACT))
    wh.stops = True
    with pytest.raises(Stop):
        plan.snapshot_load(wh, dated, products(spark), D2)
    assert as_tuples(wh.table(plan.SNAPSHOT_FACT)) == before
    wh.stops = False
    plan.resume_snapshots(wh, dated, products(spark), D1, D3)
    plan.resume_snapshots(wh, dated, products(spark), D1, D3)
    days = [(r.load_date, r["count"]) for r in wh.table(plan.SNAPSHOT_SUMMARY).groupBy("load_date").count().orderBy("load_date").collect()]
    assert days == [(D1, 2), (D2, 2), (D3, 2)]
    fact, totals = (wh.table(t).agg(F.sum(c)).first()[0] for t, c in ((plan.SNAPSHOT_FACT, "amount"), (plan.SNAPSHOT_SUMMARY, "totalsale")))
    assert fact == totals


def test_history_takes_late_versions_in_any_order(spark):
    found = []
    for label, parts in (("h1", [ROWS, CHANGES]), ("h2", [CHANGES, ROWS, CHANGES]), ("h3", [ROWS + CHANGES])):
        wh = _warehouse(spark, label)
        for rows in parts:
            got = history.add_versions(wh, orders(spark, rows))
        found.append(as_tuples(got))
    assert found[0] == found[1] == found[2]
    ends = {(r.order_id, r.last_update): (r.valid_to, r.is_current) for r in got.collect()}
    assert ends[1, ts(D1, 8)] == (ts(D1, 9), False) and ends[2, ts(D1, 7)] == (ts(D1, 10), False) and ends[3, ts(D2, 8)] == (None, True)
    both = orders(spark, ROWS + CHANGES)
    assert as_tuples(got.where("is_current").select(*both.columns)) == as_tuples(latest_versions(both))
    assert as_tuples(history.valid_at(got, ntz(ts(D2, 8)))) == as_tuples(versions_as_of(both, ts(D2, 8)))


def test_history_of_an_order_with_too_many_versions_for_one_task(spark):
    many = spark.range(3000).selectExpr("if(id % 3 = 0, id, 7) order_id", "date'2024-01-01' order_date", "'A' product_id", "1 quantity",
                                        "cast(1 as decimal(20,2)) price", "timestamp_ntz'2024-01-01 09:00:00' + make_dt_interval(0, 0, id div 2) last_update")
    split = history.with_validity(many, rows_per_task=500, sample_fraction=1.0)
    assert as_tuples(split) == as_tuples(history.with_validity(many))


def test_feed_applied_to_the_first_base_gives_the_last(spark):
    wh = _warehouse(spark, "feed")
    start = {tuple(r) for r in latest_versions(orders(spark, ROWS)).collect()}
    for _ in range(2):
        moved = feed.feed_days(wh, orders(spark, ROWS), orders(spark, CHANGES), D1, D3)
    for _, change, *row in sorted(map(tuple, moved.collect()), key=lambda r: (r[0], r[1] == "added")):
        (start.add if change == "added" else start.remove)(tuple(row))
    assert start == {tuple(r) for r in latest_versions(orders(spark, ROWS + CHANGES)).collect()} and moved.count() == 4
    assert as_tuples(wh.table(feed.TOTALS)) == as_tuples(
        wh.table(feed.LEDGER).groupBy("order_date").agg(F.sum("adjustment").cast("decimal(36,2)").alias("total")))


def test_totals_lose_dates_without_rows(spark):
    moved = order_base.movements(orders(spark, ROWS[:3]), orders(spark, [*ROWS[:2], (3, D3, "B", 4, "2.00", ts(D3, 8))]))
    totals = stream_orders.correct_totals(stream_orders.daily_totals(orders(spark, ROWS[:3])), moved)
    assert as_tuples(totals) == [(D1, 2, money("7.00")), (D3, 1, money("8.00"))]


def test_clean_up_keeps_rows_and_leaves_fewer_files(spark):
    wh = _warehouse(spark, "clean")
    rows = ROWS + [(10 + i, D1, "A", 1, "1.00", ts(D1, i % 20)) for i in range(50)]
    plan.initial_load(wh, orders(spark, rows), products(spark), ts(D2, 23))
    plan.backfill_days(wh, orders(spark, CHANGES), products(spark), D2, D3)
    tables = (plan.FACT, plan.SUMMARY, plan.DATAMART, plan.REPORT)
    before = {t: as_tuples(wh.table(t)) for t in tables} | {"orders": as_tuples(order_base.current_orders(wh))}
    files = {t: len(wh.files(t)) for t in tables}
    done = upkeep.compact_warehouse(wh)
    assert done["removed"] and {t: as_tuples(wh.table(t)) for t in tables} | {"orders": as_tuples(wh.table(plan.BASE))} == before
    assert all(len(wh.files(t)) < files[t] for t in tables)
    assert upkeep.compact_warehouse(wh) == {"written": [], "removed": []}
    assert as_tuples(plan.backfill_days(wh, orders(spark, CHANGES), products(spark), D2, D3)) == as_tuples(wh.table(plan.FACT).drop(plan.DAY))
    again = plan.incremental_load(wh, orders(spark, CHANGES), None, D3)
    assert again.count() == 2 and as_tuples(wh.table(plan.FACT)) == before[plan.FACT]


def test_databases_are_compared_table_by_table(spark):
    for side, rows in (("before", [(1, "a"), (1, "a"), (2, None), (3, "c ")]), ("after", [(1, "a"), (2, None), (3, "c"), (4, "d")])):
        wh = _warehouse(spark, side)
        wh.replace("things", spark.createDataFrame(rows, "id int, name string"))
        wh.replace("empty", spark.createDataFrame([], "id int"))
        spark.sql(f"DROP TABLE {wh.qualified('_journal')}")
    got = migration.check_databases(spark, "ob_before", "ob_after")
    assert as_tuples(got) == [("empty", 0, 0, 0, True), ("things", 4, 2, 1, False)]
    spark.sql("DROP TABLE ob_after.things")
    with pytest.raises(ValueError, match="things"):
        migration.check_databases(spark, "ob_before", "ob_after")
