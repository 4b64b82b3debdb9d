"""Properties checked against brute force on small rows built here, odd rows included."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators.joins import lookup_join, repeat_rows
from ledgerloom.operators.keys import assign_gapless_keys
from ledgerloom.operators.versions import reconcile

from tests.helpers import D1, D2, orders, ts


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_gapless_keys_follow_total_order(spark, partitions):
    rng = random.Random(partitions)
    rows = list({(rng.choice([None, 1, 2, 3]), rng.randint(0, 50), rng.choice(["a", "b", None]))
                 for _ in range(400)})
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, v int, s string").repartition(5)
    order = [F.col(c).asc_nulls_first() for c in ("g", "v", "s")]
    got = assign_gapless_keys(df, order, "k", partitions=partitions).collect()

    def sort_key(r):
        return tuple((x is not None, x) for x in r)
    expected = {r: i + 1 for i, r in enumerate(sorted(rows, key=sort_key))}
    assert {(r["g"], r["v"], r["s"]): r["k"] for r in got} == expected


def test_gapless_keys_restart_per_group(spark):
    rows = [(g, v) for g in (1, 2, 3) for v in range(g * 40)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(4)
    got = assign_gapless_keys(df, [F.col("v").asc()], "k", partitions=5, group_by=["g"]).collect()
    assert {(r["g"], r["v"]): r["k"] for r in got} == {(g, v): v + 1 for g, v in rows}


def test_reconcile_is_symmetric_and_idempotent(spark):
    base = orders(spark, [(1, D1, "A", 1, "1.00", ts(D1, 9)), (1, D1, "A", 1, "1.00", ts(D1, 9)),
                          (2, D1, "B", 1, "1.00", ts(D1, 9)), (None, D1, "B", 1, "1.00", ts(D1, 9)),
                          (3, D1, "C", 1, "1.00", None)])
    changes = orders(spark, [(1, D1, "A", 2, "1.00", ts(D2, 9)), (2, D1, "B", 5, "1.00", ts(D1, 9)),
                             (2, D1, "B", 1, "1.00", ts(D1, 8))])
    merged = reconcile(base, changes)
    rows = Counter(merged.collect())
    assert rows == Counter(reconcile(changes, base).collect())
    assert rows == Counter(reconcile(merged, changes).collect())
    assert sorted((r.order_id, r.quantity) for r in rows) == [(1, 2), (2, 1), (2, 5)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_hot_key_path_is_exact(spark, how):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(["hot"] * 60 + ["a", "b", None] * 5)],
                                 "k string, i int")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), ("z", 4)], "k string, r int")
    plain = Counter(left.join(right, "k", how).collect())
    split = lookup_join(left, right, ["k"], how, size_check="count", max_broadcast_rows=1,
                        rows_per_task=10)
    assert Counter(split.select(*left.join(right, "k", how).columns).collect()) == plain


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("x", 7), ("y", 0), ("z", 1)], "v string, n long")
    got = Counter(r["v"] for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == Counter({"x": 7, "z": 1})


def test_jobs_run_on_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    from ledgerloom.jobs import files, migration, orders as order_jobs, sales
    for job in (order_jobs.reconcile_latest_versions, sales.build_report_layer,
                files.load_outcome_counts, migration.check_migration):
        assert job(spark, odd).count() >= 0
    counts = {r["outcome"]: r["lines"] for r in files.load_outcome_counts(spark, odd).collect()}
    total = spark.read.parquet(f"{odd}/order_file_lines.parquet").count()
    assert sum(counts.values()) == total


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_range_split_read_keeps_every_row(spark, parts):
    from ledgerloom.sources.jdbc import read_in_ranges
    rows = [(i, None if i % 7 == 0 else ts(D1, i % 24)) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, lu timestamp_ntz")
    assert sorted(read_in_ranges(df, "lu", parts).collect()) == sorted(df.collect())


def test_latest_versions_with_a_hot_key(spark):
    from ledgerloom.operators.versions import latest_versions
    rows = [(1, D1, "A", q, "1.00", ts(D1, q % 5)) for q in range(300)] + \
           [(1, D1, "A", 4, "1.00", ts(D1, 4))] + \
           [(k, D2, "B", 1, "1.00", ts(D2, k % 3)) for k in range(2, 40)]
    df = orders(spark, rows)
    from ledgerloom.operators.joins import sampled_hot_keys
    assert sampled_hot_keys(df, ["order_id"], rows_per_task=50, fraction=1.0).collect() == [(1,)]
    split = latest_versions(df, rows_per_task=50, sample_fraction=1.0)
    plain = latest_versions(df, rows_per_task=10 ** 9)
    assert Counter(split.collect()) == Counter(plain.collect())
    assert split.filter(F.col("order_id") == 1).count() == 60
