"""Jobs over order versions and upgrades against plain Python over the same small tables."""

from collections import Counter, defaultdict

import pytest

from ledgerloom.jobs import migration, orders


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _rows(spark, folder, *names):
    return [tuple(r) for n in names for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()]


def _newest(rows):
    """Distinct rows that carry the latest version time (last column) of their order (first column)."""
    last = defaultdict(list)
    for r in rows:
        if r[0] is not None and r[-1] is not None:
            last[r[0]].append(r[-1])
    return {r for r in rows if r[0] is not None and r[-1] is not None and r[-1] == max(last[r[0]])}


@pytest.mark.parametrize("job", [orders.reconcile_latest_versions, orders.merge_changes_into_base])
def test_merge_keeps_the_newest_versions(spark, folder, job):
    got = [tuple(r) for r in job(spark, folder).select("order_id", "order_date", "product_id", "quantity", "price",
                                                       "last_update").collect()]
    assert Counter(got) == Counter(_newest(_rows(spark, folder, "order_detail", "order_changes")))


def test_upgrade_misses_rows_without_an_equal_one(spark, folder):
    target = set(_rows(spark, folder, "applications_target"))
    lost = [r for r in _rows(spark, folder, "applications") if r not in target or None in r]
    assert migration.missing_rows(spark, folder).count() == len(lost)
    assert dict(migration.migration_missing_ids(spark, folder).select("id", "missing_rows").collect()) == Counter(r[0] for r in lost)
