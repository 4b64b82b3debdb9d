"""Streaming jobs end with the same rows as the batch jobs, across restarts and replays."""

import glob
import os
import tempfile
from ledgerloom.operators.versions import reconcile
from ledgerloom.schemas import LINE_SCHEMA, ORDER_SCHEMA
from ledgerloom.session import default_warehouse_root
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.streaming import orders as stream_orders
from ledgerloom.streaming.common import file_stream

from tests.helpers import D1, D2, D3, orders, ts

# Made-up order files for these tests; some lines are deliberately broken.
FILES = {
    "a.txt": ["1,2024-01-01,A,2,10.00,2024-01-01 10:00:00", "2,2024-01-01,B,1,5.00,2024-01-01 10:00:00",
              "bad line", "1,2024-01-01,A,2,10.00,2024-01-01 10:00:00"],
    "b.txt": ["1,2024-01-01,A,1,10.00,2024-01-01 10:00:00", ",2024-01-01,C,1,1.00,2024-01-01 10:00:00",
              "3,2024-13-01,A,1,1.00,2024-01-01 10:00:00"],
    "c.txt": ["2,2024-01-01,B,1,5.00,2024-01-01 10:00:00", "4,2024-01-02,D,3,2.50,2024-01-02 09:00:00"],
}


def _lines(spark, names):
    rows = [(n, i + 1, line) for n in names for i, line in enumerate(FILES[n])]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _land(spark, df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def _wh(spark, label):
    return Warehouse(spark, default_warehouse_root(spark, label), database=f"s_{label}_{os.getpid()}")


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_order_upsert_equals_one_merge(spark):
    landing, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    wh = _wh(spark, "upsert")
    base = orders(spark, [(1, D1, "A", 1, "1.00", ts(D1, 9)), (2, D1, "B", 1, "1.00", ts(D1, 9)),
                          (None, D1, "B", 1, "1.00", ts(D1, 9))])
    batches = [[(1, D1, "A", 2, "1.00", ts(D2, 9))], [(1, D1, "A", 3, "1.00", ts(D1, 8)),
                                                      (3, D3, "C", 1, "2.00", ts(D3, 9))],
               [(2, D1, "B", 7, "1.00", ts(D1, 9))]]
    for rows in batches:
        _land(spark, orders(spark, rows), landing)
    stream = file_stream(spark, landing, ORDER_SCHEMA, max_files_per_trigger=1)
    stream_orders.upsert_orders(wh, base, stream, ckpt)
    _drop_last_commit(ckpt)
    got = stream_orders.upsert_orders(
        wh, base, file_stream(spark, landing, ORDER_SCHEMA, max_files_per_trigger=1), ckpt)
    changes = orders(spark, [r for rows in batches for r in rows])
    assert sorted(got.collect(), key=repr) == sorted(reconcile(base, changes).collect(), key=repr)
