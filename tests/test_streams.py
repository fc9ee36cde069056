"""Streaming order counts: a later version that moves an order to another day moves its count."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leaselens.session import work_dir
from leaselens.sinks.keyed import KeyedTable
from leaselens.sinks.reports import read_daily, upsert_daily
from leaselens.streaming import order_counts
from leaselens.streaming.order_counts import read_counts, run_order_counts
from leaselens.streaming.order_state import read_state
from tests.builders import frame


def _write_file(spark, rows, folder, name):
    staging = f"{folder}-staging-{name}"
    frame(spark, "rental_orders", rows).coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def test_moved_order_leaves_its_old_day(spark):
    base = work_dir(spark, "stream-test")
    source = f"{base}/source"
    os.makedirs(source)
    first = {"id": 1, "order_number": "A1", "user_id": 7, "merchant_id": 3, "merchant_name": "m",
             "order_type": "JD_ORDER", "status": 1,
             "create_time": dt.datetime(2025, 1, 1, 10), "update_time": dt.datetime(2025, 1, 1, 10)}
    other = dict(first, id=2, order_number="A2")
    moved = dict(first, status=2, create_time=dt.datetime(2025, 1, 2, 9), update_time=dt.datetime(2025, 1, 2, 9))
    _write_file(spark, [first, other], source, "v1")
    _write_file(spark, [moved], source, "v2")
    run_order_counts(spark, source, f"{base}/state", f"{base}/counts", f"{base}/checkpoint")
    rows = sorted((r["order_date"], r["channel"], r["orders"], r["shipped"])
                  for r in read_counts(spark, f"{base}/counts").collect())
    assert rows == [(dt.date(2025, 1, 1), "京东渠道", 1, 0), (dt.date(2025, 1, 2), "京东渠道", 1, 1)]


def test_day_left_empty_reads_as_absent(spark):
    base = work_dir(spark, "stream-test")
    source = f"{base}/source"
    os.makedirs(source)
    first = {"id": 5, "order_number": "B5", "user_id": 7, "merchant_id": 3, "merchant_name": "m",
             "order_type": "JD_ORDER", "status": 1,
             "create_time": dt.datetime(2025, 3, 1, 10), "update_time": dt.datetime(2025, 3, 1, 10)}
    moved = dict(first, create_time=dt.datetime(2025, 3, 4, 9), update_time=dt.datetime(2025, 3, 4, 9))
    _write_file(spark, [first], source, "v1")
    _write_file(spark, [moved], source, "v2")
    run_order_counts(spark, source, f"{base}/state", f"{base}/counts", f"{base}/checkpoint")
    rows = [(r["order_date"], r["orders"]) for r in read_counts(spark, f"{base}/counts").collect()]
    assert rows == [(dt.date(2025, 3, 4), 1)]


def test_waiting_files_rewrite_the_table_once(spark):
    base = work_dir(spark, "stream-test")
    source, state = f"{base}/source", f"{base}/state"
    os.makedirs(source)
    order = {"order_number": "C", "user_id": 7, "merchant_id": 3, "merchant_name": "m", "order_type": "JD_ORDER", "status": 1,
             "create_time": dt.datetime(2025, 1, 1, 10), "update_time": dt.datetime(2025, 1, 1, 10)}
    newer = {"status": 2, "update_time": dt.datetime(2025, 1, 2, 10)}

    def merged():
        run_order_counts(spark, source, state, f"{base}/counts", f"{base}/checkpoint")
        return len(glob.glob(f"{state}/versions/version=*")), [tuple(r)[2:] for r in read_counts(spark, f"{base}/counts").collect()]

    # The newer version of order 1 lies in an earlier file than the older one.
    for name, rows in {"v1": [order | newer | {"id": 1}], "v2": [order | {"id": 1}, order | {"id": 2}], "v3": [order | {"id": 3}]}.items():
        _write_file(spark, rows, source, name)
    assert merged() == (1, [(3, 1)])
    _write_file(spark, [order | newer | {"id": 2}], source, "v4")
    assert merged() == (2, [(3, 2)])


@pytest.mark.parametrize("stored", [False, True])
def test_stop_between_state_and_counts(spark, monkeypatch, stored):
    base = work_dir(spark, "stream-test")
    source = f"{base}/source"
    os.makedirs(source)
    first = {"id": 5, "order_number": "B5", "user_id": 7, "merchant_id": 3, "merchant_name": "m",
             "order_type": "JD_ORDER", "status": 1,
             "create_time": dt.datetime(2025, 3, 1, 10), "update_time": dt.datetime(2025, 3, 1, 10)}
    moved = dict(first, status=2, create_time=dt.datetime(2025, 3, 4, 9), update_time=dt.datetime(2025, 3, 4, 9))
    paths = f"{base}/state", f"{base}/counts", f"{base}/checkpoint"
    _write_file(spark, [first], source, "v1")
    run_order_counts(spark, source, *paths)
    _write_file(spark, [moved], source, "v2")
    store = order_counts.store_changes

    def stopped(*args):
        if stored:
            store(*args)
        raise RuntimeError("stopped before the batch was complete")

    with monkeypatch.context() as patch:
        patch.setattr(order_counts, "store_changes", stopped)
        with pytest.raises(StreamingQueryException):
            run_order_counts(spark, source, *paths)
    run_order_counts(spark, source, *paths)
    assert [tuple(r) for r in read_counts(spark, paths[1]).collect()] == [(dt.date(2025, 3, 4), "京东渠道", 1, 1)]
    assert [(r["id"], r["status"]) for r in read_state(spark, paths[0]).collect()] == [(5, 2)]


def test_unfinished_refresh_changes_no_date(spark):
    path = work_dir(spark, "report-test")
    days = [dt.date(2025, 3, d) for d in (1, 2, 3)]

    def report(count, dates):
        return lambda first, last: spark.createDataFrame([(d, count) for d in dates], "order_date date, orders long")

    def rows():
        return sorted(tuple(r) for r in read_daily(spark, path).select("order_date", "orders").collect())

    upsert_daily(spark, report(1, days), path, days[2], 3)
    # The rows of a later refresh that was stopped before its last step.
    report(9, days)(None, None).write.parquet(f"{path}/rows/refresh=99990101T000000.0-stopped")
    assert rows() == [(d, 1) for d in days]
    # A refresh replaces the dates it covers, also by nothing, and no others.
    upsert_daily(spark, report(2, days[2:]), path, days[2], 2)
    assert rows() == [(days[0], 1), (days[2], 2)]


def test_one_stored_row_per_key(spark):
    table = KeyedTable(spark, work_dir(spark, "keyed-test"), ["id"], buckets=4)
    newest = lambda rows: rows.groupBy("id").agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at"))
    rows = lambda *values: spark.createDataFrame(values, "id long, value string, at int")
    assert table.read() is None
    table.merge(rows(*((i, "a", 1) for i in range(20))), 0, newest)
    first = table.folders()
    table.merge(rows((3, "late", 0), (4, "b", 2)), 1, newest)
    table.merge(rows((3, "ignored", 9)), 1, newest)
    stored = {r.id: r.value for r in table.read().collect()}
    assert stored == {i: "b" if i == 4 else "a" for i in range(20)} and table.read().count() == 20
    assert 2 <= sum(table.folders()[b] == folder for b, folder in first.items()) < 4
    # Version 0 can still be read next to version 1, but not once version 2 has replaced what it holds.
    assert table.folders(0) == first
    table.merge(rows((4, "c", 3)), 2, newest)
    assert {r.id: r.value for r in table.read().collect()}[4] == "c"
