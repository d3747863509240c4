"""Settled accounts, adjusted invoices, recovered events and arrival peaks on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from meterline.operators import accounts
from meterline.plans import aggregation
from meterline.sources import schemas


def at(month, day=1, hour=0, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


def store(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_overpaid_money_fills_the_oldest_gaps_first(spark):
    rows = [
        ("a", at(1), 100, 0), ("a", at(2), 50, 120), ("a", at(3), 80, 0), ("a", at(4), 0, 60),  # 130 spare for 180
        ("b", at(1), 10, 0), ("b", at(2), 0, 500), ("b", at(3), 5, 40),                          # only the first gives
        ("c", at(1), 0, -20),                                                                    # a refund of nothing is owed
    ]
    periods = spark.createDataFrame(rows, "tenant_id string, period_start timestamp, due_cents long, received_cents long")
    got = {(r.tenant_id, r.period_start.month): (r.moved_cents, r.balance_cents) for r in accounts.settle(periods).collect()}
    assert got == {
        ("a", 1): (100, 0), ("a", 2): (-70, 0), ("a", 3): (30, 50), ("a", 4): (-60, 0),
        ("b", 1): (10, 0), ("b", 2): (-10, -490), ("b", 3): (0, -35), ("c", 1): (0, 20),
    }


def test_peak_may_start_at_any_instant(spark, tmp_path):
    times = [at(10, 1, 9), at(10, 1, 9, 50), at(10, 1, 10), at(10, 1, 10, 10), at(10, 1, 10, 10), at(10, 1, 10, 50)]
    root = store(spark, tmp_path, event_log=[(i, 0, "a", "", t) for i, t in enumerate(times)] + [(9, 0, "b", None, at(10))])
    peaks = lambda **span: {r.tenant_id: tuple(r)[1:] for r in aggregation.peak_arrival_rate(spark, root, **span).collect()}
    # The record at 10:50 comes just as the hour from 9:50 ends.
    assert peaks() == {"a": (6, 4, at(10, 1, 9, 50)), "b": (1, 1, at(10))}
    assert peaks(span="2 hours")["a"] == (6, 6, at(10, 1, 9))
