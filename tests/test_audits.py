"""The delivery audit and forecast accuracy, compared with plain counts."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from meterline.plans import reports
from meterline.sources import schemas
from meterline.sources.tables import  read_table


def test_forecast_accuracy(spark, tmp_path):
    at = lambda month, day, hour=0: dt.datetime(2025, month, day, hour)
    write = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    usage = lambda tenant, kind, day, q: (tenant, kind, at(11, day), at(11, day + 1), "1 day", q, 1, at(12, 1))
    write("usage_aggregates", [usage("a", "api", 1, 10.0), usage("a", "api", 20, 50.0), usage("a", "disk", 25, 4.0), usage("b", "api", 1, 1.0)])
    write("tenants", [(t, t, 1, None) for t in "abc"])
    plan = '{"type":"per_request","unit_price_cents":2}'
    write("pricing_plans", [("a", "api", plan, at(1, 1)), ("b", "api", plan, at(1, 1))])
    lines = lambda **cents: json.dumps([{"description": k, "total_cents": c} for k, c in cents.items()])
    invoice = lambda tenant, text, day, status=" Finalized", end=at(12, 1): (tenant, at(11, 1), end, 0, text, status, at(12, day))
    write("invoices", [
        invoice("a", lines(api=1), 2), invoice("a", lines(api=100, fee=7), 3), invoice("a", lines(api=5), 4, "void"),
        invoice("b", '[{"description": 1, "total_cents": 1}]', 2), invoice("c", lines(api=3), 2, end=at(11, 30)),
    ])
    got = {r.event_type: tuple(r)[2:] for r in reports.usage_forecast_accuracy(spark, str(tmp_path), month=at(11, 9), forecast_at=at(11, 11)).collect()}
    # Ten days of thirty had passed, with 10 requests at 2 cents.
    assert got == {
        "api": (30.0, 60.0, -30.0, 60, 100, -40), "disk": (0.0, 4.0, -4.0, 0, 0, 0), "fee": (0.0, 0.0, 0.0, 0, 7, -7),
    }
