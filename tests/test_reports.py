"""Sketch-based and open-ended reports, checked against exact computations."""

from __future__ import annotations

import math
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.operators import ranks
from meterline.plans import aggregation, reports, tables
from tests.conftest import data_root


def test_nearest_rank_percentiles_split_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.uniform(-50, 500)) for _ in range(3000)]
    rows += [("g%d" % (i % 9), float(rng.randint(0, 40))) for i in range(400)]
    rows += [("single", 5.0)]
    df = spark.createDataFrame(rows, "grp string, v double").repartition(7)
    got = {r["grp"]: (r["p50"], r["p99"]) for r in
           ranks.nearest_rank_percentiles(df, ["grp"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        values.sort()
        n = len(values)
        assert got[g] == (values[max(1, math.ceil(0.5 * n)) - 1], values[max(1, math.ceil(0.99 * n)) - 1]), g


def test_approx_distinct_resources_within_bounds(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = {(r["tenant_id"], r["day"]): (r["resources"], r["events"])
           for r in tables.approx_distinct_resources(spark, tables_dir).collect()}
    exact = (
        spark.read.parquet(f"{tables_dir}/usage_events.parquet")
        .groupBy("tenant_id", F.to_date("occurred_at").alias("day"))
        .agg(F.count_distinct("resource_id").alias("resources"), F.count(F.lit(1)).alias("events"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est, events = got[(r["tenant_id"], r["day"])]
        assert events == r["events"]
        allowed = 1 if r["resources"] < 20 else 0.05 * r["resources"]
        assert abs(est - r["resources"]) <= allowed


def test_approx_quantiles_are_close_in_rank(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = {r["event_type"]: r for r in tables.approx_quantity_quantiles(spark, tables_dir).collect()}
    events = pq.read_table(f"{tables_dir}/usage_events.parquet", columns=["event_type", "quantity"]).to_pylist()
    by_type = {}
    for e in events:
        by_type.setdefault(e["event_type"], []).append(e["quantity"])
    for typ, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[typ]["n"] == n
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            v = got[typ][name]
            assert v in values
            target = math.ceil(p * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (typ, name)


def test_heavy_hitters_cover_every_key_over_one_percent(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = {r["key"]: r["records"] for r in aggregation.heavy_hitter_tenants(spark, tables_dir).collect()}
    keys = pq.read_table(f"{tables_dir}/event_log.parquet", columns=["key"]).column(0).to_pylist()
    n = len(keys)
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_forecast_scales_month_to_date(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    rows = reports.forecast_month_end_usage(spark, tables_dir).collect()
    assert rows
    for r in rows:
        ratio = r["days_in_month"] / r["elapsed_days"]
        assert abs(r["forecast_quantity"] - r["mtd_quantity"] * ratio) < 1e-6 * max(1.0, abs(r["forecast_quantity"]))
        assert r["forecast_cents"] == round(r["mtd_cents"] * ratio)


def test_anomalies_flag_a_made_up_spike(spark, tmp_path):
    import datetime as dt

    from meterline.sources import schemas

    start = dt.datetime(2025, 10, 1)
    rows = []
    for d in range(40):
        q = 1000.0 if d == 35 else 10.0 + (d % 3)
        day = start + dt.timedelta(days=d)
        rows.append(("t1", "api", day, day + dt.timedelta(days=1), "1 day", q, 1, day))
    root = str(tmp_path / "tables")
    spark.createDataFrame(rows, schemas.USAGE_AGGREGATES).write.parquet(f"{root}/usage_aggregates.parquet")
    flagged = reports.usage_anomalies(spark, root).collect()
    assert [(r["day"], r["direction"]) for r in flagged] == [((start + dt.timedelta(days=35)).date(), "spike")]


def test_meter_to_invoice_totals_add_up(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    inv = reports.meter_to_invoice(spark, tables_dir).collect()
    tenants = pq.read_table(f"{tables_dir}/tenants.parquet", columns=["id"]).column(0).to_pylist()
    assert sorted(r["tenant_id"] for r in inv) == sorted(tenants)
    for r in inv:
        assert r["total_cents"] == sum(l["total_cents"] for l in (r["line_items"] or []))
