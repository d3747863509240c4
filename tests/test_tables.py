"""Upserts, appends and layout of the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterline.functions import windows as W
from meterline.plans import aggregation
from meterline.sources import schemas, sinks

D = dt.datetime(2024, 1, 1)


def agg_rows(spark, rows):
    return sinks.with_day(spark.createDataFrame(rows, schemas.USAGE_AGGREGATES))


def test_upsert_replaces_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "aggregates")
    stored = agg_rows(spark, [
        ("t1", "api", D, D + dt.timedelta(hours=1), "1 hour", 3.0, 2, D),
        ("t1", "api", D, D + dt.timedelta(days=1), "1 day", 5.0, 4, D),
        ("t1", "api", D + dt.timedelta(days=3), D + dt.timedelta(days=3, hours=1), "1 hour", 1.0, 1, D),
    ])
    sinks.write_partitioned(stored, table, sinks.AGGREGATE_PARTITIONS, ["tenant_id"])
    new = agg_rows(spark, [("t1", "api", D, D + dt.timedelta(hours=1), "1 hour", 7.0, 3, D + dt.timedelta(days=9))])
    sinks.upsert(spark, table, new, sinks.AGGREGATE_KEY, sinks.AGGREGATE_PARTITIONS)
    first = {(r["window_duration"], r["window_start"]): (r["total_quantity"], r["event_count"])
             for r in spark.read.parquet(table).collect()}
    assert first == {
        ("1 hour", D): (7.0, 3),
        ("1 day", D): (5.0, 4),
        ("1 hour", D + dt.timedelta(days=3)): (1.0, 1),
    }
    sinks.upsert(spark, table, new, sinks.AGGREGATE_KEY, sinks.AGGREGATE_PARTITIONS)
    again = {(r["window_duration"], r["window_start"]): (r["total_quantity"], r["event_count"])
             for r in spark.read.parquet(table).collect()}
    assert again == first


def test_upsert_retry_from_staging(spark, tmp_path):
    table = str(tmp_path / "aggregates")
    stored = agg_rows(spark, [("t1", "api", D, D + dt.timedelta(hours=1), "1 hour", 3.0, 2, D)])
    sinks.write_partitioned(stored, table, sinks.AGGREGATE_PARTITIONS, ["tenant_id"])
    new = agg_rows(spark, [("t2", "api", D, D + dt.timedelta(hours=1), "1 hour", 1.0, 1, D)])
    sinks.upsert(spark, table, new, sinks.AGGREGATE_KEY, sinks.AGGREGATE_PARTITIONS, batch_id="b1")
    # Running the same batch again (as after a failure) reuses its staged rows.
    sinks.upsert(spark, table, new, sinks.AGGREGATE_KEY, sinks.AGGREGATE_PARTITIONS, batch_id="b1")
    assert sorted(r["tenant_id"] for r in spark.read.parquet(table).collect()) == ["t1", "t2"]


def test_write_partitioned_round_trip(spark, tmp_path):
    rows = [("t%d" % (i % 5), "api", D + dt.timedelta(hours=i), D + dt.timedelta(hours=i + 1), "1 hour", float(i), 1, D)
            for i in range(60)]
    df = agg_rows(spark, rows)
    sinks.write_partitioned(df, str(tmp_path / "layout"), sinks.AGGREGATE_PARTITIONS, ["tenant_id", "window_start"])
    back = spark.read.parquet(str(tmp_path / "layout")).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_large_quantities_leave_other_totals_exact(spark):
    rows = [("a", 0.1)] * 10 + [("b", 1e30), ("b", 1.0), ("c", -2.5), ("d", None)]
    frame = spark.createDataFrame(rows, "k string, quantity double")
    got = {r["k"]: r["total"] for r in frame.groupBy("k").agg(W.exact_sum(F.col("quantity")).alias("total")).collect()}
    assert got == {"a": 1.0, "b": 1e30, "c": -2.5, "d": None}


def test_appending_twice_stores_events_once(spark, tables_small, tmp_path):
    first = aggregation.append_usage_events(spark, tables_small, out_dir=str(tmp_path)).count()
    again = aggregation.append_usage_events(spark, tables_small, out_dir=str(tmp_path))
    assert again.count() == first == again.select("tenant_id", "event_id").distinct().count()
