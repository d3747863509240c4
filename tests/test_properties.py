"""Algebraic properties of the window totals and the lateness rule."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators import lateness as L
from meterline.operators import usage as U
from meterline.plans import aggregation
from tests.conftest import data_root
from tests.helpers import spark_rows


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=2, max_value=5), seed=st.integers(min_value=0, max_value=1000))
def test_merging_any_split_equals_the_whole(spark, parts, seed):
    events = spark.read.parquet(os.path.join(data_root(), "sf0.001", "usage_events.parquet"))
    tagged = events.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    partials = [U.aggregate_usage(tagged.where(F.col("_part") == i)) for i in range(parts)]
    merged = U.merge_aggregates(*partials)
    whole = U.aggregate_usage(events)
    assert spark_rows(merged) == spark_rows(whole)


def test_rollup_minutes_to_hours_to_days_equals_minutes_to_days(spark):
    aggs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "usage_aggregates.parquet"))
    minutes = aggs.where(F.col("window_duration") == "1 minute")
    direct = U.rollup(minutes, ("1 day",))
    hours = U.rollup(minutes, ("1 hour",))
    via_hours = U.rollup(hours, ("1 day",))
    assert spark_rows(direct) == spark_rows(via_hours)


def test_counted_plus_too_late_equals_decoded_at_each_grain(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    decoded = aggregation._decoded(spark, tables_dir)
    n = decoded.count()
    judged = L.classify(L.with_prior_max(decoded.select("seq", "received_at", "tenant_id", "event_type",
                                                        "quantity", "occurred_at")))
    counts = {(r["window_duration"], r["late"]): r["count"] for r in
              judged.groupBy("window_duration", (F.col("class") == "too_late").alias("late")).count().collect()}
    for grain in ("1 minute", "1 hour", "1 day"):
        assert counts.get((grain, False), 0) + counts.get((grain, True), 0) == n
    # A coarser grain never gives a record a worse class.
    order = {"on_time": 0, "late_update": 1, "too_late": 2}
    by_seq = {}
    for r in judged.select("seq", "window_duration", "class").collect():
        by_seq.setdefault(r["seq"], {})[r["window_duration"]] = order[r["class"]]
    for classes in by_seq.values():
        assert classes["1 minute"] >= classes["1 hour"] >= classes["1 day"]
