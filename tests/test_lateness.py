"""The watermark rule for late records and its cross-batch carry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterline.operators import lateness as L
from meterline.operators import usage as U

DAY = dt.datetime(2024, 1, 1)


def events(spark, spec):
    rows = []
    for i, (mm, ss, q) in enumerate(spec):
        rows.append((i + 1, DAY + dt.timedelta(hours=1, seconds=i), "t1", "api", float(q), DAY + dt.timedelta(minutes=mm, seconds=ss)))
    return spark.createDataFrame(
        rows, "seq long, received_at timestamp, tenant_id string, event_type string, quantity double, occurred_at timestamp"
    )


# One record per arrival; event times as (minute, second) after midnight.
SEQUENCE = [(0, 10, 1), (6, 29, 1), (0, 20, 2), (0, 25, 4), (6, 30, 1), (0, 30, 8), (0, 40, 16)]


def test_classes_at_minute_grain(spark):
    judged = L.classify(L.with_prior_max(events(spark, SEQUENCE)))
    minute = judged.where(F.col("window_duration") == "1 minute").orderBy("seq").collect()
    assert [r["class"] for r in minute] == [
        "on_time", "on_time", "late_update", "late_update", "on_time", "too_late", "too_late"
    ]


def test_counted_totals(spark):
    judged = L.classify(L.with_prior_max(events(spark, SEQUENCE)))
    counted = judged.where(F.col("class") != "too_late")
    totals = {
        (r["window_duration"], r["window_start"]): r["total_quantity"]
        for r in counted.groupBy("window_duration", "window_start").agg(F.sum("quantity").alias("total_quantity")).collect()
    }
    assert totals[("1 minute", DAY)] == 7
    assert totals[("1 hour", DAY)] == 33


def test_carry_matches_one_pass(spark):
    df = events(spark, SEQUENCE)
    whole = {r["seq"]: r["watermark_at"] for r in L.with_prior_max(df).collect()}
    first = df.where("seq <= 3")
    carry = first.agg(F.max("occurred_at")).first()[0]
    second = L.with_prior_max(df.where("seq > 3"), carry=F.lit(carry))
    split = {r["seq"]: r["watermark_at"] for r in L.with_prior_max(first).collect()}
    split.update({r["seq"]: r["watermark_at"] for r in second.collect()})
    assert split == whole


def test_running_max_spans_buckets(spark):
    # Records spread over many arrival minutes, compared with a plain loop.
    rows = []
    for i in range(300):
        arrival = DAY + dt.timedelta(seconds=17 * i)
        event = DAY + dt.timedelta(seconds=(i * 7919) % 5000)
        rows.append((i, arrival, "t", "x", 1.0, event))
    df = spark.createDataFrame(
        rows, "seq long, received_at timestamp, tenant_id string, event_type string, quantity double, occurred_at timestamp"
    )
    got = {r["seq"]: r["watermark_at"] for r in L.with_prior_max(df).collect()}
    best = None
    for seq, _, _, _, _, event in rows:
        assert got[seq] == best
        best = event if best is None else max(best, event)


def test_grains_are_epoch_aligned(spark):
    df = events(spark, [(59, 59, 1)])
    rows = {r["window_duration"]: (r["window_start"], r["window_end"]) for r in U.with_grains(df).collect()}
    assert rows["1 minute"] == (DAY + dt.timedelta(minutes=59), DAY + dt.timedelta(hours=1))
    assert rows["1 hour"] == (DAY, DAY + dt.timedelta(hours=1))
    assert rows["1 day"] == (DAY, DAY + dt.timedelta(days=1))


def test_hot_minute_is_split_and_stays_exact(spark):
    # Many records in one arrival minute (and many at one instant), against a plain loop.
    rows = []
    for i in range(600):
        arrival = DAY + dt.timedelta(microseconds=(i // 50) * 1000)
        event = DAY + dt.timedelta(seconds=(i * 7919) % 4000)
        rows.append((i, arrival, "t", "x", 1.0, event))
    rows += [(1000 + i, DAY + dt.timedelta(minutes=5, seconds=i), "t", "x", 1.0, DAY + dt.timedelta(seconds=i)) for i in range(5)]
    df = spark.createDataFrame(
        rows, "seq long, received_at timestamp, tenant_id string, event_type string, quantity double, occurred_at timestamp"
    )
    got = {r["seq"]: r["watermark_at"] for r in L.with_prior_max(df).collect()}
    best = None
    for seq, _, _, _, _, event in sorted(rows, key=lambda r: (r[1], r[0])):
        assert got[seq] == best
        best = event if best is None else max(best, event)
