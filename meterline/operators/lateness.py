"""Lateness under the aggregation job's watermark rule.

For a record, M is the largest event time among decoded records strictly
earlier in log order ``(received_at, seq)``, across all tenants. With E the end
of the record's window at a grain, the record is

* ``on_time`` when there is no earlier record or ``M < E + 30 s``;
* ``late_update`` when ``E + 30 s <= M < E + 330 s`` (counted, total re-sent);
* ``too_late`` when ``M >= E + 330 s`` (not counted; goes to the late table).

30 s is the tolerated disorder and 300 s the allowed lateness.

M is a running maximum over the whole log. A window ordered by arrival alone
would pull every record into one task, so the log is range-partitioned by
``(received_at, seq)`` and the maxima of earlier partitions are carried over
(see :mod:`meterline.operators.prefix`). A busy minute or instant is split like
any other stretch of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import windows as W
from meterline.operators.prefix import before
from meterline.session import materialize

DISORDER_SECONDS = 30
LATENESS_SECONDS = 300
CLASSES = ("on_time", "late_update", "too_late")


def with_prior_max(events: DataFrame, time_col: str = "occurred_at", carry: Column | None = None) -> DataFrame:
    """Add ``watermark_at``: the largest ``time_col`` strictly earlier in log order.

    ``carry`` is the maximum seen before these records (for a stream batch).
    """
    judged = before(events, ["received_at", "seq"], {"watermark_at": (F.max, time_col)}, name="lateness_order")
    return judged if carry is None else judged.withColumn("watermark_at", F.greatest("watermark_at", carry))


def with_late_max(events: DataFrame, carry: Column | None = None) -> DataFrame:
    """Add ``watermark_at`` as :func:`with_prior_max` does, but null for records on time at every grain.

    The running maximum only moves each record's place in the log and its event
    time; what it finds for late records is then joined to the whole rows.
    Windows of the shortest grain end first, so a record on time there is on
    time at every grain.
    """
    place = ["received_at", "seq", "occurred_at"]
    judged = with_prior_max(events.select(*place), carry=carry)
    shortest = min(W.GRAIN_SECONDS.values())
    end = W.window_end(W.window_start(F.col("occurred_at"), shortest), shortest)
    late = judged.where(lateness_class(F.col("watermark_at"), end) != "on_time")
    late = materialize(late.groupBy(*place).agg(F.max("watermark_at").alias("watermark_at")), "late_records")
    return events.join(late, place, "left").select(*events.columns, "watermark_at")


def lateness_class(watermark: Column, end: Column) -> Column:
    """Class of a record whose window ends at ``end`` given its prior maximum."""
    on_time_limit = end + F.expr(f"INTERVAL {DISORDER_SECONDS} SECONDS")
    too_late_limit = end + F.expr(f"INTERVAL {DISORDER_SECONDS + LATENESS_SECONDS} SECONDS")
    return (
        F.when(watermark.isNull() | (watermark < on_time_limit), F.lit("on_time"))
        .when(watermark < too_late_limit, F.lit("late_update"))
        .otherwise(F.lit("too_late"))
    )


def classify(events_with_max: DataFrame, time_col: str = "occurred_at") -> DataFrame:
    """One row per record and grain with its window and lateness class."""
    g = F.col("_grain")
    return (
        events_with_max.withColumn("_grain", F.explode(W.grains_column()))
        .withColumn("window_duration", g["window_duration"])
        .withColumn("window_start", W.window_start(F.col(time_col), g["seconds"]))
        .withColumn("window_end", W.window_end(F.col("window_start"), g["seconds"]))
        .withColumn("class", lateness_class(F.col("watermark_at"), F.col("window_end")))
        .drop("_grain")
    )
