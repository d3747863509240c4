"""Versions of usage totals: what was published when, and how late records changed it.

A window's first total holds its on-time records and is published by the first
record, of any tenant, whose event time reaches the window's end plus the
tolerated disorder. Each late record that still counts then publishes a
corrected total at its own arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import windows as W
from meterline.operators.lateness import DISORDER_SECONDS
from meterline.operators.prefix import before

KEY = ["tenant_id", "event_type", "window_start", "window_end", "window_duration"]
_MINUTE = 60_000_000


def window_totals(records: DataFrame) -> DataFrame:
    """Exact total and number of records per window."""
    return records.groupBy(*KEY).agg(
        W.exact_sum(F.col("quantity")).alias("total_quantity"), F.count(F.lit(1)).alias("event_count")
    )


def corrected_totals(late: DataFrame, earlier: DataFrame) -> DataFrame:
    """The total that each late record leaves behind: one row per row of ``late``.

    ``late`` holds windows' records in log order (``received_at``, ``seq``) with
    their ``quantity``; ``earlier`` the windows' totals before all of them, and
    no row for windows without records. Adds ``total_quantity``,
    ``event_count`` and ``revision`` (1 for a window's first total). Totals run
    over ranges of the log, so a busy window is split over tasks.
    """
    parts = late.select(*KEY, "received_at", "seq", *W.exact_parts(F.col("quantity"), "own"), F.lit(1).alias("one"))
    sums = {"run_small": (F.sum, "own_small"), "run_large": (F.sum, "own_large"), "run_count": (F.sum, "one")}
    placed = before(parts, ["received_at", "seq"], sums, keys=KEY, name="late_order")
    base = earlier.select(*KEY, *W.exact_parts(F.col("total_quantity"), "base"), F.col("event_count").alias("base_count"))
    total = W.joined_parts("base", "run", "own")
    return placed.join(base, KEY, "left").select(
        *KEY, "received_at", "seq", total.alias("total_quantity"),
        (F.coalesce("base_count", F.lit(0)) + F.col("run_count") + 1).cast("long").alias("event_count"),
        (F.col("base_count").isNotNull().cast("int") + F.col("run_count") + 1).cast("int").alias("revision"),
    )


def batch_upserts(records: DataFrame) -> DataFrame:
    """What each batch upserts: the running total of every window that it touched.

    ``records`` have their windows, ``quantity`` and ``batch``, which orders the
    batches. Records are first summed per window and batch, so a window has no
    more rows than batches that still count for it.
    """
    parts = records.select(*KEY, "batch", *W.exact_parts(F.col("quantity"), "own"))
    sums = [F.sum(f"own_{part}").alias(f"sum_{part}") for part in ("small", "large")]
    touched = parts.groupBy(*KEY, "batch").agg(*sums, F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy(*KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {f"run_{part}": F.sum(f"sum_{part}").over(so_far) for part in ("small", "large")}
    return touched.withColumns({**running, "event_count": F.sum("n").over(so_far)}).select(
        "batch", *KEY, W.joined_parts("run").alias("total_quantity"), "event_count"
    )


def totals_after(upserts: DataFrame, batch: Column | None = None) -> DataFrame:
    """The table of totals as the upserts of all batches leave it, or those up to ``batch``."""
    seen = upserts if batch is None else upserts.where(F.col("batch") <= batch)
    latest = F.max_by(F.struct("total_quantity", "event_count"), "batch")
    return seen.groupBy(*KEY).agg(latest.alias("latest")).select(*KEY, "latest.*")


def closing_times(events: DataFrame, ends: DataFrame) -> DataFrame:
    """When each of ``ends`` (window_end) was reached: ``closed_at``, null if it never was.

    That is the arrival of the first record in log order whose event time is at
    least the end plus the disorder. Ends are whole minutes, so events are first
    reduced to the earliest arrival in each minute; what remains grows with the
    time covered, not with the records.
    """
    reached = F.floor((F.unix_micros("occurred_at") - DISORDER_SECONDS * 1_000_000) / _MINUTE)
    seen = events.groupBy((-reached).alias("back")).agg(F.min("received_at").alias("seen"))
    sought = ends.select("window_end").distinct().select(
        (-F.floor(F.unix_micros("window_end") / _MINUTE)).alias("back"), F.lit(None).cast("timestamp").alias("seen"), "window_end"
    )
    rows = seen.withColumn("window_end", F.lit(None).cast("timestamp")).unionByName(sought)
    rows = rows.withColumn("asks", F.col("window_end").isNotNull())
    # From the latest minute back, what precedes an end is all that came after it.
    found = before(rows, ["back", "asks"], {"closed_at": (F.min, "seen")}, name="closing_order")
    return found.where("asks").select("window_end", "closed_at")


def history(events: DataFrame, judged: DataFrame) -> DataFrame:
    """Every published total of every window, with the time in which it was the latest.

    ``judged`` are the decoded ``events`` with their windows and lateness
    classes. Windows that never closed have no published total.
    """
    first = window_totals(judged.where(F.col("class") == "on_time"))
    closed = first.join(closing_times(events, first), "window_end").where(F.col("closed_at").isNotNull())
    late = judged.where(F.col("class") == "late_update")
    corrected = corrected_totals(late, first.join(late.select(*KEY).distinct(), KEY, "left_semi"))
    columns = [*KEY, "revision", "total_quantity", "event_count", "known_from"]
    published = (
        closed.withColumn("revision", F.lit(1)).withColumnRenamed("closed_at", "known_from").select(*columns)
        .unionByName(corrected.withColumnRenamed("received_at", "known_from").select(*columns))
    )
    following = Window.partitionBy(*KEY).orderBy("revision")
    return published.withColumn("known_to", F.lead("known_from").over(following))
