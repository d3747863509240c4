"""Window totals of usage: aggregation, merging and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import windows as W

AGG_KEY = ["tenant_id", "event_type", "window_start", "window_duration"]
AGG_COLUMNS = ["tenant_id", "event_type", "window_start", "window_end", "window_duration", "total_quantity", "event_count"]


def with_grains(events: DataFrame, time_col: str = "occurred_at") -> DataFrame:
    """One row per event and grain, with that grain's window bounds."""
    g = F.col("_grain")
    return (
        events.withColumn("_grain", F.explode(W.grains_column()))
        .withColumn("window_duration", g["window_duration"])
        .withColumn("window_start", W.window_start(F.col(time_col), g["seconds"]))
        .withColumn("window_end", W.window_end(F.col("window_start"), g["seconds"]))
        .drop("_grain")
    )


def aggregate_usage(events: DataFrame, time_col: str = "occurred_at") -> DataFrame:
    """Sum quantity and count events per tenant, type and window, at every grain.

    One shuffle serves all three grains; partial aggregation before it absorbs
    hot tenants. Windows without events have no row.
    """
    return (
        with_grains(events.select("tenant_id", "event_type", "quantity", time_col), time_col)
        .groupBy("tenant_id", "event_type", "window_duration", "window_start", "window_end")
        .agg(W.exact_sum(F.col("quantity")).alias("total_quantity"), F.count(F.lit(1)).alias("event_count"))
        .select(*AGG_COLUMNS)
    )


def aggregate_grain(events: DataFrame, label: str, time_col: str = "occurred_at") -> DataFrame:
    """Window totals at one grain."""
    seconds = W.GRAIN_SECONDS[label]
    start = W.window_start(F.col(time_col), seconds)
    return (
        events.withColumn("window_start", start)
        .groupBy("tenant_id", "event_type", "window_start")
        .agg(W.exact_sum(F.col("quantity")).alias("total_quantity"), F.count(F.lit(1)).alias("event_count"))
        .withColumn("window_end", W.window_end(F.col("window_start"), seconds))
        .withColumn("window_duration", F.lit(label))
        .select(*AGG_COLUMNS)
    )


def merge_aggregates(*partials: DataFrame) -> DataFrame:
    """Combine partial window totals by adding sums and counts per window key.

    Associative and commutative, so partials may be split and merged in any
    order. window_end is derived from the start and the grain.
    """
    parts = [p.select("tenant_id", "event_type", "window_start", "window_duration", "total_quantity", "event_count")
             for p in partials]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.groupBy(*AGG_KEY)
        .agg(W.exact_sum(F.col("total_quantity")).alias("total_quantity"), F.sum("event_count").alias("event_count"))
        .withColumn("window_end", W.window_end(F.col("window_start"), W.grain_seconds(F.col("window_duration"))))
        .select(*AGG_COLUMNS)
    )


def rollup(aggregates: DataFrame, to_labels: tuple[str, ...] = ("1 hour", "1 day")) -> DataFrame:
    """Roll window totals up to coarser grains by regrouping their starts."""
    targets = F.array(
        *[F.struct(F.lit(l).alias("label"), F.lit(W.GRAIN_SECONDS[l]).cast("long").alias("seconds")) for l in to_labels]
    )
    t = F.col("_t")
    return (
        aggregates.select("tenant_id", "event_type", "window_start", "total_quantity", "event_count")
        .withColumn("_t", F.explode(targets))
        .withColumn("window_duration", t["label"])
        .withColumn("window_start", W.window_start(F.col("window_start"), t["seconds"]))
        .groupBy(*AGG_KEY)
        .agg(W.exact_sum(F.col("total_quantity")).alias("total_quantity"), F.sum("event_count").alias("event_count"))
        .withColumn("window_end", W.window_end(F.col("window_start"), W.grain_seconds(F.col("window_duration"))))
        .select(*AGG_COLUMNS)
    )
