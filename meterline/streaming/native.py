"""Window totals with Spark's own event-time watermark.

The lighter variant of the aggregation stream: ``withWatermark`` on the event
time with the tolerated disorder plus the allowed lateness (330 s), a tumbling
``window`` per grain and ``update`` output, so each micro-batch emits the
windows whose totals changed, late corrections included. Spark keeps the
window state and drops it once the watermark passes the window end.

It differs from the exact job in two ways: Spark's watermark moves once per
micro-batch (so it can accept a record the per-record rule rejects), and it
has no late-events output, only a count of dropped rows in the query
progress. Use :mod:`meterline.streaming.aggregate` when those matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions import windows as W
from meterline.operators import events as E
from meterline.operators.lateness import DISORDER_SECONDS, LATENESS_SECONDS


def windowed_totals(decoded_stream: DataFrame, label: str) -> DataFrame:
    """Streaming totals per tenant, type and window at one grain."""
    return (
        decoded_stream.withWatermark("occurred_at", f"{DISORDER_SECONDS + LATENESS_SECONDS} seconds")
        .groupBy("tenant_id", "event_type", F.window("occurred_at", label).alias("w"))
        .agg(W.exact_sum(F.col("quantity")).alias("total_quantity"),
             F.count(F.lit(1)).alias("event_count"))
        .select("tenant_id", "event_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                F.lit(label).alias("window_duration"), "total_quantity", "event_count")
    )


def decoded_stream(log_stream: DataFrame) -> DataFrame:
    """Decodable records of a log stream (stateless)."""
    return E.decode_log_values(log_stream, check_resource=False).where("decoded").select(
        "tenant_id", "event_type", "quantity", "occurred_at"
    )


def start(spark: SparkSession, log_stream: DataFrame, out_root: str, checkpoint_root: str,
          available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """One query per grain; each batch's changed windows are written under its batch id."""
    queries = []
    for label, _ in W.GRAINS:
        name = label.replace(" ", "_")

        def write(df, batch_id, name=name):
            df.write.mode("overwrite").parquet(f"{out_root}/{name}/batch_id={batch_id}")

        writer = (
            windowed_totals(decoded_stream(log_stream), label)
            .writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def latest_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The last emitted total of every window (what an upserting sink holds)."""
    from pyspark.sql import Window

    parts = [spark.read.parquet(f"{out_root}/{label.replace(' ', '_')}") for label, _ in W.GRAINS]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    last = Window.partitionBy("tenant_id", "event_type", "window_start", "window_duration").orderBy(
        F.col("batch_id").desc()
    )
    return rows.withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r", "batch_id")
