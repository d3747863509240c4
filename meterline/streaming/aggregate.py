"""The aggregation job as a stream over the event log.

Each micro-batch is processed in ``foreachBatch`` so the exact lateness rule
holds however the log is split into batches: records are judged against the
largest event time of all earlier records, carried between batches in a small
state table keyed by batch id. Per batch, counted records are totalled per
window, added to the stored totals of the windows they touch and upserted
(replacing, never adding, so a replay is harmless). Too-late records go to the
late-events table, undecodable ones to a quarantine.

Every write of batch ``b`` lands under ``batch_id=b`` or goes through a
staging folder named after ``b``, so a batch that is retried after a failure
rewrites the same files and the stream's checkpoint commits it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import session
from meterline.functions import windows as W
from meterline.operators import events as E
from meterline.operators import lateness as L
from meterline.operators import revisions as R
from meterline.operators import usage as U
from meterline.sources import schemas, sinks
from meterline.streaming.arrival_order import ArrivalBuffer


class AggregationTables:
    """Folders the aggregation stream writes, under one root."""

    def __init__(self, root: str, max_future_skew_seconds: int | None = None, per_record: bool = True):
        self.root = root.rstrip("/")
        self.max_future_skew_seconds = max_future_skew_seconds
        self.per_record = per_record
        self.future = f"{self.root}/future_quarantine"
        self.aggregates = f"{self.root}/usage_aggregates"
        self.late_events = f"{self.root}/late_events"
        self.quarantine = f"{self.root}/quarantine"
        self.state = f"{self.root}/state"
        self.batches = f"{self.root}/batches"
        self.updates = f"{self.root}/updates"
        self.arrivals = f"{self.root}/arrivals"


def _prior_max(spark: SparkSession, tables: AggregationTables, batch_id: int):
    """The largest event time before this batch, which the batch before it stored."""
    path = f"{tables.state}/batch_id={batch_id - 1}"
    if not sinks.path_exists(spark, path):
        return None
    row = spark.read.parquet(path).select(F.date_format("max_occurred_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).first()
    return row["m"] if row else None


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: AggregationTables) -> None:
    """Judge, total and upsert one micro-batch of log records."""
    session.prepare(spark)
    staged_path = f"{tables.batches}/batch_id={batch_id}"
    decoded_batch = E.decode_log_values(batch, check_resource=False)
    E.keep_raw_for_rejects(decoded_batch, "value", ~F.col("decoded")).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.where(~F.col("decoded")).select("seq", "key", "value", "received_at").write.mode("overwrite").parquet(
        f"{tables.quarantine}/batch_id={batch_id}"
    )
    decoded = staged.where("decoded").drop("decoded", "value", "key", "log_partition", "resource_id")
    if tables.max_future_skew_seconds is not None:
        # Optional: a record whose event time runs ahead of its arrival by more
        # than the allowed skew would push the shared watermark forward for
        # every tenant, so it is quarantined instead of aggregated.
        limit = F.col("received_at") + F.expr(f"INTERVAL {int(tables.max_future_skew_seconds)} SECONDS")
        decoded.where(F.col("occurred_at") > limit).write.mode("overwrite").parquet(
            f"{tables.future}/batch_id={batch_id}"
        )
        decoded = decoded.where(F.col("occurred_at") <= limit)
    prior = _prior_max(spark, tables, batch_id)
    carry = F.lit(prior).cast("timestamp") if prior else None
    if tables.per_record:
        with_max = L.with_late_max(decoded, carry=carry)
    else:
        # Batch rule: every record of the batch is judged against earlier batches only.
        with_max = decoded.withColumn("watermark_at", carry if carry is not None else F.lit(None).cast("timestamp"))
    # Stored once per record; its windows are cheap to work out again.
    judged = L.classify(session.materialize(with_max, "aggregation_batch"))

    judged.where(F.col("class") == "too_late").select(
        "seq", "tenant_id", "event_id", "event_type", "quantity", "occurred_at", "received_at", "window_end",
        "watermark_at", "window_duration",
    ).write.mode("overwrite").partitionBy("window_duration").parquet(f"{tables.late_events}/batch_id={batch_id}")

    counted = judged.where(F.col("class") != "too_late")
    on_time = F.col("class") == "on_time"
    partial = counted.groupBy(*R.KEY).agg(
        W.exact_sum(F.col("quantity")).alias("total_quantity"),
        F.count(F.lit(1)).alias("event_count"),
        W.exact_sum(F.when(on_time, F.col("quantity"))).alias("on_time_quantity"),
        F.count_if(on_time).alias("on_time_count"),
    )
    partial = session.materialize(sinks.with_day(partial), "aggregation_partials")
    if sinks.path_exists(spark, tables.aggregates):
        key = [*sinks.AGGREGATE_KEY, "day"]
        history = sinks.near_partitions(spark.read.parquet(tables.aggregates), partial, sinks.AGGREGATE_PARTITIONS)
        stored = history.join(partial.select(*key), key, "left_semi")
        merged = U.merge_aggregates(stored, partial)
    else:
        stored, merged = None, partial.select(*U.AGG_COLUMNS)
    _write_corrections(spark, tables, batch_id, counted, partial, stored)
    new_rows = sinks.with_day(merged.withColumn("updated_at", F.current_timestamp()))
    sinks.upsert(spark, tables.aggregates, new_rows, sinks.AGGREGATE_KEY, sinks.AGGREGATE_PARTITIONS,
                 batch_id=f"agg-{batch_id}", sort_cols=["tenant_id", "window_start"])

    batch_max = F.max("occurred_at")
    if carry is not None:
        batch_max = F.greatest(batch_max, carry)
    decoded.agg(batch_max.alias("max_occurred_at")).write.mode("overwrite").parquet(
        f"{tables.state}/batch_id={batch_id}"
    )


def _write_corrections(
    spark: SparkSession, tables: AggregationTables, batch_id: int, counted: DataFrame, partial: DataFrame,
    stored: DataFrame | None,
) -> None:
    """Write the update stream a sink receives: a corrected total for every late record that counts.

    Written once, before the batch reaches the stored totals it starts from.
    """
    path = f"{tables.updates}/batch_id={batch_id}"
    if sinks.path_exists(spark, f"{path}/_SUCCESS"):
        return
    late = counted.where(F.col("class") == "late_update")
    corrected = partial.where("event_count > on_time_count")
    earlier = corrected.where("on_time_count > 0").select(
        *R.KEY, F.col("on_time_quantity").alias("total_quantity"), F.col("on_time_count").alias("event_count")
    )
    if stored is not None:
        earlier = U.merge_aggregates(stored.join(corrected.select(*R.KEY), R.KEY, "left_semi"), earlier)
    R.corrected_totals(late, earlier).drop("revision").write.mode("overwrite").parquet(path)


def log_stream(spark: SparkSession, log_dir: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log folder as a stream, read from the saved position or the start."""
    reader = spark.readStream.schema(schemas.EVENT_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_dir)


def start(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_future_skew_seconds: int | None = None,
    per_record: bool = True,
    wait_seconds: int | None = None,
) -> StreamingQuery:
    """Start the aggregation stream; its checkpoint holds the log position.

    Records must be delivered in arrival order, or with ``wait_seconds`` at most
    that much later than newer ones; :func:`finish` then releases the last ones.

    With ``per_record=False`` a record is judged against the largest event
    time of earlier batches only, the rule of a job replayed in batches.
    """
    tables = AggregationTables(root, max_future_skew_seconds, per_record)
    process = lambda df, bid: process_batch(spark, df, bid, tables)
    if wait_seconds is not None:
        process = ArrivalBuffer(process, tables.arrivals, wait_seconds)
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def finish(spark: SparkSession, root: str, max_future_skew_seconds: int | None = None, per_record: bool = True) -> None:
    """Aggregate the records that still wait for earlier ones, after a stream with ``wait_seconds`` was drained."""
    tables = AggregationTables(root, max_future_skew_seconds, per_record)
    ArrivalBuffer(lambda df, bid: process_batch(spark, df, bid, tables), tables.arrivals).finish(spark)


def read_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(AggregationTables(root).aggregates).select(
        "tenant_id", "event_type", "window_start", "window_end", "window_duration", "total_quantity", "event_count",
        "updated_at",
    )
