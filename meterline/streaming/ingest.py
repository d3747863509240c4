"""The ingestion job as a stream over arriving requests.

The default runner (:func:`start_batches`) processes each micro-batch with
``foreachBatch``. The dedup state is the accepted-events table itself: for the
keys of a batch, the last accepted arrival within the preceding 24 h is looked
up among accepted events, reading only the batch folders whose arrival range
reaches into that horizon (older ones are never consulted again, which is the
state's eviction). The batch is then deduplicated with the same exact level
algorithm as the batch job, seeded with that carry. Output and state are one
table written under the batch id, so a retried batch rewrites the same folder
and the query's checkpoint commits it once. Everything runs in the JVM.

:func:`start` is the alternative with Spark's per-key state
(``applyInPandasWithState``): state is the arrival time of the last accepted
copy and is evicted once the arrival-time watermark passes 24 h after it. It
calls Python once per key and batch (and again to evict), so it suits modest
key rates.

Both assume requests reach the stream in arrival order, as a log delivers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from meterline.operators import ingest as I
from meterline.operators.events import parse_request_bodies
from meterline.operators.ingest import DEDUP_HORIZON_SECONDS
from meterline.sources.sinks import path_exists
from meterline.streaming.arrival_order import ArrivalBuffer
from meterline.sources import schemas

EVENT_COLUMNS = ["seq", "received_at", "tenant_id", "event_id", "event_type", "quantity", "resource_id", "occurred_at"]
# What the accepted-events table keeps, for the event log to carry on.
STORED_COLUMNS = [*EVENT_COLUMNS, "metadata"]
STATE_SCHEMA = StructType([StructField("last_accepted_us", LongType(), False)])
ARRIVAL_DISORDER = "1 hour"


def stored_schema() -> StructType:
    """Schema of the accepted-events table."""
    metadata = next(f for f in schemas.EVENT.fields if f.name == "metadata")
    return StructType([*accepted_schema().fields, metadata])


def accepted_schema() -> StructType:
    by_name = {f.name: f for f in schemas.EVENT.fields}
    fields = [
        StructField("seq", LongType(), True),
        StructField("received_at", schemas.USAGE_REQUESTS["received_at"].dataType, True),
    ]
    fields += [by_name[c] for c in EVENT_COLUMNS[2:]]
    return StructType(fields)


def _dedupe_key(horizon_us: int):
    def dedupe(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        if len(rows) > 1:
            rows = rows.sort_values(["received_at", "seq"], kind="stable")
        last = state.get[0] if state.exists else None
        arrivals = rows["received_at"].to_numpy(dtype="datetime64[us]").astype("int64")
        keep = []
        for t in arrivals:
            accept = last is None or t >= last + horizon_us
            keep.append(accept)
            if accept:
                last = int(t)
        state.update((last,))
        state.setTimeoutTimestamp(max((last + horizon_us) // 1000, state.getCurrentWatermarkMs() + 1))
        if all(keep):
            yield rows[EVENT_COLUMNS]
        elif any(keep):
            yield rows[keep][EVENT_COLUMNS]

    return dedupe


def request_stream(spark: SparkSession, requests_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The request folder as a stream with the table's explicit schema."""
    reader = spark.readStream.schema(schemas.USAGE_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(requests_dir)


def typed_schema(spark: SparkSession) -> StructType:
    """Schema of typed requests, as :func:`parse_request_bodies` produces them."""
    empty = spark.createDataFrame([], schemas.USAGE_REQUESTS)
    return parse_request_bodies(empty).schema


def typed_stream(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed-request folder (written by the typing query) as a stream."""
    return spark.readStream.schema(typed_schema(spark)).parquet(typed_dir)


def accepted_stream(typed: DataFrame, horizon_seconds: int = DEDUP_HORIZON_SECONDS) -> DataFrame:
    """Accepted, deduplicated events of a typed request stream."""
    valid = typed.where(~F.col("malformed") & ~F.col("missing_field")).select(*EVENT_COLUMNS)
    return (
        valid.withWatermark("received_at", ARRIVAL_DISORDER)
        .groupBy("tenant_id", "event_id")
        .applyInPandasWithState(
            _dedupe_key(horizon_seconds * 1_000_000),
            outputStructType=accepted_schema(),
            stateStructType=STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )


def rejected_stream(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("malformed") | F.col("missing_field")).select(
        "seq", "received_at", "body", F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.lit("missing_field"))
        .alias("reason")
    )


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, processing_time).start()


def start(spark: SparkSession, requests: DataFrame, out_root: str, checkpoint_root: str,
          available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Run the ingestion stream as three queries and return them.

    The typing query writes every request with its flags to ``typed/`` (the
    JSON is parsed once there); the dedup query reads that folder and writes
    accepted events; the quarantine query writes rejected requests. With
    ``available_now`` the queries run one after another until drained.
    """
    out_root, checkpoint_root = out_root.rstrip("/"), checkpoint_root.rstrip("/")
    typed_dir = f"{out_root}/typed"
    typing = file_sink(parse_request_bodies(requests), typed_dir, f"{checkpoint_root}/typed",
                        available_now, processing_time)
    if available_now:
        typing.awaitTermination()
    accepted = file_sink(accepted_stream(typed_stream(spark, typed_dir)), f"{out_root}/accepted_events",
                          f"{checkpoint_root}/accepted", available_now, processing_time)
    rejected = file_sink(rejected_stream(typed_stream(spark, typed_dir)), f"{out_root}/quarantine",
                          f"{checkpoint_root}/quarantine", available_now, processing_time)
    return [typing, accepted, rejected]


class IngestTables:
    """Folders the batch-wise ingestion stream writes, under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.typed = f"{self.root}/typed"
        self.accepted = f"{self.root}/accepted_events"
        self.quarantine = f"{self.root}/quarantine"
        self.outcomes = f"{self.root}/outcomes"
        self.index = f"{self.root}/batch_index"
        self.arrivals = f"{self.root}/arrivals"


def _prior_accepted(spark: SparkSession, tables: IngestTables, batch_id: int, since, horizon_seconds: int, typed: DataFrame):
    """Last accepted arrival, within the horizon, of each key that the batch holds.

    Only the batch's keys are grouped, so a small batch costs a filter over the
    accepted events, not a shuffle of them.
    """
    if since is None or not path_exists(spark, tables.index):
        return None
    index = spark.read.parquet(tables.index).where(F.col("batch_id") < batch_id)
    horizon_start = F.lit(since).cast("timestamp") - F.expr(f"INTERVAL {horizon_seconds} SECONDS")
    ids = [r["batch_id"] for r in index.where(F.col("max_received_at") >= horizon_start).select("batch_id").collect()]
    paths = [f"{tables.accepted}/batch_id={b}" for b in ids if path_exists(spark, f"{tables.accepted}/batch_id={b}")]
    if not paths:
        return None
    return (
        spark.read.schema(accepted_schema()).parquet(*paths)
        .where(F.col("received_at") >= horizon_start)
        .join(typed.select("tenant_id", "event_id").distinct(), ["tenant_id", "event_id"], "left_semi")
        .groupBy("tenant_id", "event_id")
        .agg(F.max("received_at").alias("last_accepted_at"))
    )


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: IngestTables,
                  horizon_seconds: int = DEDUP_HORIZON_SECONDS) -> None:
    """Type, deduplicate and store one micro-batch of requests.

    Accepted events are written last and only once: streams that follow them
    would take a second copy of their files for new events.
    """
    from meterline import session

    session.prepare(spark)
    if path_exists(spark, f"{tables.accepted}/batch_id={batch_id}/_SUCCESS"):
        return
    typed_path = f"{tables.typed}/batch_id={batch_id}"
    from meterline.operators.events import keep_raw_for_rejects

    rejected = F.col("malformed") | F.col("missing_field")
    keep_raw_for_rejects(parse_request_bodies(batch), "body", rejected).write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    bounds = typed.agg(
        F.date_format(F.min("received_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("lo"),
        F.max("received_at").alias("hi"),
    ).first()
    prior = _prior_accepted(spark, tables, batch_id, bounds["lo"], horizon_seconds, typed)
    outcomes = I.request_outcomes(None, horizon_seconds, prior=prior, typed=typed)
    outcomes = session.materialize(outcomes, "ingest_batch_outcomes")
    outcomes.select("seq", "received_at", "tenant_id", "event_id", "outcome").write.mode("overwrite").parquet(
        f"{tables.outcomes}/batch_id={batch_id}"
    )
    I.quarantine(outcomes).write.mode("overwrite").parquet(f"{tables.quarantine}/batch_id={batch_id}")
    spark.createDataFrame([(batch_id, bounds["hi"])], "batch_id long, max_received_at timestamp").write.mode(
        "overwrite"
    ).parquet(f"{tables.index}/part_batch_id={batch_id}")
    I.accepted_events(outcomes).select(*STORED_COLUMNS).write.mode("overwrite").parquet(
        f"{tables.accepted}/batch_id={batch_id}"
    )


def start_batches(spark: SparkSession, requests: DataFrame, out_root: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  wait_seconds: int | None = None) -> StreamingQuery:
    """Start the ingestion stream (one ``foreachBatch`` query).

    Requests must be delivered in arrival order, or with ``wait_seconds`` at most
    that much later than newer ones; :func:`finish_batches` then releases the last ones.
    """
    tables = IngestTables(out_root)
    process = lambda df, bid: process_batch(spark, df, bid, tables)
    if wait_seconds is not None:
        process = ArrivalBuffer(process, tables.arrivals, wait_seconds)
    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def finish_batches(spark: SparkSession, out_root: str) -> None:
    """Ingest the requests that still wait for earlier ones, after a stream with ``wait_seconds`` was drained."""
    tables = IngestTables(out_root)
    ArrivalBuffer(lambda df, bid: process_batch(spark, df, bid, tables), tables.arrivals).finish(spark)


def read_accepted(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(IngestTables(out_root).accepted).select(*EVENT_COLUMNS)
