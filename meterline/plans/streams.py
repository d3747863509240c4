"""Streaming jobs, run over the stored tables as their source folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import session
from meterline.sources import sinks
from meterline.sources.tables import read_table
from meterline.streaming import aggregate as A
from meterline.streaming import ingest as S
from meterline.streaming import spend


def _place(spark: SparkSession, tables_dir: str, name: str, own_dir: str | None = None) -> tuple[str, str | None]:
    """The folder a stream watches, and its file name filter: a folder of its own, or the stored table."""
    return (own_dir, None) if own_dir else sinks.stream_place(spark, tables_dir, name)


def aggregate_usage_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           log_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole aggregation job: the event log as a stream, totals upserted per batch.

    Drains what the log holds (``availableNow``) and returns the aggregate
    table. Run again with the same ``out_dir`` it resumes from its checkpoint.
    """
    session.prepare(spark)
    out = out_dir or session.new_run_dir(spark, "aggregate_usage_stream")
    source = A.log_stream(spark, *_place(spark, tables_dir, "event_log", log_dir), max_files_per_trigger)
    q = A.start(spark, source, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return A.read_aggregates(spark, out)


def stream_late_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corrected total that each late record made the aggregation stream emit, at every grain.

    One row per late record that still counts: the record's place in the log
    and its window's total and number of records right after it.
    """
    session.prepare(spark)
    out = out_dir or session.new_run_dir(spark, "stream_late_updates")
    aggregate_usage_stream(spark, tables_dir, out_dir=out)
    return spark.read.parquet(A.AggregationTables(out).updates).select(
        "seq", "received_at", "tenant_id", "event_type", "window_start", "window_end", "window_duration", "total_quantity",
        "event_count",
    )


def spend_limit_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, log_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per tenant and month when charges so far pass the tenant's credit limit.

    Drains what the log holds and returns all alerts: the record that crossed
    the limit, and the charges after it. Run again with the same ``out_dir`` it
    resumes where it stopped.
    """
    session.prepare(spark)
    out = out_dir or session.new_run_dir(spark, "spend_limit_alerts")
    rated = spend.rates(*[read_table(spark, tables_dir, name) for name in ("tenants", "pricing_plans", "credit_limits")])
    source = A.log_stream(spark, *_place(spark, tables_dir, "event_log", log_dir), max_files_per_trigger)
    spend.start(spark, source, out, f"{out}/_checkpoint", rated).awaitTermination()
    return spend.read_alerts(spark, out)


def ingest_events_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         requests_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingestion job as a stream; returns what the event folder holds once drained."""
    session.prepare(spark)
    out = out_dir or session.new_run_dir(spark, "ingest_events_stream")
    source = S.request_stream(spark, *_place(spark, tables_dir, "usage_requests", requests_dir), max_files_per_trigger)
    S.start_batches(spark, source, out, f"{out}/_checkpoint").awaitTermination()
    return S.read_accepted(spark, out)


def requests_to_aggregates_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingestion and aggregation chained through the event log, as deployed.

    The ingestion stream writes accepted events as log records; the
    aggregation stream reads that folder. Keeping them as two queries gives
    each its own watermark: dedup runs on arrival time, windows on event time.
    """
    from meterline.operators.ingest import encode_events

    session.prepare(spark)
    out = out_dir or session.new_run_dir(spark, "requests_to_aggregates_stream")
    source = S.request_stream(spark, *_place(spark, tables_dir, "usage_requests"))
    S.start_batches(spark, source, f"{out}/ingestion", f"{out}/_checkpoint/ingestion").awaitTermination()
    accepted = spark.readStream.schema(S.stored_schema()).option("recursiveFileLookup", "true").parquet(
        S.IngestTables(f"{out}/ingestion").accepted
    )
    records = encode_events(accepted)
    log_q = (
        records.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out}/event_log").option("checkpointLocation", f"{out}/_checkpoint/event_log")
        .trigger(availableNow=True).start()
    )
    log_q.awaitTermination()
    agg_q = A.start(spark, A.log_stream(spark, f"{out}/event_log"), f"{out}/aggregation", f"{out}/_checkpoint/agg")
    agg_q.awaitTermination()
    return A.read_aggregates(spark, f"{out}/aggregation")
