"""Jobs over the event log: decoding, window totals and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import session
from meterline.functions import windows as W
from meterline.operators import arrivals
from meterline.operators import events as E
from meterline.operators import ingest as I
from meterline.operators import lateness as L
from meterline.operators import ranks
from meterline.operators import revisions as R
from meterline.operators import usage as U
from meterline.sources import sinks
from meterline.sources.tables import read_event_log, table_path

EVENT_COLUMNS = ["tenant_id", "event_id", "event_type", "quantity", "resource_id", "occurred_at"]


def _decoded(spark: SparkSession, tables_dir: str, check_resource: bool = False) -> DataFrame:
    session.prepare(spark)
    return E.decoded_events(read_event_log(spark, tables_dir), check_resource=check_resource)


def decode_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every log record typed, or marked undecodable and quarantined with its raw value."""
    session.prepare(spark)
    decoded = E.decode_log_values(read_event_log(spark, tables_dir), check_resource=True)
    out = out_dir or session.new_run_dir(spark, "decode_event_log")
    E.keep_raw_for_rejects(decoded, "value", ~F.col("decoded")).withColumn(
        "status", F.when(F.col("decoded"), F.lit("ok")).otherwise(F.lit("undecodable"))
    ).drop("decoded").write.mode("overwrite").parquet(f"{out}/decoded")
    stored = spark.read.parquet(f"{out}/decoded")
    stored.where(F.col("status") == "undecodable").select(
        "seq", "key", "value", "received_at"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    return stored.select(
        "seq", "key", "status", "tenant_id", "event_id", "event_type", "quantity", "resource_id", "occurred_at",
        "received_at",
    )


def usage_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: minute, hour and day totals of every decodable record, no lateness cut-off."""
    return U.aggregate_usage(_decoded(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _decoded(spark, tables_dir).select("seq", "received_at", *EVENT_COLUMNS)
    return L.classify(L.with_prior_max(events))


def classify_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded record's lateness class at each grain."""
    return _classified(spark, tables_dir).select(
        "seq", "window_duration", "tenant_id", "event_type", "window_start", "window_end", "class"
    )


def usage_total_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each usage total, with the time in which it was the latest.

    Shows what was known about a window at any past instant, for disputes over
    invoices that were made before late records arrived.
    """
    events = _decoded(spark, tables_dir).select("seq", "received_at", *EVENT_COLUMNS)
    events = session.materialize(L.with_prior_max(events), "history_events")
    return R.history(events, L.classify(events)).select(
        "tenant_id", "event_type", "window_start", "window_end", "window_duration", "revision", "total_quantity",
        "event_count", "known_from", "known_to",
    )


def late_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The late-events side output, written partitioned by window_duration."""
    late = _classified(spark, tables_dir).where(F.col("class") == "too_late").select(
        "seq", "window_duration", "tenant_id", "event_id", "event_type", "quantity", "occurred_at", "received_at",
        "window_end", "watermark_at",
    )
    out = out_dir or session.new_run_dir(spark, "late_events")
    late.write.mode("overwrite").partitionBy("window_duration").parquet(f"{out}/late_events")
    return spark.read.parquet(f"{out}/late_events").select(*late.columns)


def lateness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and quantity per grain and lateness class."""
    return (
        _classified(spark, tables_dir)
        .groupBy("window_duration", W.utc_date(F.col("occurred_at")).alias("day"), "class")
        .agg(F.count(F.lit(1)).alias("records"), W.exact_sum(F.col("quantity")).alias("quantity"))
    )


def lateness_loss_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-grain usage dropped as too late, per tenant, type and day."""
    events = _decoded(spark, tables_dir).select("seq", "received_at", *EVENT_COLUMNS)
    with_max = L.with_prior_max(events)
    end = W.window_end(W.window_start(F.col("occurred_at"), 86400), 86400)
    return (
        with_max.where(L.lateness_class(F.col("watermark_at"), end) == "too_late")
        .groupBy("tenant_id", "event_type", W.utc_date(F.col("occurred_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), W.exact_sum(F.col("quantity")).alias("quantity"))
    )


def future_events(decoded: DataFrame, max_future_skew_seconds: int = 60) -> DataFrame:
    """Records whose event time runs ahead of arrival by more than the skew."""
    skew = (F.unix_micros("occurred_at") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
    return decoded.withColumn("skew_seconds", skew.cast("double")).where(
        F.col("skew_seconds") > F.lit(float(max_future_skew_seconds))
    )


def hold_out_future(decoded: DataFrame, max_future_skew_seconds: int = 60) -> DataFrame:
    """The aggregation input without the quarantined future records."""
    limit = F.col("received_at") + F.expr(f"INTERVAL {int(max_future_skew_seconds)} SECONDS")
    return decoded.where(F.col("occurred_at") <= limit)


def future_event_quarantine(
    spark: SparkSession, tables_dir: str, max_future_skew_seconds: int = 60, out_dir: str | None = None
) -> DataFrame:
    """Records with event times too far ahead of arrival, held out of aggregation.

    Writes the quarantined records and the aggregation input without them.
    """
    decoded = _decoded(spark, tables_dir)
    q = future_events(decoded, max_future_skew_seconds).select(
        "seq", "tenant_id", "event_id", "occurred_at", "received_at", "skew_seconds"
    )
    out = out_dir or session.new_run_dir(spark, "future_event_quarantine")
    q.write.mode("overwrite").parquet(f"{out}/quarantine")
    hold_out_future(decoded, max_future_skew_seconds).write.mode("overwrite").parquet(f"{out}/aggregation_input")
    return spark.read.parquet(f"{out}/quarantine")


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: how late records reach the log relative to their event time."""
    delay = ((F.unix_micros("received_at") - F.unix_micros("occurred_at")) / F.lit(1_000_000.0)).cast("double")
    d = _decoded(spark, tables_dir).select("tenant_id", delay.alias("delay"))
    stats = d.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > 30).alias("over_30s"),
        F.count_if(F.col("delay") > 330).alias("over_330s"),
    )
    pct = ranks.nearest_rank_percentiles(d, ["tenant_id"], "delay", {"p50": 0.5, "p99": 0.99})
    return stats.join(pct, "tenant_id").select("tenant_id", "records", "p50", "p99", "max_delay", "over_30s", "over_330s")


def heavy_hitter_tenants(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys sending at least ``share`` of all log records, with their counts.

    Counts are exact: a per-key count is partially aggregated before its
    shuffle, so even the hottest key costs one row per task.
    """
    session.prepare(spark)
    log = read_event_log(spark, tables_dir).select("key")
    counts = log.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    n = log.count()
    return counts.where(F.col("records") >= F.lit(share * n)).select(
        "key", "records", (F.col("records") / F.lit(float(max(n, 1)))).alias("share")
    )


def append_usage_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append new decodable log records to the audit table; returns the table after.

    A record is new when its exact (tenant_id, event_id) is neither stored nor
    in an earlier decodable record. Undecodable records are reported.
    """
    session.prepare(spark)
    decoded = E.typed_log(read_event_log(spark, tables_dir), check_resource=True)
    out = out_dir or session.new_run_dir(spark, "append_usage_events")
    decoded.where(~F.col("decoded")).select("seq", "key", "value", "received_at").write.mode("overwrite").parquet(
        f"{out}/skipped_undecodable"
    )
    firsts = I.first_arrivals(
        decoded.where("decoded").select("seq", "received_at", *EVENT_COLUMNS)
    ).withColumn("ingested_at", F.current_timestamp())
    return sinks.append_new(
        spark, [table_path(tables_dir, "usage_events")], firsts, ["tenant_id", "event_id"], f"{out}/usage_events"
    )


def aggregate_hourly_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log in hourly arrival batches with the batch watermark rule.

    A record of batch b is dropped at a grain when the largest event time of
    all earlier batches reaches its window end plus 330 s. Under ``out_dir`` the
    replay leaves ``batch_state`` (the largest event time each batch hands to
    the next), ``late_events`` (dropped records) and ``upserts``: the totals
    that every batch replaced, in batch order. ``revisions.totals_after`` reads
    the table from it as it stood after any batch; after the last one it is
    returned. All batches are replayed by one job, so a log of thousands of
    hours doesn't take thousands of small writes.
    """
    events = _decoded(spark, tables_dir).select("seq", "received_at", *EVENT_COLUMNS)
    hour = F.date_trunc("hour", "received_at")
    batches = events.groupBy(hour.alias("batch")).agg(F.max("occurred_at").alias("batch_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = batches.select("batch", "batch_max", F.max("batch_max").over(earlier).alias("watermark_at"))
    out = out_dir or session.new_run_dir(spark, "aggregate_hourly_batches")
    marks = session.materialize(marks, "hourly_batch_marks")
    marks.write.mode("overwrite").parquet(f"{out}/batch_state")
    judged = L.classify(events.withColumn("batch", hour).join(marks.select("batch", "watermark_at"), "batch", "left"))
    judged = judged.withColumn("dropped", F.col("class") == "too_late")
    judged.where("dropped").drop("dropped", "batch").write.mode("overwrite").partitionBy("window_duration").parquet(
        f"{out}/late_events"
    )
    upserts = R.batch_upserts(judged.where(~F.col("dropped")))
    upserts.repartitionByRange("batch", *R.KEY).sortWithinPartitions("batch").write.mode("overwrite").parquet(f"{out}/upserts")
    return R.totals_after(spark.read.parquet(f"{out}/upserts")).select(*U.AGG_COLUMNS)


def peak_arrival_rate(spark: SparkSession, tables_dir: str, span: str = "1 hour") -> DataFrame:
    """Each tenant's busiest ``span`` of arrivals in the event log, starting at any instant.

    Every record counts, repeated and undecodable ones too, since each is load.
    """
    session.prepare(spark)
    log = read_event_log(spark, tables_dir).select(F.col("key").alias("tenant_id"), "received_at")
    return arrivals.busiest_span(log, "tenant_id", "received_at", F.lit(span).cast("interval"))
