"""Jobs over the stored usage tables: reports, checks, layout and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import session
from meterline.functions import windows as W
from meterline.operators import quality as Q
from meterline.operators import usage as U
from meterline.sources import sinks, versions
from meterline.sources.tables import read_daily_usage, read_table

# 2 ** 13 registers: a standard error of about 1 %.
SKETCH_BITS = 13


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, name)


def _audit_events(spark, tables_dir) -> DataFrame:
    """Stored accepted events, one row per (tenant_id, event_id)."""
    return _t(spark, tables_dir, "usage_events").dropDuplicates(["tenant_id", "event_id"])


def usage_day_from_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per tenant and type recomputed from the audit table."""
    return U.aggregate_grain(_audit_events(spark, tables_dir), "1 day")


def merge_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window totals merged with totals of the audit table at every grain."""
    stored = _t(spark, tables_dir, "usage_aggregates")
    audit = U.aggregate_usage(_t(spark, tables_dir, "usage_events"))
    return U.merge_aggregates(stored, audit)


def rollup_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute totals rolled up to hours and days."""
    minutes = _t(spark, tables_dir, "usage_aggregates").where(F.col("window_duration") == "1 minute")
    return U.rollup(minutes)


def grain_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stored day total disagrees with the stored hour totals inside it."""
    agg = _t(spark, tables_dir, "usage_aggregates")
    hours = (
        agg.where(F.col("window_duration") == "1 hour")
        .groupBy("tenant_id", "event_type", F.to_date("window_start").alias("day"))
        .agg(
            W.exact_sum(F.col("total_quantity")).alias("hour_quantity"),
            F.sum("event_count").alias("hour_count"),
            F.count(F.lit(1)).alias("hours"),
        )
    )
    days = agg.where(F.col("window_duration") == "1 day").select(
        "tenant_id", "event_type", F.to_date("window_start").alias("day"),
        F.col("total_quantity").alias("day_quantity"), F.col("event_count").alias("day_count"),
    )
    joined = hours.join(days, ["tenant_id", "event_type", "day"], "left")
    differs = (
        F.col("day_count").isNull()
        | (F.col("day_count") != F.col("hour_count"))
        | (F.abs(F.col("day_quantity") - F.col("hour_quantity"))
           > F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("day_quantity"))))
    )
    return joined.where(differs).select(
        "tenant_id", "event_type", "day", "day_quantity", "day_count", "hour_quantity", "hour_count", "hours"
    )


def upsert_aggregates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert window totals of the audit table into the stored aggregate table; returns the table after.

    A key in the new rows takes their values, never a sum. Only files that hold
    such keys are replaced; the others stay part of the table as they are. Run
    again with the same ``out_dir`` it changes the table it left.
    """
    stored = _t(spark, tables_dir, "usage_aggregates")
    new = U.aggregate_usage(_t(spark, tables_dir, "usage_events")).withColumn("updated_at", F.current_timestamp())
    new = session.materialize(new.select(*stored.columns), "upsert_rows")  # read three times below
    keys = new.select(*sinks.AGGREGATE_KEY)
    return versions.rewrite(
        spark, stored, keys, lambda rows: rows.join(keys, sinks.AGGREGATE_KEY, "left_anti").unionByName(new),
        out_dir or session.new_run_dir(spark, "upsert_aggregates"), ["window_duration", "window_start", "tenant_id"],
    )


def tenant_month_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage statement per tenant and type from stored daily totals."""
    session.prepare(spark)
    daily = read_daily_usage(spark, tables_dir)
    return daily.groupBy("tenant_id", "event_type", F.to_date(F.date_trunc("month", "window_start")).alias("month")).agg(
        W.exact_sum(F.col("total_quantity")).alias("total_quantity"),
        F.sum("event_count").alias("event_count"),
        F.count(F.lit(1)).alias("active_days"),
    )


def usage_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per tenant, resource and type (a null resource is its own group)."""
    return (
        _t(spark, tables_dir, "usage_events")
        .groupBy("tenant_id", "resource_id", "event_type", W.utc_date(F.col("occurred_at")).alias("day"))
        .agg(W.exact_sum(F.col("quantity")).alias("quantity"), F.count(F.lit(1)).alias("events"))
    )


def reconcile_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where stored daily totals and audit-table totals disagree."""
    stored = read_daily_usage(spark, tables_dir).select(
        "tenant_id", "event_type", F.to_date("window_start").alias("day"),
        F.col("total_quantity").alias("stored_quantity"), F.col("event_count").alias("stored_count"),
    )
    audit = (
        _t(spark, tables_dir, "usage_events")
        .groupBy("tenant_id", "event_type", W.utc_date(F.col("occurred_at")).alias("day"))
        .agg(W.exact_sum(F.col("quantity")).alias("audit_quantity"), F.count(F.lit(1)).alias("audit_count"))
    )
    joined = stored.join(audit, ["tenant_id", "event_type", "day"], "full_outer")
    differs = (
        F.col("stored_count").isNull()
        | F.col("audit_count").isNull()
        | (F.col("stored_count") != F.col("audit_count"))
        | (F.abs(F.col("stored_quantity") - F.col("audit_quantity"))
           > F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("stored_quantity"))))
    )
    return joined.where(differs).select(
        "tenant_id", "event_type", "day", "stored_quantity", "stored_count", "audit_quantity", "audit_count"
    )


def tenant_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile per tenant from the audit table."""
    tenants = _t(spark, tables_dir, "tenants").select(F.col("id").alias("tenant_id"))
    events = _t(spark, tables_dir, "usage_events").join(tenants, "tenant_id", "left_semi")
    per_tenant = events.groupBy("tenant_id").agg(
        F.min("occurred_at").alias("first_event"),
        F.max("occurred_at").alias("last_event"),
        F.count_distinct(W.utc_date(F.col("occurred_at"))).alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
    )
    return tenants.join(per_tenant, "tenant_id", "left").select(
        "tenant_id", "first_event", "last_event",
        F.coalesce("active_days", F.lit(0).cast("long")).alias("active_days"),
        F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        F.coalesce("event_types", F.array().cast("array<string>")).alias("event_types"),
    )


def usage_before_tenant_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants with stored usage that predates their creation."""
    tenants = _t(spark, tables_dir, "tenants").where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("tenant_id"), "created_at"
    )
    return (
        _t(spark, tables_dir, "usage_events")
        .join(tenants, "tenant_id")
        .where(F.col("occurred_at") < F.col("created_at"))
        .groupBy("tenant_id", "created_at")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("occurred_at").alias("first_event"),
            W.exact_sum(F.col("quantity")).alias("quantity"),
        )
    )


def approx_distinct_resources(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct resources per tenant and day (HyperLogLog++ sketches)."""
    return (
        _t(spark, tables_dir, "usage_events")
        .groupBy("tenant_id", W.utc_date(F.col("occurred_at")).alias("day"))
        .agg(F.approx_count_distinct("resource_id", rsd).alias("resources"), F.count(F.lit(1)).alias("events"))
    )


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 of per-event quantity per type (mergeable sketches)."""
    q = F.percentile_approx("quantity", [0.5, 0.95, 0.99], accuracy)
    return (
        _t(spark, tables_dir, "usage_events")
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("event_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def write_by_tenant(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lay the aggregate table out by grain and day, tenants' rows together.

    The new layout is written to a fresh folder and only then read, so a failed
    run leaves the previous layout in place and can simply be repeated.
    """
    stored = _t(spark, tables_dir, "usage_aggregates")
    out = out_dir or session.new_run_dir(spark, "write_by_tenant")
    sinks.write_partitioned(
        sinks.with_day(stored), f"{out}/usage_aggregates", sinks.AGGREGATE_PARTITIONS, ["tenant_id", "window_start"]
    )
    return spark.read.parquet(f"{out}/usage_aggregates").select(*stored.columns, "day")


def busiest(df: DataFrame, column: str) -> str | None:
    """The most frequent value of a column (ties to the smallest value)."""
    row = df.groupBy(column).count().orderBy(F.col("count").desc(), F.col(column).asc()).first()
    return row[column] if row else None


def find_events(spark: SparkSession, tables_dir: str, tenant_id: str | None = None, start=None, end=None) -> DataFrame:
    """One tenant's stored events with ``start <= occurred_at < end``.

    Without a tenant the busiest one is looked up; without bounds the range is
    open. The filters reach the Parquet scan, so min/max statistics skip
    files and row groups of other tenants and times.
    """
    events = _t(spark, tables_dir, "usage_events")
    if tenant_id is None:
        tenant_id = busiest(events, "tenant_id")
    cond = F.col("tenant_id") == F.lit(tenant_id)
    if start is not None:
        cond = cond & (F.col("occurred_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("occurred_at") < F.lit(end).cast("timestamp"))
    return events.where(cond)


def conform_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants in the billing schema with the table defaults applied."""
    return _t(spark, tables_dir, "tenants").select(
        F.col("id").alias("tenant_id"),
        "name",
        F.coalesce("seats", F.lit(1)).alias("seats"),
        F.coalesce("created_at", F.current_timestamp()).alias("created_at"),
    )


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared keys, required columns and the plan-to-tenant reference, as a report."""
    tenants = _t(spark, tables_dir, "tenants")
    plans = _t(spark, tables_dir, "pricing_plans")
    events = _t(spark, tables_dir, "usage_events")
    aggs = _t(spark, tables_dir, "usage_aggregates")
    invoices = _t(spark, tables_dir, "invoices")
    parts = [
        Q.unique_violations("tenants", tenants, ["id"]),
        Q.unique_violations("pricing_plans", plans, ["tenant_id", "event_type", "effective_at"]),
        Q.unique_violations("usage_events", events, ["tenant_id", "event_id"]),
        Q.unique_violations("usage_aggregates", aggs, ["tenant_id", "event_type", "window_start", "window_duration"]),
        Q.not_null_violations("tenants", tenants, tenants.columns),
        Q.not_null_violations("pricing_plans", plans, plans.columns),
        Q.not_null_violations("usage_events", events, [c for c in events.columns if c != "resource_id"]),
        Q.not_null_violations("usage_aggregates", aggs, aggs.columns),
        Q.not_null_violations("invoices", invoices, invoices.columns),
        Q.foreign_key_violations("pricing_plans", plans, "tenant_id", tenants, "id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violating_rows") > 0)


def resources_month_to_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate distinct resources of each tenant from the start of the month to each day.

    Every run stores a sketch per tenant and day of the events stored since the
    run before (with the same ``out_dir``), late ones included, and counts from
    the stored sketches alone. Sketches of any number of runs and days can be
    merged without growing the error, which stays well below 5 %.
    """
    events = _t(spark, tables_dir, "usage_events")
    summaries = f"{out_dir or session.new_run_dir(spark, 'resources_month_to_date')}/summaries"
    if sinks.path_exists(spark, summaries):
        until = spark.read.parquet(summaries).agg(F.date_format(F.max("until"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        events = events.where(F.col("ingested_at") > F.lit(until).cast("timestamp"))
    events.groupBy("tenant_id", W.utc_date(F.col("occurred_at")).alias("day")).agg(
        F.hll_sketch_agg("resource_id", SKETCH_BITS).alias("sketch"),
        F.count(F.lit(1)).alias("events"),
        F.max("ingested_at").alias("until"),
    ).write.mode("append").parquet(summaries)
    days = spark.read.parquet(summaries).groupBy("tenant_id", "day").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("events").alias("events")
    )
    so_far = Window.partitionBy("tenant_id", F.trunc("day", "month")).orderBy("day")  # at most 31 rows
    return days.select(
        "tenant_id", "day",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("resources"),
        F.sum("events").over(so_far).alias("events"),
    )
