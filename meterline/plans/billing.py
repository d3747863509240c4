"""Billing jobs: month-to-date invoices and the reports built on their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import session
from meterline.operators import billing as B
from meterline.operators import events as E
from meterline.plans.common import billing_clock, lit_ts, month_bounds, next_month
from meterline.sources import sinks
from meterline.sources.tables import read_daily_usage, read_table


def _inputs(spark: SparkSession, tables_dir: str):
    session.prepare(spark)
    return (
        read_daily_usage(spark, tables_dir),
        read_table(spark, tables_dir, "tenants"),
        read_table(spark, tables_dir, "pricing_plans"),
    )


def _month_to_date(spark, tables_dir, as_of):
    daily, tenants, plans = _inputs(spark, tables_dir)
    clock = billing_clock(spark, tables_dir, as_of)
    start, end = month_bounds(clock)
    return B.usage_in_period(daily, lit_ts(start), lit_ts(end)), tenants, plans, start, end


def billable_usage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date daily usage joined to seats and every matching plan version."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    return B.billable_usage(usage, tenants, plans).select(
        "tenant_id", "event_type", "window_start", "window_end", "total_quantity", "seats", "effective_at", "config"
    )


def price_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every stored daily total against each matching plan version."""
    daily, tenants, plans = _inputs(spark, tables_dir)
    return B.priced_rows(daily, tenants, plans).select(
        "tenant_id", "event_type", "window_start", "effective_at",
        F.col("total_quantity").alias("quantity"), "total_cents", "unit_price_cents", "pricing_error",
    )


def price_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals priced under tiered plans only (tenant seats play no part)."""
    session.prepare(spark)
    daily = read_daily_usage(spark, tables_dir)
    plans = B.parsed_plans(read_table(spark, tables_dir, "pricing_plans")).where(
        F.col("plan.valid") & (F.col("plan.plan_type") == "tiered")
    )
    from meterline.functions import pricing as P

    return (
        daily.select("tenant_id", "event_type", "window_start", "total_quantity")
        .join(plans.select("tenant_id", "event_type", "effective_at", "plan"), ["tenant_id", "event_type"])
        .select(
            "tenant_id", "event_type", "window_start", "effective_at",
            F.col("total_quantity").alias("quantity"),
            P.tiered_total(F.col("plan.tiers"), F.col("total_quantity")).alias("total_cents"),
        )
    )


def line_items(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date invoice lines, one per priced daily row and plan version."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    return B.line_items(B.priced_rows(usage, tenants, plans)).select(
        "tenant_id", "window_start", "effective_at", "description", "quantity", "unit_price_cents", "total_cents"
    )


def invoice_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date amount owed and line count per tenant."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    return B.invoice_totals(B.line_items(B.priced_rows(usage, tenants, plans)), tenants)


def build_invoices(spark: SparkSession, tables_dir: str, as_of=None, generated_at=None) -> DataFrame:
    """Every tenant's month-to-date invoice (lazy; nothing is written)."""
    usage, tenants, plans, start, end = _month_to_date(spark, tables_dir, as_of)
    lines = B.line_items(B.priced_rows(usage, tenants, plans))
    return B.invoices(lines, tenants, lit_ts(start), lit_ts(end), generated_at)


def invoice_run(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The whole billing job.

    Builds every tenant's invoice, stores them, reports the usage left off
    (unknown tenant, no plan, pricing error) and writes one JSON document per
    invoice. Returns the stored invoices.
    """
    usage, tenants, plans, start, end = _month_to_date(spark, tables_dir, as_of)
    out = out_dir or session.new_run_dir(spark, "invoice_run")
    lines = B.line_items(B.priced_rows(usage, tenants, plans))
    invoices = B.invoices(lines, tenants, lit_ts(start), lit_ts(end))
    invoices.write.mode("overwrite").parquet(f"{out}/invoices")
    stored = spark.read.parquet(f"{out}/invoices")
    B.unpriced_usage(usage, tenants, plans).write.mode("overwrite").parquet(f"{out}/unpriced_usage")
    B.invoice_document(stored).select("document").write.mode("overwrite").text(f"{out}/documents")
    return stored


def export_invoices(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Each month-to-date invoice as one JSON line, written to an output folder."""
    out = out_dir or session.new_run_dir(spark, "export_invoices")
    docs = B.invoice_document(build_invoices(spark, tables_dir, as_of))
    docs.write.mode("overwrite").parquet(f"{out}/by_tenant")
    stored = spark.read.parquet(f"{out}/by_tenant")
    stored.select("document").write.mode("overwrite").text(f"{out}/documents")
    return stored


def unpriced_usage(spark: SparkSession, tables_dir: str, period_start=None, period_end=None) -> DataFrame:
    """Billable usage left off invoices, with the reason, for a period."""
    daily, tenants, plans = _inputs(spark, tables_dir)
    if period_start is None or period_end is None:
        clock = billing_clock(spark, tables_dir, period_end)
        start, end = month_bounds(clock)
        period_start = period_start or start
        period_end = period_end or end
    usage = B.usage_in_period(daily, B.ts_lit(_iso(period_start)), B.ts_lit(_iso(period_end)))
    return B.unpriced_usage(usage, tenants, plans)


def _iso(value):
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(value, "strftime") else value


def top_tenants_by_charges(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The k tenants with the highest month-to-date charges (a top-k report)."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    lines = B.line_items(B.priced_rows(usage, tenants, plans))
    per_tenant = lines.groupBy("tenant_id").agg(
        F.try_sum("total_cents").alias("total_cents"), F.count(F.lit(1)).alias("lines")
    )
    # Only the top k rows leave each partition: a global top-k without sorting everything.
    w = Window.orderBy(F.col("total_cents").desc(), F.col("tenant_id").asc())
    return (
        per_tenant.orderBy(F.col("total_cents").desc(), F.col("tenant_id").asc())
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "tenant_id", "total_cents", "lines")
    )


def revenue_by_type_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Billed cents, tenants and lines per event type and usage day this month."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    lines = B.line_items(B.priced_rows(usage, tenants, plans))
    return lines.groupBy(F.col("description").alias("event_type"), F.to_date("window_start").alias("day")).agg(
        F.try_sum("total_cents").alias("cents"),
        F.count_distinct("tenant_id").alias("tenants"),
        F.count(F.lit(1)).alias("lines"),
    )


def invoice_as_of_plans(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date totals priced with the plan version in force on each day."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    return B.invoice_totals(B.line_items(B.priced_in_force(usage, tenants, plans)), tenants)


def invoice_period_rating(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date usage rated once per tenant and type over the whole period."""
    usage, tenants, plans, _, _ = _month_to_date(spark, tables_dir, as_of)
    known = usage.join(tenants.select(F.col("id").alias("tenant_id")), "tenant_id", "left_semi")
    lines = B.line_items(B.priced_rows(B.period_usage(known), tenants, plans))
    return B.invoice_totals(lines, tenants)


def plan_versions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each plan version with the time range in which it is in force."""
    session.prepare(spark)
    clock = B.ts_lit(_iso(as_of)) if as_of is not None else F.current_timestamp()
    return B.plan_versions(read_table(spark, tables_dir, "pricing_plans"), clock)


def orphan_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pricing plans whose tenant does not exist (exact comparison)."""
    session.prepare(spark)
    plans = read_table(spark, tables_dir, "pricing_plans")
    tenants = read_table(spark, tables_dir, "tenants").select(F.col("id").alias("tenant_id"))
    return plans.join(tenants, "tenant_id", "left_anti").select("tenant_id", "event_type", "config", "effective_at")


def parse_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan config typed once, with invalid configs flagged and explained."""
    session.prepare(spark)
    p = B.parsed_plans(read_table(spark, tables_dir, "pricing_plans"))
    return p.select(
        "tenant_id", "event_type", "effective_at",
        F.col("plan.valid").alias("valid"), F.col("plan.plan_type").alias("plan_type"),
        F.col("plan.unit_price_cents").alias("unit_price_cents"),
        F.col("plan.seat_price_cents").alias("seat_price_cents"),
        F.col("plan.tiers").alias("tiers"), F.col("plan.error").alias("error"),
    )


def close_month_invoices(spark: SparkSession, tables_dir: str, month=None, out_dir: str | None = None) -> DataFrame:
    """Invoice every tenant for one whole calendar month and store drafts.

    The month defaults to the one the billing clock falls in. Stored invoices
    are kept; tenants that already hold a draft for the period get no second.
    Returns the invoices table after the run.
    """
    daily, tenants, plans = _inputs(spark, tables_dir)
    clock = billing_clock(spark, tables_dir, month)
    start, _ = month_bounds(clock)
    end = next_month(start)
    usage = B.usage_in_period(daily, lit_ts(start), lit_ts(end))
    lines = B.line_items(B.priced_rows(usage, tenants, plans))
    invoices = B.invoices(lines, tenants, lit_ts(start), lit_ts(end))
    stored = read_table(spark, tables_dir, "invoices")
    out = out_dir or session.new_run_dir(spark, "close_month_invoices")
    return sinks.append_drafts(spark, stored, invoices, f"{out}/invoices")


def plan_change_impact(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date cost of each tenant and type under each of its plan versions.

    Every daily row of the period is priced under every version on its own
    (the billing rules, one version at a time), so a pricing review can see
    what the month would cost under an older or a scheduled version.
    ``in_force`` marks the version in force at ``as_of``.
    """
    usage, tenants, plans, _, end = _month_to_date(spark, tables_dir, as_of)
    priced = B.priced_rows(usage, tenants, plans)
    per_version = priced.groupBy("tenant_id", "event_type", "effective_at").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("pricing_error")).alias("unpriced_days"),
        F.try_sum(F.when(~F.col("pricing_error"), F.col("total_cents"))).alias("total_cents"),
    )
    latest_started = (
        plans.where(F.col("effective_at") <= lit_ts(end))
        .groupBy("tenant_id", "event_type")
        .agg(F.max("effective_at").alias("_current"))
    )
    return (
        per_version.join(latest_started, ["tenant_id", "event_type"], "left")
        .select(
            "tenant_id", "event_type", "effective_at", "days", "unpriced_days",
            F.coalesce("total_cents", F.lit(0).cast("long")).alias("total_cents"),
            F.coalesce(F.col("effective_at") == F.col("_current"), F.lit(False)).alias("in_force"),
        )
    )


def usage_cost_by_tag(spark: SparkSession, tables_dir: str, tag: str = "region") -> DataFrame:
    """Each tenant's monthly charges, split over the values of a metadata tag of its events.

    For charging costs back inside the tenant's organisation. Shares add up to
    the charges; events without the tag have a row with a null value.
    """
    session.prepare(spark)
    decoded = E.decode_log_values(read_table(spark, tables_dir, "event_log"), check_resource=False, tag=tag)
    columns = ["tenant_id", "event_type", "occurred_at", "quantity", "tag_value"]
    events = session.materialize(decoded.select("decoded", *columns), "tagged_events").where("decoded")
    return B.cost_by_tag(events, read_table(spark, tables_dir, "tenants"), read_table(spark, tables_dir, "pricing_plans"))
