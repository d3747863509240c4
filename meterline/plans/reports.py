"""End-to-end and forward-looking jobs built from the other steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import session
from meterline.functions import windows as W
from meterline.operators import billing as B
from meterline.operators import ingest as I
from meterline.operators import lateness as L
from meterline.operators import quality as Q
from meterline.plans.common import billing_clock, lit_ts, month_bounds, next_month
from meterline.sources.tables import read_daily_usage, read_requests, read_table


def meter_to_invoice(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """From raw requests to month-to-date invoices for every tenant, in one job.

    Requests are typed and deduplicated (24-hour rule); accepted events, in
    arrival order, are judged for lateness at the day grain as the aggregation
    job does and totalled per day; those totals are priced into invoices. The
    billing clock defaults to the start of the latest day with usage.
    """
    session.prepare(spark)
    outcomes = I.request_outcomes(read_requests(spark, tables_dir))
    events = I.accepted_events(outcomes).select("seq", "received_at", "tenant_id", "event_type", "quantity",
                                                "occurred_at")
    judged = L.with_prior_max(events)
    start = W.window_start(F.col("occurred_at"), 86400)
    end = W.window_end(start, 86400)
    counted = judged.where(L.lateness_class(F.col("watermark_at"), end) != "too_late").withColumn(
        "window_start", start
    )
    daily = session.materialize(
        counted.groupBy("tenant_id", "event_type", "window_start")
        .agg(W.exact_sum(F.col("quantity")).alias("total_quantity"), F.count(F.lit(1)).alias("event_count"))
        .withColumn("window_end", W.window_end(F.col("window_start"), 86400)),
        "metered_daily_usage",
    )
    if as_of is None:
        text = daily.agg(F.date_format(F.max("window_start"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("m")).first()["m"]
        clock = dt.datetime.fromisoformat(text) if text else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    else:
        clock = billing_clock(spark, tables_dir, as_of)
    period_start, period_end = month_bounds(clock)
    tenants = read_table(spark, tables_dir, "tenants")
    plans = read_table(spark, tables_dir, "pricing_plans")
    usage = B.usage_in_period(daily, lit_ts(period_start), lit_ts(period_end))
    lines = B.line_items(B.priced_rows(usage, tenants, plans))
    return B.invoices(lines, tenants, lit_ts(period_start), lit_ts(period_end))


def forecast_month_end_usage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end usage and charges per tenant and type, projected at the month-to-date run rate.

    The run rate is the month-to-date total over the closed days elapsed; the
    projection scales it to the whole month. Charges follow the billing rules
    (each day priced on its own under every plan version), so the charge run
    rate is that of the priced lines.
    """
    session.prepare(spark)
    clock = billing_clock(spark, tables_dir, as_of)
    period_start, period_end = month_bounds(clock)
    month_end = next_month(period_start)
    elapsed = float(max((period_end - period_start).days, 1))  # closed days: the open one has no usage yet
    days_in_month = (month_end - period_start).days
    daily = read_daily_usage(spark, tables_dir)
    tenants = read_table(spark, tables_dir, "tenants")
    plans = read_table(spark, tables_dir, "pricing_plans")
    usage = B.usage_in_period(daily, lit_ts(period_start), lit_ts(period_end)).join(
        tenants.select(F.col("id").alias("tenant_id")), "tenant_id", "left_semi"
    )
    quantities = usage.groupBy("tenant_id", "event_type").agg(
        W.exact_sum(F.col("total_quantity")).alias("mtd_quantity"), F.count(F.lit(1)).alias("active_days")
    )
    cents = (
        B.line_items(B.priced_rows(usage, tenants, plans))
        .groupBy("tenant_id", F.col("description").alias("event_type"))
        .agg(F.try_sum("total_cents").alias("mtd_cents"))
    )
    scale = F.lit(days_in_month / elapsed)
    return (
        quantities.join(cents, ["tenant_id", "event_type"], "left")
        .withColumn("mtd_cents", F.coalesce("mtd_cents", F.lit(0).cast("long")))
        .select(
            "tenant_id",
            "event_type",
            lit_ts(period_start).alias("period_start"),
            lit_ts(period_end).alias("as_of"),
            F.lit(elapsed).alias("elapsed_days"),
            F.lit(days_in_month).alias("days_in_month"),
            "active_days",
            "mtd_quantity",
            "mtd_cents",
            (F.col("mtd_quantity") * scale).alias("forecast_quantity"),
            F.round(F.col("mtd_cents") * scale).cast("long").alias("forecast_cents"),
        )
    )


def usage_forecast_accuracy(spark: SparkSession, tables_dir: str, month=None, forecast_at=None) -> DataFrame:
    """How far a month-end forecast was from the month's final usage and invoices, per tenant and type.

    ``month`` is any instant of the month, by default of the one before the
    billing clock's. The forecast is the one made at ``forecast_at``, by default
    two weeks into the month. Tenants without a readable finalized invoice for
    exactly that month are left out.
    """
    session.prepare(spark)
    if month is None:
        month = month_bounds(billing_clock(spark, tables_dir))[0] - dt.timedelta(days=1)
    start, _ = month_bounds(billing_clock(spark, tables_dir, month))
    end = next_month(start)
    forecast = forecast_month_end_usage(spark, tables_dir, as_of=forecast_at or start + dt.timedelta(days=14))
    covers = (F.col("period_start") == lit_ts(start)) & (F.col("period_end") == lit_ts(end))
    billed = (
        read_table(spark, tables_dir, "invoices").where(covers & (Q.normalised_status() == "finalized"))
        .groupBy("tenant_id").agg(F.max(F.struct("created_at", "total_cents", "line_items")).alias("invoice"))
        .select("tenant_id", F.col("invoice.line_items").alias("line_items"))
        .select("tenant_id", Q.invoice_lines("line_items").alias("lines")).where(F.col("lines").isNotNull())
    )
    billed = session.materialize(billed, "billed_month")
    key = ["tenant_id", "event_type"]
    cents = billed.select("tenant_id", F.explode("lines").alias("line")).groupBy(
        "tenant_id", F.col("line.description").alias("event_type")
    ).agg(F.sum("line.total_cents").alias("actual_cents"))
    usage = B.usage_in_period(read_daily_usage(spark, tables_dir), lit_ts(start), lit_ts(end)).join(billed, "tenant_id", "left_semi")
    used = usage.groupBy(*key).agg(W.exact_sum(F.col("total_quantity")).alias("actual_quantity"))
    figures = cents.join(used, key, "full_outer").join(forecast.select(*key, "forecast_quantity", "forecast_cents"), key, "left").fillna(0)
    return figures.select(
        *key, "forecast_quantity", "actual_quantity", (F.col("forecast_quantity") - F.col("actual_quantity")).alias("quantity_error"),
        "forecast_cents", "actual_cents", (F.col("forecast_cents") - F.col("actual_cents")).alias("cents_error"),
    )


def usage_anomalies(
    spark: SparkSession, tables_dir: str, baseline_days: int = 28, min_history: int = 7, threshold: float = 4.0
) -> DataFrame:
    """Tenant-days whose usage departs sharply from the tenant's own recent pattern.

    Per tenant and event type, stored daily totals are laid on a gap-free
    calendar (a day without a row used 0), and each day is compared with the
    mean and standard deviation of the ``baseline_days`` before it. A day is
    flagged when it has at least ``min_history`` baseline days and lies more
    than ``threshold`` deviations away (a deviation of 0 counts as 1 unit, so
    a flat history still flags a jump). Every calendar runs to the table's last
    day, so a meter that stopped reporting shows as a drop. Days still to come,
    as from a wrong clock, are left out. It is bounded by the dates covered, so
    the window per key is small whatever the event volume.
    """
    session.prepare(spark)
    daily = read_daily_usage(spark, tables_dir).where(F.col("window_start") <= F.current_timestamp()).select(
        "tenant_id", "event_type", F.to_date("window_start").alias("day"), "total_quantity"
    )
    per_day = daily.groupBy("tenant_id", "event_type", "day").agg(F.sum("total_quantity").alias("quantity"))
    last_day = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    spans = per_day.groupBy("tenant_id", "event_type").agg(F.min("day").alias("d0"))
    calendar = spans.select("tenant_id", "event_type", F.explode(F.sequence("d0", last_day)).alias("day"))
    filled = calendar.join(per_day, ["tenant_id", "event_type", "day"], "left").withColumn(
        "quantity", F.coalesce("quantity", F.lit(0.0))
    )
    w = Window.partitionBy("tenant_id", "event_type").orderBy("day").rowsBetween(-baseline_days, -1)
    scored = (
        filled.withColumn("baseline_mean", F.avg("quantity").over(w))
        .withColumn("baseline_std", F.stddev_pop("quantity").over(w))
        .withColumn("history", F.count("quantity").over(w))
        .withColumn("z_score", (F.col("quantity") - F.col("baseline_mean")) / F.greatest(F.col("baseline_std"), F.lit(1.0)))
    )
    return scored.where((F.col("history") >= min_history) & (F.abs(F.col("z_score")) > threshold)).select(
        "tenant_id", "event_type", "day", "quantity", "baseline_mean", "baseline_std", "z_score",
        F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )
