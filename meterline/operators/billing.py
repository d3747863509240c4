"""Pricing daily usage and assembling invoices.

The billing job reads stored '1 day' totals of a period, joins them exactly
to tenants (for seats) and to every pricing plan row of the same tenant and
event type, prices each row on its own and groups the lines per tenant.
Tenants and plans are dimensions: Spark broadcasts them when their measured
size is under the broadcast threshold and shuffles otherwise, so nothing is
broadcast on trust. The only shuffle of usage rows is the final group by
tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import pricing as P
from meterline.functions import windows as W
from meterline.session import materialize
from meterline.sources import schemas


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime or an ISO-8601 string."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def usage_in_period(daily: DataFrame, period_start, period_end) -> DataFrame:
    """Daily rows wholly inside the period: the still-open day is left out."""
    return daily.where((F.col("window_start") >= ts_lit(period_start)) & (F.col("window_end") <= ts_lit(period_end)))


def parsed_plans(plans: DataFrame) -> DataFrame:
    """Plans with their config typed once, before any join to usage."""
    from meterline.operators.events import spread

    return P.typed_plans(spread(plans))


def conform_seats(tenants: DataFrame) -> DataFrame:
    return tenants.select(F.col("id").alias("tenant_id"), "seats")


def billable_usage(daily: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Usage joined to its tenant's seats and to every plan version.

    Usage of an unknown tenant or without a plan drops out. ``effective_at``
    does not filter: each version, future ones included, gives its own row.
    """
    return (
        daily.select("tenant_id", "event_type", "window_start", "window_end", "total_quantity")
        .join(conform_seats(tenants), "tenant_id", "inner")
        .join(plans.select("tenant_id", "event_type", "effective_at", "config"), ["tenant_id", "event_type"], "inner")
    )


def priced_rows(daily: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Every billable row with ``total_cents``, ``unit_price_cents`` and ``pricing_error``.

    Extra columns of ``daily`` are carried through.
    """
    joined = (
        daily.join(conform_seats(tenants), "tenant_id", "inner")
        .join(
            parsed_plans(plans).select("tenant_id", "event_type", "effective_at", "plan"),
            ["tenant_id", "event_type"],
            "inner",
        )
    )
    return price_joined(joined)


def price_joined(joined: DataFrame) -> DataFrame:
    """Price rows that carry ``total_quantity``, ``seats`` and a parsed ``plan``."""
    q = F.col("total_quantity")
    total = F.when(F.col("plan.valid"), P.price(F.col("plan"), q, F.col("seats")))
    return (
        joined.withColumn("total_cents", total)
        .withColumn("pricing_error", F.col("total_cents").isNull())
        .withColumn("unit_price_cents", P.unit_price(F.col("total_cents"), q))
        .drop("plan")
    )


def line_items(priced: DataFrame) -> DataFrame:
    """One invoice line per priced row; rows with a pricing error are skipped."""
    return priced.where(~F.col("pricing_error")).select(
        "tenant_id",
        "window_start",
        "effective_at",
        F.col("event_type").alias("description"),
        F.col("total_quantity").alias("quantity"),
        "unit_price_cents",
        "total_cents",
    )


def _line_struct() -> Column:
    return F.struct(
        F.col("description"), F.col("quantity"), F.col("unit_price_cents"), F.col("total_cents")
    ).cast(schemas.LINE_ITEM)


def invoices(lines: DataFrame, tenants: DataFrame, period_start, period_end, generated_at=None) -> DataFrame:
    """One invoice per tenant: ordered lines, their total and the period.

    Lines are ordered by day (then type and plan version, for a stable order)
    inside each tenant's group; there is no global sort. A tenant's lines are
    bounded by days x event types x plan versions of one period, not by the
    volume of usage. Tenants without lines get total 0 and null lines. A total
    beyond 64 bits is null, never a wrong amount.
    """
    per_tenant = lines.groupBy("tenant_id").agg(
        F.sort_array(
            F.collect_list(F.struct("window_start", "description", "effective_at", _line_struct().alias("line")))
        ).alias("_lines"),
        F.try_sum("total_cents").alias("total_cents"),
    )
    generated = ts_lit(generated_at) if generated_at is not None else F.current_timestamp()
    return (
        tenants.select(F.col("id").alias("tenant_id"))
        .join(per_tenant, "tenant_id", "left")
        .select(
            "tenant_id",
            ts_lit(period_start).alias("period_start"),
            ts_lit(period_end).alias("period_end"),
            F.transform("_lines", lambda x: x["line"]).alias("line_items"),
            F.when(F.col("_lines").isNull(), F.lit(0).cast("long")).otherwise(F.col("total_cents")).alias("total_cents"),
            generated.alias("generated_at"),
        )
    )


def invoice_totals(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant, the number of priced lines and their total (0 and 0 when idle, null beyond 64 bits)."""
    per_tenant = lines.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("lines"), F.try_sum("total_cents").alias("total_cents")
    )
    return (
        tenants.select(F.col("id").alias("tenant_id"))
        .join(per_tenant, "tenant_id", "left")
        .select(
            "tenant_id",
            F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
            F.when(F.col("lines").isNull(), F.lit(0).cast("long")).otherwise(F.col("total_cents")).alias("total_cents"),
        )
    )


def invoice_document(invoice: DataFrame) -> DataFrame:
    """Each invoice as one JSON object with nested lines (null when none)."""
    body = F.struct(
        "tenant_id",
        F.date_format("period_start", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("period_start"),
        F.date_format("period_end", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("period_end"),
        "line_items",
        "total_cents",
        F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("generated_at"),
    )
    return invoice.select("tenant_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def unpriced_usage(daily: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Usage left off invoices, with the reason.

    ``unknown_tenant`` and ``no_plan`` come from anti-joins; ``pricing_error``
    gives one row per plan version that cannot price the row.
    """
    usage = daily.select("tenant_id", "event_type", "window_start", "total_quantity")
    tenant_ids = tenants.select(F.col("id").alias("tenant_id"))
    unknown = usage.join(tenant_ids, "tenant_id", "left_anti")
    known = usage.join(tenant_ids, "tenant_id", "left_semi")
    plan_keys = plans.select("tenant_id", "event_type").distinct()
    no_plan = known.join(plan_keys, ["tenant_id", "event_type"], "left_anti")
    errors = priced_rows(daily, tenants, plans).where("pricing_error")
    null_ts = F.lit(None).cast("timestamp")
    return (
        unknown.select("tenant_id", "event_type", "window_start", null_ts.alias("effective_at"), "total_quantity",
                       F.lit("unknown_tenant").alias("reason"))
        .unionByName(no_plan.select("tenant_id", "event_type", "window_start", null_ts.alias("effective_at"),
                                    "total_quantity", F.lit("no_plan").alias("reason")))
        .unionByName(errors.select("tenant_id", "event_type", "window_start", "effective_at", "total_quantity",
                                   F.lit("pricing_error").alias("reason")))
    )


def plan_versions(plans: DataFrame, as_of) -> DataFrame:
    """Each plan version with the range ``[valid_from, valid_to)`` it is in force."""
    w = Window.partitionBy("tenant_id", "event_type").orderBy("effective_at")
    return plans.select(
        "tenant_id",
        "event_type",
        F.col("effective_at").alias("valid_from"),
        F.lead("effective_at").over(w).alias("valid_to"),
        F.row_number().over(w).alias("version"),
        (F.col("effective_at") > ts_lit(as_of)).alias("is_future"),
        "config",
    )


def priced_in_force(daily: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Price each day row with the one plan version in force on its day.

    The version is the one with the greatest ``effective_at <= window_start``.
    After the equi-join on tenant and type the version ranges are a filter;
    one key has few versions, so the equi-join does the work.
    """
    versions = parsed_plans(
        plan_versions(plans, F.current_timestamp()).select(
            "tenant_id", "event_type", "valid_from", "valid_to", F.col("valid_from").alias("effective_at"), "config"
        )
    ).drop("config")
    joined = (
        daily.select("tenant_id", "event_type", "window_start", "window_end", "total_quantity")
        .join(conform_seats(tenants), "tenant_id", "inner")
        .join(versions, ["tenant_id", "event_type"], "inner")
        .where((F.col("valid_from") <= F.col("window_start"))
               & (F.col("valid_to").isNull() | (F.col("window_start") < F.col("valid_to"))))
        .drop("valid_from", "valid_to")
    )
    return price_joined(joined)


def period_usage(daily: DataFrame) -> DataFrame:
    """Whole-period quantity per tenant and type, for rating once per period."""
    return daily.groupBy("tenant_id", "event_type").agg(
        W.exact_sum(F.col("total_quantity")).alias("total_quantity"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
    )


def cost_by_tag(events: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Share each day's charge among its records, and total the shares by tag value and month.

    ``events`` (tenant_id, event_type, occurred_at, quantity, tag_value) bear
    the charge for their tenant, type and UTC day in proportion to their
    absolute quantity, or equally on days where every quantity is 0. Records are
    totalled by day and tag value first, so a busy tenant costs a row per task.
    """
    day = ["tenant_id", "event_type", "day"]
    q = F.col("quantity")
    tagged = events.withColumn("day", W.utc_date(F.col("occurred_at"))).groupBy(*day, "tag_value").agg(
        F.count(F.lit(1)).alias("records"), W.exact_sum(q).alias("quantity"), W.exact_sum(F.abs(q)).alias("size")
    )
    tagged = materialize(tagged.join(conform_seats(tenants), "tenant_id", "left_semi"), "tagged_usage")
    days = tagged.groupBy(*day).agg(
        W.exact_sum(q).alias("total_quantity"), F.sum("size").alias("day_size"), F.sum("records").alias("day_records")
    )
    charges = priced_rows(days, tenants, plans).groupBy(*day).agg(F.sum(F.col("total_cents").cast("decimal(20,0)")).cast("double").alias("charge"))
    share = F.when(F.col("day_size") > 0, F.col("size") / F.col("day_size")).otherwise(F.col("records") / F.col("day_records"))
    return (
        tagged.join(days.drop("total_quantity"), day).join(charges, day, "left")
        .groupBy("tenant_id", "event_type", F.to_date(F.date_trunc("month", "day")).alias("month"), "tag_value")
        .agg(
            F.sum("records").alias("records"), W.exact_sum(q).alias("quantity"),
            F.sum(F.coalesce("charge", F.lit(0.0)) * share).alias("cents"),
        )
    )
