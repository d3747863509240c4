"""Explicit schemas of the billing tables, defined once.

Wire names (``type``, ``timestamp``) appear only inside JSON; tables use
``event_type`` and ``occurred_at``.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USAGE_REQUESTS = _schema(("seq", LongType()), ("received_at", TimestampType()), ("body", StringType()))

EVENT_LOG = _schema(
    ("seq", LongType()),
    ("log_partition", IntegerType()),
    ("key", StringType()),
    ("value", StringType()),
    ("received_at", TimestampType()),
)

USAGE_EVENTS = _schema(
    ("tenant_id", StringType()),
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("quantity", DoubleType()),
    ("resource_id", StringType()),
    ("occurred_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

USAGE_AGGREGATES = _schema(
    ("tenant_id", StringType()),
    ("event_type", StringType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("window_duration", StringType()),
    ("total_quantity", DoubleType()),
    ("event_count", LongType()),
    ("updated_at", TimestampType()),
)

TENANTS = _schema(
    ("id", StringType()), ("name", StringType()), ("seats", IntegerType()), ("created_at", TimestampType())
)

PRICING_PLANS = _schema(
    ("tenant_id", StringType()),
    ("event_type", StringType()),
    ("config", StringType()),
    ("effective_at", TimestampType()),
)

INVOICES = _schema(
    ("tenant_id", StringType()),
    ("period_start", TimestampType()),
    ("period_end", TimestampType()),
    ("total_cents", LongType()),
    ("line_items", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
)

INVOICE_UPDATES = _schema(
    ("update_id", LongType()),
    ("tenant_id", StringType()),
    ("period_start", TimestampType()),
    ("status", StringType()),
    ("requested_at", TimestampType()),
)

CREDIT_LIMITS = _schema(
    ("tenant_id", StringType()),
    ("limit_cents", LongType()),
    ("updated_at", TimestampType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("tenant_id", StringType()),
    ("period_start", TimestampType()),
    ("amount_cents", LongType()),
    ("paid_at", TimestampType()),
)

TABLES = {
    "usage_requests": USAGE_REQUESTS,
    "event_log": EVENT_LOG,
    "usage_events": USAGE_EVENTS,
    "usage_aggregates": USAGE_AGGREGATES,
    "tenants": TENANTS,
    "pricing_plans": PRICING_PLANS,
    "invoices": INVOICES,
    "invoice_updates": INVOICE_UPDATES,
    "credit_limits": CREDIT_LIMITS,
    "payments": PAYMENTS,
}

# One decoded usage event, as the event log carries it.
EVENT = _schema(
    ("tenant_id", StringType()),
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("quantity", DoubleType()),
    ("resource_id", StringType()),
    ("occurred_at", TimestampType()),
    ("metadata", MapType(StringType(), StringType())),
)

TIER = StructType([StructField("up_to", DoubleType(), True), StructField("unit_price_cents", LongType(), True)])
TIERS = ArrayType(TIER)

LINE_ITEM = StructType(
    [
        StructField("description", StringType(), True),
        StructField("quantity", DoubleType(), True),
        StructField("unit_price_cents", LongType(), True),
        StructField("total_cents", LongType(), True),
    ]
)
LINE_ITEMS = ArrayType(LINE_ITEM)
