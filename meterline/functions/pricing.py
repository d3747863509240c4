"""Pricing rules as column expressions over whole usage tables.

Plan configs are typed once (before they are joined to usage) into a struct
with nullable members. Prices follow the billing rules:

* ``per_request``: ``trunc(q) * unit_price_cents``, on the summed quantity;
* ``tiered``: walk the tiers in list order while quantity remains; each tier
  takes ``min(remaining, up_to)`` (all of it when ``up_to`` is null), adds
  ``trunc(taken) * unit_price_cents`` and subtracts the untruncated amount.
  ``up_to`` is a width, not a cumulative bound; quantity past the last bounded
  tier is free and a quantity of 0 or less costs 0;
* ``seat_based``: ``seats * seat_price_cents`` whatever the quantity, with a
  missing seat count taken as 1.

Absent prices are 0. ``trunc`` cuts toward zero. A result outside the 64-bit
range is a pricing error, as is an invalid config.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import json_fields as J
from meterline.sources import schemas

PLAN_TYPES = ("per_request", "tiered", "seat_based")


def _integer_or_absent_kind(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID") | F.coalesce(kind.rlike(J.INTEGER), F.lit(False))


def _integer_or_absent(member: Column) -> Column:
    return _integer_or_absent_kind(J.json_kind(member))


def _tier_ok(x: Column) -> Column:
    up_to = J.field(x, "up_to")
    price = J.field(x, "unit_price_cents")
    return (
        J.is_object(x)
        & (~J.present(up_to) | F.coalesce(J.is_number(up_to), F.lit(False)))
        & _integer_or_absent(price)
    )


def _tier(x: Column) -> Column:
    up_to = J.field(x, "up_to")
    return F.struct(
        F.when(J.present(up_to), J.as_double(up_to)).alias("up_to"),
        F.coalesce(J.as_long(J.field(x, "unit_price_cents")), F.lit(0).cast("long")).alias("unit_price_cents"),
    )


def parse_config(config: Column) -> Column:
    """Type one plan config; a struct of valid, plan_type, prices, tiers, error.

    The config must be one JSON object whose ``type`` is exactly one of the
    three plan types, whose prices are JSON integers or absent, and whose tiers
    are absent, null or a list of objects with a numeric or null ``up_to`` and
    an integer or absent price. Unknown members are ignored.
    """
    v = J.parse(config)
    kind = J.json_kind(v)
    t = J.field(v, "type")
    type_str = F.when(J.present(t) & J.is_string(t), J.as_string(t))
    unit = J.field(v, "unit_price_cents")
    seat = J.field(v, "seat_price_cents")
    tiers_m = J.field(v, "tiers")
    tier_list = F.try_variant_get(tiers_m, "$", "array<variant>")
    tiers_ok = ~J.present(tiers_m) | F.coalesce(
        J.json_kind(tiers_m).startswith("ARRAY<") & F.forall(tier_list, _tier_ok), F.lit(False)
    )
    error = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~kind.startswith("OBJECT<"), F.lit("not_an_object"))
        .when(type_str.isNull(), F.lit("missing_type"))
        .when(~type_str.isin(*PLAN_TYPES), F.lit("unknown_type"))
        .when(~_integer_or_absent(unit), F.lit("bad_unit_price_cents"))
        .when(~_integer_or_absent(seat), F.lit("bad_seat_price_cents"))
        .when(~tiers_ok, F.lit("bad_tiers"))
    )
    valid = error.isNull()
    zero = F.lit(0).cast("long")
    tiers = F.when(J.present(tiers_m), F.transform(tier_list, _tier)).otherwise(F.array().cast(schemas.TIERS))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, type_str).alias("plan_type"),
        F.when(valid, F.coalesce(J.as_long(unit), zero)).alias("unit_price_cents"),
        F.when(valid, F.coalesce(J.as_long(seat), zero)).alias("seat_price_cents"),
        F.when(valid, tiers).alias("tiers"),
        error.alias("error"),
    )


_PLAN_MEMBERS = ("type", "unit_price_cents", "seat_price_cents", "tiers")


def typed_plans(plans: DataFrame, config: str = "config") -> DataFrame:
    """Add ``plan``: each config typed once, as :func:`parse_config` describes.

    Members and their JSON types are extracted once as columns and the
    validity check is computed once, then referenced by every field of the
    result, so no check is evaluated twice per row.
    """
    df = plans.withColumn("_pv", J.parse(F.col(config)))
    df = df.select("*", J.json_kind(F.col("_pv")).alias("_pkind"),
                   *[J.field(F.col("_pv"), m).alias(f"_pm_{m}") for m in _PLAN_MEMBERS])
    df = df.select("*", *[J.json_kind(F.col(f"_pm_{m}")).alias(f"_pk_{m}") for m in _PLAN_MEMBERS])
    kt, kti = F.col("_pk_type"), F.col("_pk_tiers")
    type_str = F.when(kt == "STRING", J.as_string(F.col("_pm_type")))
    tier_list = F.try_variant_get(F.col("_pm_tiers"), "$", "array<variant>")
    tiers_absent = kti.isNull() | (kti == "VOID")
    tiers_ok = tiers_absent | F.coalesce(kti.startswith("ARRAY<") & F.forall(tier_list, _tier_ok), F.lit(False))
    error = (
        F.when(F.col("_pv").isNull(), F.lit("not_json"))
        .when(~F.col("_pkind").startswith("OBJECT<"), F.lit("not_an_object"))
        .when(type_str.isNull(), F.lit("missing_type"))
        .when(~type_str.isin(*PLAN_TYPES), F.lit("unknown_type"))
        .when(~_integer_or_absent_kind(F.col("_pk_unit_price_cents")), F.lit("bad_unit_price_cents"))
        .when(~_integer_or_absent_kind(F.col("_pk_seat_price_cents")), F.lit("bad_seat_price_cents"))
        .when(~tiers_ok, F.lit("bad_tiers"))
    )
    df = df.withColumn("_perror", error).withColumn("_ptype", type_str)
    valid = F.col("_perror").isNull()
    zero = F.lit(0).cast("long")
    tiers = F.when(tiers_absent, F.array().cast(schemas.TIERS)).otherwise(F.transform(tier_list, _tier))
    plan = F.struct(
        valid.alias("valid"),
        F.when(valid, F.col("_ptype")).alias("plan_type"),
        F.when(valid, F.coalesce(J.as_long(F.col("_pm_unit_price_cents")), zero)).alias("unit_price_cents"),
        F.when(valid, F.coalesce(J.as_long(F.col("_pm_seat_price_cents")), zero)).alias("seat_price_cents"),
        F.when(valid, tiers).alias("tiers"),
        F.col("_perror").alias("error"),
    )
    internal = [c for c in df.columns if c.startswith(("_pv", "_pkind", "_pm_", "_pk_", "_perror", "_ptype"))]
    return df.withColumn("plan", plan).drop(*internal)


def to_long(x: Column) -> Column:
    """Cut a double toward zero into a 64-bit integer; null when out of range."""
    return x.try_cast("long")


def cents(q: Column, price_cents: Column) -> Column:
    """``trunc(q) * price_cents``; null outside the 64-bit range. What is free costs nothing, however much it is."""
    return F.when(price_cents == 0, F.lit(0).cast("long")).otherwise(F.try_multiply(to_long(q), price_cents))


def tiered_total(tiers: Column, q: Column) -> Column:
    """Total cents of quantity ``q`` under ``tiers``; null on overflow."""
    zero = F.struct(q.alias("remaining"), F.try_add(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("total"))

    def step(acc: Column, t: Column) -> Column:
        remaining = acc["remaining"]
        take = F.when(t["up_to"].isNull(), remaining).otherwise(F.least(remaining, t["up_to"]))
        return F.when(
            remaining > 0,
            F.struct((remaining - take).alias("remaining"), F.try_add(acc["total"], cents(take, t["unit_price_cents"])).alias("total")),
        ).otherwise(acc)

    return F.aggregate(F.coalesce(tiers, F.array().cast(schemas.TIERS)), zero, step, lambda acc: acc["total"])


def price(plan: Column, q: Column, seats: Column) -> Column:
    """Cents for quantity ``q`` under a parsed plan; null on any pricing error."""
    per_request = cents(q, plan["unit_price_cents"])
    seat_based = F.try_multiply(F.coalesce(seats, F.lit(1)).cast("long"), plan["seat_price_cents"])
    return (
        F.when(plan["plan_type"] == "per_request", per_request)
        .when(plan["plan_type"] == "tiered", tiered_total(plan["tiers"], q))
        .when(plan["plan_type"] == "seat_based", seat_based)
    )


def unit_price(total: Column, q: Column) -> Column:
    """Line unit price: ``total div max(1, trunc(q))``, rounding toward zero."""
    one = F.lit(1).cast("long")
    divisor = F.greatest(one, F.coalesce(to_long(q), one))
    beyond = (q > 0) & to_long(q).isNull()  # more units than any total has cents
    return F.when(beyond & total.isNotNull(), F.lit(0).cast("long")).otherwise(F.call_function("div", total, divisor))
