"""Tenants' accounts: what overpaid periods lend to unpaid ones, and which days a period covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators import prefix
from meterline.session import materialize


def settle(periods: DataFrame) -> DataFrame:
    """Move overpaid money to unpaid periods of the same tenant, oldest first.

    ``periods`` has one row per ``tenant_id`` and ``period_start`` with
    ``due_cents`` and ``received_cents``. Adds ``moved_cents`` (negative for what a
    period gives) and ``balance_cents`` (owed if positive, credit if negative).
    Laid end to end, a tenant's gaps and its spare money are two lines of which
    the shorter is used up, so each period's part follows from running totals.
    """
    gap = F.col("due_cents") - F.col("received_cents")
    none = F.lit(0).cast("long")
    sides = periods.withColumns({"short": F.greatest(gap, none), "over": F.greatest(-gap, none)})
    sides = materialize(sides, "account_periods")
    totals = sides.groupBy("tenant_id").agg(F.sum("short").alias("all_short"), F.sum("over").alias("all_over"))
    placed = prefix.before(
        sides, ["period_start"], {"short_before": (F.sum, "short"), "over_before": (F.sum, "over")}, keys=["tenant_id"]
    ).join(totals, "tenant_id")
    got = F.least("short", F.greatest(F.col("all_over") - F.col("short_before"), none))
    given = F.least("over", F.greatest(F.col("all_short") - F.col("over_before"), none))
    moved = placed.withColumn("moved_cents", got - given)
    return moved.select(*periods.columns, "moved_cents", (gap - F.col("moved_cents")).alias("balance_cents"))


def covered_days(periods: DataFrame, usage: DataFrame, at: str) -> DataFrame:
    """``periods`` once for each whole UTC day in them, as ``day``.

    With it, usage meets only the periods of its own day. Days before the first
    or after the last of ``usage`` (by its column ``at``) are left out, so a period with a
    wrong end costs no more than the others.
    """
    first, last = usage.agg(F.to_date(F.min(at)), F.to_date(F.max(at))).first()
    if first is None:
        return periods.withColumn("day", F.lit(None).cast("date")).limit(0)
    opens_late = F.col("period_start") > F.date_trunc("day", "period_start")
    start = F.greatest(F.date_add(F.to_date("period_start"), F.when(opens_late, 1).otherwise(0)), F.lit(first))
    end = F.least(F.date_sub(F.to_date("period_end"), 1), F.lit(last))
    return periods.withColumn("day", F.explode(F.when(start <= end, F.sequence(start, end))))
