"""Epoch-aligned tumbling windows and exact sums.

Windows are half-open ``[window_start, window_end)`` intervals aligned to the
Unix epoch, so UTC days and hours. Bounds are computed with integer arithmetic
on microseconds, which keeps them inside generated code and lets one pass
produce all three grains.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# The aggregation grains: label stored in window_duration, and length in seconds.
GRAINS = (("1 minute", 60), ("1 hour", 3600), ("1 day", 86400))
GRAIN_SECONDS = dict(GRAINS)

# Quantities are summed as decimals so the order of addition cannot change a
# total (and with it a truncated bill). The scale bounds the digits kept.
SUM_TYPE = "decimal(38,12)"
EXACT_BELOW = 1e15


def window_start(ts: Column, seconds: int | Column) -> Column:
    size = F.lit(seconds * 1_000_000) if isinstance(seconds, int) else seconds * F.lit(1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_end(start: Column, seconds: int | Column) -> Column:
    size = F.lit(seconds * 1_000_000) if isinstance(seconds, int) else seconds * F.lit(1_000_000)
    return F.timestamp_micros(F.unix_micros(start) + size)


def grains_column() -> Column:
    """Array of (window_duration, seconds) structs, one per grain."""
    return F.array(
        *[
            F.struct(F.lit(label).alias("window_duration"), F.lit(seconds).cast("long").alias("seconds"))
            for label, seconds in GRAINS
        ]
    )


def grain_seconds(label: Column) -> Column:
    """Length in seconds of a stored window_duration label."""
    expr = None
    for name, seconds in GRAINS:
        expr = (F.when(label == name, F.lit(seconds)) if expr is None else expr.when(label == name, F.lit(seconds)))
    return expr.cast("long")


def exact_sum(quantity: Column) -> Column:
    """Sum of doubles, returned as a double; independent of order up to ``EXACT_BELOW``.

    Larger quantities don't fit the decimal type together with its scale. They
    are added as doubles, which are no less exact at that size.
    """
    small = F.abs(quantity) < EXACT_BELOW
    exactly = F.sum(F.when(small, quantity.try_cast(SUM_TYPE))).cast("double")
    roughly = F.sum(F.when(~small, quantity))
    return F.coalesce(exactly + roughly, exactly, roughly)


def exact_parts(quantity: Column, name: str) -> list[Column]:
    """A quantity as two columns, ``<name>_small`` and ``<name>_large``, whose sums give ``exact_sum`` piece by piece."""
    small = F.abs(quantity) < EXACT_BELOW
    return [
        F.when(small, quantity.try_cast(SUM_TYPE)).otherwise(F.lit(0).cast(SUM_TYPE)).alias(f"{name}_small"),
        F.when(small, F.lit(0.0)).otherwise(quantity).alias(f"{name}_large"),
    ]


def joined_parts(*names: str) -> Column:
    """The quantity that sums of parts stand for; absent ones add nothing."""
    small, large = ([F.coalesce(F.col(f"{name}_{part}"), F.lit(0)) for name in names] for part in ("small", "large"))
    return reduce(add, small).cast("double") + reduce(add, large).cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned to UTC)."""
    return F.to_date(ts)
