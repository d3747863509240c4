"""Running totals and running maxima over a total order, without one big task.

A window ordered over a whole table, or over a hot key, pulls all of its rows
into one task. Here the rows are range-partitioned by ``keys`` and ``order``
and written to a staged table with the number of the partition each row fell
in. Partition numbers follow the order, so what precedes a row is what
precedes it inside its own partition plus the totals of the key's earlier
partitions: a table of one row per partition and key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import materialize

PART = "_part"


def staged_in_order(df: DataFrame, order: Sequence[str | Column], name: str = "ordered") -> DataFrame:
    """``df`` range-partitioned by ``order``, stored once, with partition numbers in ``_part``."""
    return materialize(df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()), name)


def before(
    df: DataFrame,
    order: Sequence[str],
    values: dict[str, tuple[Callable, str]],
    keys: Sequence[str] = (),
    name: str = "ordered",
) -> DataFrame:
    """Add, for each entry of ``values``, the aggregate over all strictly earlier rows of the key.

    ``values`` maps a new column to ``(F.sum | F.max | F.min, column)``. A key's
    first row gets 0 for a sum and null otherwise. ``order`` must tell the rows
    of a key apart for the result to be repeatable; rows with equal order values
    share a partition and follow each other in an arbitrary order. Null keys
    form a group of their own.
    """
    staged = staged_in_order(df, [*keys, *order], name)
    inside = Window.partitionBy(PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = staged.groupBy(PART, *keys).agg(*[f(c).alias(f"_all_{out}") for out, (f, c) in values.items()])
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        F.col(PART).alias("_cpart"),
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        *[f(f"_all_{out}").over(earlier).alias(f"_carry_{out}") for out, (f, _) in values.items()],
    )
    local = staged.select("*", *[f(c).over(inside).alias(f"_in_{out}") for out, (f, c) in values.items()])
    same = F.col(PART) == F.col("_cpart")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    return local.join(carried, same, "left").select(
        *df.columns, *[_combined(f, F.col(f"_carry_{out}"), F.col(f"_in_{out}")).alias(out) for out, (f, _) in values.items()]
    )


def _combined(f: Callable, carry: Column, inside: Column) -> Column:
    if f is F.sum:
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inside, F.lit(0))
    return {F.max: F.greatest, F.min: F.least}[f](carry, inside)
