"""Exact nearest-rank percentiles per group without gathering a group.

``percentile_disc`` and a window ordered within a group both hand a whole
group to one task, which a hot tenant can overload. Here the rows are sorted
globally by ``(group, value)``; range partitioning splits a large group over
several tasks. A row's rank inside its group is then the number of the
group's rows in earlier partitions (from a small per-partition count table)
plus its position inside its own partition. The value at rank
``ceil(p * n)`` is the nearest-rank ``p``-th percentile. The sorted, stamped
rows are checkpointed (reliably, under the checkpoint directory) so that the
per-partition counts and the rows they offset come from one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``_rank`` (1-based, by ``value`` ascending) and ``_n`` within each group."""
    from meterline.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    # Partition ids and positions are stamped as data and checkpointed, so the
    # two uses below read the same rows whatever the planner does with the sort.
    sorted_rows = (
        df.select(*group, value)
        .sort(*group, value)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = sorted_rows.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first_mid")
    )
    # Rows of one group that sit in earlier partitions; the table has one row
    # per (group, partition), so its window work is small.
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = per_part.select(
        *group,
        "_pid",
        "_first_mid",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(whole).alias("_n"),
    )
    return sorted_rows.join(offsets, group + ["_pid"]).select(
        *group,
        value,
        (F.col("_before") + (F.col("_mid") - F.col("_first_mid")) + 1).alias("_rank"),
        "_n",
    )


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str, ps: dict[str, float]) -> DataFrame:
    """One row per group with the nearest-rank percentile of ``value`` for each ``ps`` entry."""
    r = ranked(df, group, value)
    picks = [
        F.max(F.when(F.col("_rank") == F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("_n"))), F.col(value))).alias(name)
        for name, p in ps.items()
    ]
    return r.groupBy(*group).agg(*picks)
