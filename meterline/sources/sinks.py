"""Writers for the billing tables on plain Parquet.

Parquet has no MERGE, so upserts replace whole partitions: the merged rows of
the touched partitions are staged under a batch id first, then swapped in with
a dynamic partition overwrite. If the overwrite fails, running it again from
the same staging folder finishes the job without losing older rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import session

AGGREGATE_KEY = ["tenant_id", "event_type", "window_start", "window_duration"]
AGGREGATE_PARTITIONS = ["window_duration", "day"]


def _located(spark: SparkSession, path: str):
    """A path and its file system, whatever that is."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    found, fs = _located(spark, path)
    return fs.exists(found)


def stream_place(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a stored table: a folder to watch, and the file in it if the table is a single file."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    found, fs = _located(spark, path)
    if fs.exists(found) and fs.getFileStatus(found).isDirectory():
        return path, None
    return tables_dir, f"{name}.parquet"


def with_day(df: DataFrame, ts: str = "window_start") -> DataFrame:
    """Add ``day``, the UTC date of ``ts``, the table's second partition column."""
    return df.withColumn("day", F.to_date(ts))


def near_partitions(stored: DataFrame, rows: DataFrame, partitions: list[str]) -> DataFrame:
    """``stored`` within the range that ``rows`` span in each partition column.

    The range is known before the scan starts, so folders outside it are never
    listed for reading, whatever join follows.
    """
    ends = rows.agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in partitions]).first()
    for c in partitions:
        stored = stored.where(F.col(c).between(F.lit(ends[c]["low"]), F.lit(ends[c]["high"])))
    return stored


def write_partitioned(df: DataFrame, path: str, partitions: list[str], sort_cols: list[str] | None = None) -> None:
    """Write a table by partition, keeping each tenant's rows together.

    Rows are range-partitioned on the partition columns then the sort
    columns, and sorted within each task. Each task therefore writes one
    contiguous run of partition folders (few files per folder), a large
    folder is still split over several tasks, and within a file each tenant's
    rows are together and in order, so Parquet min/max statistics let tenant
    and period lookups skip files and row groups. Only the partitions present
    in ``df`` are replaced (dynamic partition overwrite).
    """
    sort_cols = sort_cols or []
    order = partitions + sort_cols
    (
        df.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def upsert(
    spark: SparkSession,
    table_path: str,
    new_rows: DataFrame,
    key: list[str],
    partitions: list[str],
    batch_id: str | None = None,
    sort_cols: list[str] | None = None,
) -> None:
    """Insert rows, replacing stored rows that have the same key.

    Values are replaced, never added, so replaying a batch is harmless. Only
    partitions the new rows touch are read and rewritten; a stored row of
    another partition, or with the same start but another grain, is untouched.
    """
    batch_id = batch_id or uuid.uuid4().hex
    staging = f"{table_path.rstrip('/')}_staging/batch={batch_id}"
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        if path_exists(spark, table_path):
            new_rows = session.materialize(new_rows, "upsert_rows")  # read three times below
            touched = new_rows.select(*partitions).distinct()
            stored = near_partitions(spark.read.parquet(table_path), new_rows, partitions).join(
                touched, partitions, "left_semi"
            )
            kept = stored.join(new_rows.select(*key), key, "left_anti")
            merged = kept.unionByName(new_rows.select(*stored.columns))
        else:
            merged = new_rows
        merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    if not staged.isEmpty():  # a table folder without files could not be read again
        write_partitioned(staged, table_path, partitions, sort_cols)


def append_new(
    spark: SparkSession, table_paths: list[str], candidates: DataFrame, key: list[str], out_path: str
) -> DataFrame:
    """Append candidates whose key is not stored yet; returns the table after.

    The table is the union of its folders; new rows go to ``out_path`` only.
    Rows that an earlier run put there count as stored, so a repeated run adds none.
    """
    stored = spark.read.parquet(*table_paths, *([out_path] if path_exists(spark, out_path) else []))
    new = candidates.join(stored.select(*key), key, "left_anti")
    new.select(*stored.columns).write.mode("append").parquet(out_path)
    return spark.read.parquet(*table_paths, out_path)


def append_drafts(spark: SparkSession, stored: DataFrame, invoices: DataFrame, out_path: str) -> DataFrame:
    """Store new invoices as drafts, skipping tenants that hold a draft already.

    The invoices table is ``stored`` plus the drafts earlier runs appended to
    ``out_path``, so running twice for one period adds no second draft.
    ``line_items`` is stored as a JSON array ('[]' when empty). Returns the
    invoices table after the run.
    """
    if path_exists(spark, out_path):
        table = stored.unionByName(spark.read.parquet(out_path).select(*stored.columns))
    else:
        table = stored
    keys = ["tenant_id", "period_start", "period_end"]
    drafts_held = table.where(F.lower(F.trim("status")) == "draft").select(*keys)
    new = invoices.join(drafts_held, keys, "left_anti").select(
        "tenant_id",
        "period_start",
        "period_end",
        "total_cents",
        F.coalesce(F.to_json("line_items"), F.lit("[]")).alias("line_items"),
        F.lit("draft").alias("status"),
        F.current_timestamp().alias("created_at"),
    )
    # The new rows are computed from out_path itself, so stage them before appending.
    staged = f"{out_path}_staging/run-{uuid.uuid4().hex[:12]}"
    new.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(out_path)
    return stored.unionByName(spark.read.parquet(out_path).select(*stored.columns))
