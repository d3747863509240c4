"""Readers for the stored billing tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema; nothing is inferred."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw request bodies with their arrival time and arrival number."""
    return read_table(spark, root, "usage_requests")


def read_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Event log records: key is the tenant, value the event JSON."""
    return read_table(spark, root, "event_log")


def read_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Stored '1 day' window totals, the rows invoices bill."""
    from pyspark.sql import functions as F

    return read_table(spark, root, "usage_aggregates").where(F.col("window_duration") == "1 day")
