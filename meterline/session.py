"""Session settings and shared folders for jobs.

Jobs compute calendar days and months in UTC and parse JSON the way the
ingestion endpoint does (the last of repeated keys wins), so every entry point
calls :func:`prepare` first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.meterline.workDir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on, and compress written tables with zstd, a third smaller than by default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``. Only
    when neither is set (a local session, as in tests) is one placed under the
    warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Root folder for the tables and side outputs jobs write."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/meterline"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage (a lost executor recomputes from this table, not from the
    raw input) and lets several later steps share one computation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
