"""Tables that change by replacing the files that hold changed rows.

Parquet files can't be changed in place, and deleting them would take a table
away from whoever is reading it. A change therefore writes new files for those
that hold rows to be changed, and then a new version: the list of the files
that make up the table now. All other files stay where they are and belong to
both versions. A write that fails leaves the last version as it was and can
simply be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.sources.sinks import path_exists


def current_files(spark: SparkSession, version: str, stored: DataFrame) -> list[str]:
    """The files of the latest version, or those of the stored table if there is none yet."""
    if not path_exists(spark, version):
        return [unquote(path) for path in stored.inputFiles()]
    latest = spark.read.parquet(version)
    number = latest.agg(F.max("number")).first()[0]
    return [r.path for r in latest.where(F.col("number") == number).select("path").collect()]


def read_files(spark: SparkSession, files: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def rewrite(
    spark: SparkSession,
    stored: DataFrame,
    changed: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    out_dir: str,
    order: list[str],
) -> DataFrame:
    """Change the rows of a table whose keys are in ``changed``; returns the table after.

    ``changed`` holds the key columns. ``change`` gets all rows of the files
    that hold such keys and returns what takes their place, new rows included.
    New files are laid out by ranges of ``order``, so that later changes of
    neighbouring keys find few files to replace. New versions go to ``out_dir``,
    and a repeated call starts from the latest. Only file names pass through the
    driver.
    """
    version, schema = f"{out_dir.rstrip('/')}/versions", stored.schema
    files = current_files(spark, version, stored)
    keys = changed.distinct()
    held = read_files(spark, files, schema)
    hit: set[str] = set()
    if files:
        found = held.select(F.col("_metadata.file_path").alias("_path"), *keys.columns).join(keys, keys.columns, "left_semi")
        hit = {_name(r[0]) for r in found.select("_path").distinct().collect()}
    data = f"{out_dir.rstrip('/')}/data/{uuid.uuid4().hex[:12]}"
    after = change(read_files(spark, [f for f in files if _name(f) in hit], schema)).select(*schema.names)
    after.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(data)
    now = [f for f in files if _name(f) not in hit] + [unquote(f) for f in spark.read.schema(schema).parquet(data).inputFiles()]
    number = spark.read.parquet(version).agg(F.max("number")).first()[0] + 1 if path_exists(spark, version) else 1
    spark.createDataFrame([(number, f) for f in now], "number int, path string").coalesce(1).write.mode("append").parquet(version)
    return read_files(spark, now, schema)


def _name(path: str) -> str:
    """A file's path without the differences in how Spark writes it: ``file:/a``, ``file:///a`` and ``/a`` are one."""
    scheme, _, rest = unquote(path).rpartition(":")
    return f"{'' if scheme == 'file' else scheme}:{'/' + rest.lstrip('/') if scheme in ('', 'file') else rest}"
