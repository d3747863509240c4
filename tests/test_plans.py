"""Physical plans: filters reach the scan, batch paths stay in the JVM."""

from __future__ import annotations

import contextlib
import io
import os

from meterline.plans import billing, tables
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_billing_filters_reach_the_scan(spark):
    df = billing.invoice_totals(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "EqualTo(window_duration,1 day)" in text
    assert "GreaterThanOrEqual(window_start" in text and "LessThanOrEqual(window_end" in text


def test_scans_read_only_needed_columns(spark):
    df = billing.invoice_totals(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "updated_at" not in text and "event_count" not in text


def test_lookup_pushes_tenant_filter(spark):
    text = plan_text(tables.find_events(spark, os.path.join(data_root(), "sf0.001"), tenant_id="t-x"))
    assert "EqualTo(tenant_id,t-x)" in text


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from meterline.sources import sinks
    from meterline.sources.tables import read_table

    stored = sinks.with_day(read_table(spark, os.path.join(data_root(), "sf0.001"), "usage_aggregates"))
    table = str(tmp_path / "aggregates")
    sinks.write_partitioned(stored, table, sinks.AGGREGATE_PARTITIONS, ["tenant_id"])
    touched = stored.where(F.col("window_duration") == "1 day").limit(3).select(*sinks.AGGREGATE_PARTITIONS).distinct()
    read = spark.read.parquet(table).join(touched, sinks.AGGREGATE_PARTITIONS, "left_semi")
    assert "dynamicpruningexpression" in plan_text(read)
