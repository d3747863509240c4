"""Streams split into many batches and restarted give the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline import session
from meterline.operators.revisions import totals_after
from meterline.plans import aggregation_sql, ingestion_sql
from meterline.sources import schemas
from meterline.streaming import aggregate as A
from meterline.streaming import ingest as S
from tests.conftest import data_root, duck
from tests.helpers import assert_same


def split_in_arrival_order(table_path: str, out_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in arrival order, oldest first."""
    table = pq.read_table(table_path)
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("seq", "ascending")])
    table = table.take(order)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def stage(files, source_dir, upto):
    os.makedirs(source_dir, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(source_dir, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_aggregation_stream_restarts(spark, tmp_path):
    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.001")
    files = split_in_arrival_order(f"{tables_dir}/event_log.parquet", str(tmp_path), 6)
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for upto in (3, 6):
        stage(files, source, upto)
        q = A.start(spark, A.log_stream(spark, source, max_files_per_trigger=1), out, f"{out}/_checkpoint")
        q.awaitTermination()
    assert_same(A.read_aggregates(spark, out), duck(tables_dir), aggregation_sql.AGGREGATE_USAGE_STREAM_SQL)
    late = spark.read.parquet(A.AggregationTables(out).late_events)
    assert_same(late, duck(tables_dir), aggregation_sql.LATE_EVENTS_SQL)


def test_ingestion_stream_restarts(spark, tmp_path):
    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.001")
    files = split_in_arrival_order(f"{tables_dir}/usage_requests.parquet", str(tmp_path), 5)
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    for upto in (2, 5):
        stage(files, source, upto)
        S.start_batches(spark, S.request_stream(spark, source, max_files_per_trigger=1), out, f"{out}/_checkpoint").awaitTermination()
    assert_same(S.read_accepted(spark, out), duck(tables_dir), ingestion_sql.INGEST_EVENTS_SQL)
    outcomes = spark.read.parquet(S.IngestTables(out).outcomes)
    assert_same(outcomes, duck(tables_dir), ingestion_sql.INGEST_OUTCOMES_SQL)


def test_per_key_state_stream_restarts(spark, tmp_path):
    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.001")
    files = split_in_arrival_order(f"{tables_dir}/usage_requests.parquet", str(tmp_path), 4)
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    for upto in (2, 4):
        stage(files, source, upto)
        for q in S.start(spark, S.request_stream(spark, source, max_files_per_trigger=1), out, f"{out}/_checkpoint"):
            q.awaitTermination()
    accepted = spark.read.schema(S.accepted_schema()).parquet(f"{out}/accepted_events")
    assert_same(accepted, duck(tables_dir), ingestion_sql.INGEST_EVENTS_SQL)


def test_one_huge_quantity_leaves_other_windows_alone(spark, tmp_path):
    """Made-up records: a batch with none that decodes, then one with a quantity beyond the exact sum's type."""
    session.prepare(spark)
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    at = dt.datetime(2024, 1, 1, 10)

    def append(first, quantities):
        rows = []
        for i, (tenant, quantity) in enumerate(quantities, first):
            value = {"tenant_id": tenant, "event_id": f"e{i}", "type": "api", "resource_id": "r", "quantity": quantity,
                     "timestamp": "2024-01-01T10:00:00Z"}
            rows.append((i, tenant, json.dumps(value), at + dt.timedelta(seconds=i)))
        columns = ["seq", "key", "value", "received_at"]
        made = spark.createDataFrame(rows, "seq long, key string, value string, received_at timestamp")
        wanted = [F.col(f.name).cast(f.dataType) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in schemas.EVENT_LOG]
        made.select(*wanted).write.mode("append").parquet(log)
        A.start(spark, A.log_stream(spark, log), out, f"{out}/_checkpoint").awaitTermination()

    append(0, [("a", "much")])
    append(1, [("a", 1e30), ("b", 0.1)])
    append(3, [("a", 1.0), ("b", 0.2)])
    daily = A.read_aggregates(spark, out).where("window_duration = '1 day'")
    found = {r["tenant_id"]: (r["total_quantity"], r["event_count"]) for r in daily.collect()}
    assert found == {"a": (1e30, 2), "b": (0.3, 2)}


def test_future_records_can_be_held_out(spark, tmp_path):
    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path / "out")
    q = A.start(spark, A.log_stream(spark, tables_dir, "event_log.parquet"), out, f"{out}/_checkpoint",
                max_future_skew_seconds=60)
    q.awaitTermination()
    held = spark.read.parquet(A.AggregationTables(out).future)
    expected = duck(tables_dir).execute(aggregation_sql.FUTURE_EVENT_QUARANTINE_SQL).fetchall()
    assert held.count() == len(expected)
    counted = A.read_aggregates(spark, out).where("window_duration = '1 day'").groupBy().sum("event_count").first()[0]
    decoded = duck(tables_dir).execute("WITH " + aggregation_sql._decoded(False) + " SELECT count(*) FROM decoded").fetchone()[0]
    late = spark.read.parquet(A.AggregationTables(out).late_events).where("window_duration = '1 day'").count()
    assert counted + late + held.count() == decoded


def test_native_watermark_stream_matches_batch_on_ordered_input(spark, tmp_path):
    from meterline.plans import aggregation
    from meterline.streaming import native as N

    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.001")
    # Records in event-time order never trail the watermark, so nothing is dropped.
    events = spark.read.parquet(f"{tables_dir}/event_log.parquet")
    ordered = str(tmp_path / "ordered")
    os.makedirs(ordered)
    table = pq.read_table(f"{tables_dir}/event_log.parquet")
    decoded = {r["seq"]: r["occurred_at"] for r in aggregation._decoded(spark, tables_dir).select("seq", "occurred_at").collect()}
    rows = [r for r in table.to_pylist() if r["seq"] in decoded]
    rows.sort(key=lambda r: decoded[r["seq"]])
    import pyarrow as pa

    for i in range(0, len(rows), 100):
        path = os.path.join(ordered, f"part-{i:06d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows[i:i + 100], schema=table.schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = str(tmp_path / "out")
    for q in N.start(spark, A.log_stream(spark, ordered, max_files_per_trigger=1), out, f"{out}/_checkpoint"):
        q.awaitTermination()
    assert_same(N.latest_totals(spark, out), duck(tables_dir), aggregation_sql.USAGE_ALL_GRAINS_SQL)


def test_hourly_replay_through_the_stream_equals_one_pass(spark, tmp_path):
    import random

    import pyarrow as pa

    from meterline.plans import aggregation
    from tests.helpers import spark_rows

    session.prepare(spark)
    # A made-up log: 6 arrival hours, event times up to 3 hours behind or 2 minutes ahead.
    rng = random.Random(3)
    start = dt.datetime(2025, 11, 3, 8, 0, 0)
    rows = []
    for i in range(240):
        arrival = start + dt.timedelta(seconds=90 * i)
        event = arrival - dt.timedelta(seconds=rng.choice([0, 5, 40, 200, 400, 4000, 11000, -120]))
        value = json.dumps({"event_id": f"e{i % 200}", "tenant_id": f"t{i % 3}", "type": "api",
                            "quantity": rng.choice([1, 2.5, -1]), "timestamp": event.isoformat() + "Z"})
        rows.append({"seq": i, "log_partition": i % 4, "key": f"t{i % 3}", "value": value, "received_at": arrival})
    schema = pa.schema([("seq", pa.int64()), ("log_partition", pa.int32()), ("key", pa.string()),
                        ("value", pa.string()), ("received_at", pa.timestamp("us", tz="UTC"))])
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r["received_at"].hour, []).append(r)
    hours, files = tmp_path / "hours", []
    hours.mkdir()
    for i, (_, part) in enumerate(sorted(by_hour.items())):
        path = str(hours / f"hour-{i:02d}.parquet")
        files.append(path)
        pq.write_table(pa.Table.from_pylist(part, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    whole = tmp_path / "tables"
    whole.mkdir()
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(whole / "event_log.parquet"))
    out = str(tmp_path / "out")
    one_pass = aggregation.aggregate_hourly_batches(spark, str(whole), str(tmp_path / "replay"))
    upserts = spark.read.parquet(str(tmp_path / "replay" / "upserts"))
    source = str(tmp_path / "hourly")
    for upto in (3, 6):
        stage(files, source, upto)
        log = A.log_stream(spark, source, max_files_per_trigger=1)
        A.start(spark, log, out, f"{out}/_checkpoint", per_record=False).awaitTermination()
        stored = A.read_aggregates(spark, out).drop("updated_at")
        last_hour = F.lit(start + dt.timedelta(hours=upto - 1))
        assert spark_rows(stored) == spark_rows(totals_after(upserts, last_hour).select(*stored.columns))
    assert spark_rows(stored) == spark_rows(one_pass)
    late = spark.read.parquet(A.AggregationTables(out).late_events)
    assert late.count() > 0 and len(by_hour) == 6


def work_rows(spark, work_dir, name) -> int:
    """Rows that a job wrote to one of its work folders; none if it has no such folder."""
    found = os.path.join(work_dir, name)
    return spark.read.option("recursiveFileLookup", "true").parquet(found).count() if os.path.isdir(found) else 0


def test_streams_store_each_record_once_between_steps(spark, tmp_path):
    session.prepare(spark)
    work, log = str(tmp_path / "work"), os.path.join(data_root(), "sf0.001", "event_log.parquet")
    records = spark.read.schema(schemas.EVENT_LOG).parquet(log)
    before = spark.conf.get(session.WORK_DIR_CONF, None)
    spark.conf.set(session.WORK_DIR_CONF, work)
    try:
        A.process_batch(spark, records, 0, A.AggregationTables(str(tmp_path / "out")))
    finally:
        spark.conf.set(session.WORK_DIR_CONF, before) if before else spark.conf.unset(session.WORK_DIR_CONF)
    # One row per record, not one per record and grain; new totals go to their table without a copy.
    assert 0 < work_rows(spark, work, "aggregation_batch") <= records.count()
    assert work_rows(spark, work, "upsert_rows") == 0
