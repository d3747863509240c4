"""Streams whose files are delivered out of turn give the result of ordered ones."""

from __future__ import annotations

import datetime as dt
import os

from meterline import session
from meterline.plans import aggregation_sql, ingestion_sql
from meterline.streaming import aggregate as A
from meterline.streaming import ingest as S
from meterline.streaming.arrival_order import ArrivalBuffer
from tests.conftest import data_root, duck
from tests.helpers import assert_same
from tests.test_streaming import split_in_arrival_order, stage

TURNS = [1, 0, 3, 2]
WAIT = 60 * 86400  # the stored tables cover three months, a file about 23 days


def swapped(table_path: str, folder: str) -> list[str]:
    """The table in four files, of which every second one is delivered before the one it follows."""
    files = split_in_arrival_order(table_path, folder, len(TURNS))
    for place, i in enumerate(TURNS):
        os.utime(files[i], (1_700_000_000 + place, 1_700_000_000 + place))
    return [files[i] for i in TURNS]


def test_aggregation_of_swapped_files(spark, tmp_path):
    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.001")
    files = swapped(f"{tables_dir}/event_log.parquet", str(tmp_path))
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for upto in (3, 4):
        stage(files, source, upto)
        log = A.log_stream(spark, source, max_files_per_trigger=1)
        A.start(spark, log, out, f"{out}/_checkpoint", wait_seconds=WAIT).awaitTermination()
    A.finish(spark, out)
    assert_same(A.read_aggregates(spark, out), duck(tables_dir), aggregation_sql.AGGREGATE_USAGE_STREAM_SQL)


def test_ingestion_of_swapped_files(spark, tmp_path):
    session.prepare(spark)
    tables_dir = os.path.join(data_root(), "sf0.001")
    files = swapped(f"{tables_dir}/usage_requests.parquet", str(tmp_path))
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    stage(files, source, 4)
    requests = S.request_stream(spark, source, max_files_per_trigger=1)
    S.start_batches(spark, requests, out, f"{out}/_checkpoint", wait_seconds=WAIT).awaitTermination()
    S.finish_batches(spark, out)
    assert_same(S.read_accepted(spark, out), duck(tables_dir), ingestion_sql.INGEST_EVENTS_SQL)


def test_releases(spark, tmp_path):
    session.prepare(spark)
    seen = []
    buffer = ArrivalBuffer(lambda df, n: seen.append((n, sorted(r.seq for r in df.collect()))), str(tmp_path), 10)
    at = lambda *seconds: spark.createDataFrame(
        [(s, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=s)) for s in seconds], "seq long, received_at timestamp"
    )
    buffer(at(20, 5), 0)
    buffer(at(12, 22), 1)
    buffer(at(12, 22), 1)  # retried: the same records under the same number
    buffer(at(), 2)
    buffer(at(11, 30), 3)  # 11 comes too late to be in order, and still comes
    assert seen == [(0, [5]), (1, [12]), (1, [12]), (2, [11, 20])]
    buffer.finish(spark)
    buffer.finish(spark)
    buffer(at(50, 31), 4)
    assert seen[4:] == [(3, [22, 30]), (4, [31])]
